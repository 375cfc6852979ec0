"""tidepool: the ingestion layer of a real-time commerce warehouse, on Spark.

It turns raw topic records (app logs and change-data-capture messages) into
clean, keyed tables and topics:

* app logs are archived by day and split into launch and event topics;
* each device's first launch of each day becomes a daily-active row;
* Canal and Maxwell change messages are routed to one topic per source table,
  and folded into current-state snapshots and dimension tables;
* consumer positions are kept in an offset ledger so jobs resume without gaps.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, shared by batch jobs (``tidepool.plans``) and Structured
Streaming jobs (``tidepool.streaming``).
"""

__version__ = "0.1.0"
