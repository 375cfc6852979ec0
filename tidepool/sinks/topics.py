"""Publishing records to topics.

A Kafka cluster is the production target (``format("kafka")``, needs the
connector on the class path). Without one, topics are stored as Parquet,
one folder per topic, which keeps the records' source position beside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


# Sends rows with a topic, a value and perhaps a key to where topics are read.
Publisher = Callable[[DataFrame], None]


def kafka_publisher(bootstrap_servers: str) -> Publisher:
    """Sends rows to a Kafka cluster."""
    return lambda rows: to_kafka(rows, bootstrap_servers)


def to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``topic, key, value`` rows; the topic is chosen per row. A task
    sends its rows in their order. A task that is run again sends them again."""
    cols = ["topic", "value"] + (["key"] if "key" in records.columns else [])
    (records.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def to_topic_tables(records: DataFrame, path: str, mode: str = "append") -> None:
    """Store rows under ``topic=<name>``, keeping source positions."""
    records.write.mode(mode).partitionBy("topic").parquet(path)


def stream_to_topic_tables(records: DataFrame, path: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Stream rows into per-topic folders with exactly-once file output."""
    w = (records.writeStream.format("parquet").partitionBy("topic")
         .option("path", path).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def stream_to_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Stream ``topic, key, value`` rows to Kafka (at-least-once)."""
    cols = ["topic", "value"] + (["key"] if "key" in records.columns else [])
    w = (records.select(*cols).writeStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("checkpointLocation", checkpoint))
    return w.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def unkeyed(records: DataFrame) -> DataFrame:
    """Rows published without a key."""
    return records.withColumn("key", F.lit(None).cast("string"))
