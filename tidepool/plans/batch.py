"""Batch plans, one per result, over the stored tables in ``tables_dir``.

Each function takes a session and the folder that holds the warehouse's
Parquet tables (``log_records``, ``canal_records``, ``maxwell_records``,
``offset_ledger``, ``province_dim``, ``user_dim``, ``dau_docs``) and returns
a lazy DataFrame. Nothing is collected to the driver.

Copies of a record (the same topic, partition and offset) count once. Where
a plan groups by a key that copies share anyway, the grouping removes them
at no extra cost; elsewhere a ``distinct`` over the record columns does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import cdc, dau, dims, docs, funnel, logs, offsets, orders, sales, visits
from tidepool.sources.jdbc import rows_as_json
from tidepool.sources.tables import read_table, table_path
from tidepool.sources.topics import (distinct_records, first_records, from_positions,
                                     read_records)

LOG_TABLE = "log_records"
CANAL_TABLE = "canal_records"
MAXWELL_TABLE = "maxwell_records"
# The Maxwell topic of the database that Canal follows too.
TWIN_TABLE = "maxwell_twin_records"


def _records(spark: SparkSession, tables_dir: str, name: str,
             spread_out: bool = True) -> DataFrame:
    return read_records(spark, table_path(tables_dir, name), spread_out)


def _distinct(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The records of a topic table, copies removed."""
    return distinct_records(_records(spark, tables_dir, name, spread_out=False))


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(spark, tables_dir, LOG_TABLE)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_ledger")


def _resumed(spark: SparkSession, tables_dir: str, name: str, group: str,
             spread_out: bool = True, topic: str | None = None) -> DataFrame:
    topic = topic or offsets.GROUP_TOPICS[group]
    positions = offsets.ledger_lookup(_ledger(spark, tables_dir), group, topic)
    return from_positions(_records(spark, tables_dir, name, spread_out), positions)


# App logs ------------------------------------------------------------------

def log_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted app logs with the topic each is published to."""
    split = logs.split_logs(_distinct(spark, tables_dir, LOG_TABLE))
    return split.select("partition", "offset", "topic", "value")


def event_log_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page view, display, action and error of the event logs."""
    return logs.event_details(_distinct(spark, tables_dir, LOG_TABLE))


def log_archive_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily archive: one line per accepted log, by UTC arrival day."""
    accepted = logs.split_logs(_distinct(spark, tables_dir, LOG_TABLE))
    return logs.archive_lines(accepted)


def dau_reject_quarantine(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """App-log records the daily-active job cannot use, with a reason."""
    parsed = dau.parse_start_logs(_logs(spark, tables_dir), tz)
    return (dau.start_log_rejects(parsed)
            .select("partition", "offset", "value", "reject_reason").distinct())


def stream_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct app-log records in partition, offset order."""
    recs = _records(spark, tables_dir, LOG_TABLE, spread_out=False)
    return first_records(recs.select("partition", "offset", "timestamp", "value"), n)


# Daily active devices ------------------------------------------------------

def _start_logs(spark: SparkSession, tables_dir: str, tz: str) -> DataFrame:
    return dau.usable_start_logs(dau.parse_start_logs(_logs(spark, tables_dir), tz))


def dau_first_launch(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Each device's first launch of each day, from the raw app-log records."""
    return dau.first_launch_per_day(_start_logs(spark, tables_dir, tz))


def dau_resume_from_ledger(spark: SparkSession, tables_dir: str, tz: str = "UTC",
                           group: str = "dau_consumer") -> DataFrame:
    """First launches over the records at or after the group's positions."""
    recs = _resumed(spark, tables_dir, LOG_TABLE, group)
    return dau.first_launch_per_day(dau.usable_start_logs(dau.parse_start_logs(recs, tz)))


def dau_daily_count(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Distinct active devices per day."""
    return dau.daily_device_counts(_start_logs(spark, tables_dir, tz))


def dau_retention(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Active devices per day, and how many return a day and a week later."""
    return dau.retention(_start_logs(spark, tables_dir, tz), tz)


def dau_approx_count(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Estimated distinct active devices per day (about 0.8% standard error)."""
    return dau.approx_daily_device_counts(_start_logs(spark, tables_dir, tz))


def dau_hourly_count(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices whose first launch of the day falls in each hour."""
    return dau.hourly_first_launch_counts(dau_first_launch(spark, tables_dir, tz))


def dau_count_by_dimension(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Devices per day by area, channel and version of their first launch."""
    return dau.counts_by_dimension(dau_first_launch(spark, tables_dir, tz))


def dau_index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily index after upserting this batch's first launches."""
    new = dau.dau_index_route(dau_first_launch(spark, tables_dir, "UTC"))
    existing = read_table(spark, tables_dir, "dau_docs")
    return docs.upsert_docs(existing, new)


def dau_index_relocate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily index with every document under its event day."""
    return dau.relocate_to_event_day(read_table(spark, tables_dir, "dau_docs"))


def doc_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily-index documents appended again under fresh ids."""
    return docs.with_fresh_ids(read_table(spark, tables_dir, "dau_docs"))


def active_devices_cube(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Estimated active devices by day, area, channel and version, with all subtotals."""
    return dau.devices_by_every_combination(_start_logs(spark, tables_dir, tz))


def app_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Each device's visits, separated by more than ``gap_ms`` of silence."""
    return visits.sessions(visits.device_logs(_logs(spark, tables_dir)), gap_ms)


# Topic positions -----------------------------------------------------------

def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = [_records(spark, tables_dir, n, spread_out=False) for n in (LOG_TABLE, CANAL_TABLE, MAXWELL_TABLE)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset range each topic partition covers."""
    return offsets.offset_ranges(_all_records(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which offsets of each topic partition were received and which are missing."""
    return offsets.offset_stretches(_all_records(spark, tables_dir))


def offset_ledger_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after committing all stored records as one batch."""
    ends = offsets.end_offsets(_all_records(spark, tables_dir))
    groups = offsets.group_topic_map(spark, offsets.GROUP_TOPICS)
    return offsets.ledger_commit(_ledger(spark, tables_dir), ends, groups)


def offset_ledger_lookup(spark: SparkSession, tables_dir: str,
                         group: str = "dau_consumer", topic: str = "app_log") -> DataFrame:
    """One group's stored positions in one topic."""
    return offsets.ledger_lookup(_ledger(spark, tables_dir), group, topic)


def topic_scan_from_offsets(spark: SparkSession, tables_dir: str,
                            group: str = "dau_consumer", topic: str = "app_log") -> DataFrame:
    """App-log records from the group's stored positions in ``topic`` onward."""
    recs = distinct_records(_resumed(spark, tables_dir, LOG_TABLE, group, False, topic))
    return recs.select("partition", "offset", "timestamp", "value")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each stored position is behind the end of its partition."""
    return offsets.consumer_lag(_ledger(spark, tables_dir), _all_records(spark, tables_dir))


# Change data capture -------------------------------------------------------

CANAL_OUT = ["partition", "offset", "pos", "topic", "key", "value", "type"]
MAXWELL_OUT = ["partition", "offset", "topic", "key", "value", "type"]


def canal_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canal rows routed to per-table topics."""
    recs = _distinct(spark, tables_dir, CANAL_TABLE)
    return cdc.canal_routed(recs).select(*CANAL_OUT)


def maxwell_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maxwell rows routed to per-table topics."""
    recs = _distinct(spark, tables_dir, MAXWELL_TABLE)
    return cdc.maxwell_routed(recs).select(*MAXWELL_OUT)


def canal_resume_from_ledger(spark: SparkSession, tables_dir: str,
                             group: str = "canal_router") -> DataFrame:
    """Canal routing from the group's stored positions onward."""
    recs = distinct_records(_resumed(spark, tables_dir, CANAL_TABLE, group, False))
    return cdc.canal_routed(recs).select(*CANAL_OUT)


def maxwell_resume_from_ledger(spark: SparkSession, tables_dir: str,
                               group: str = "maxwell_router") -> DataFrame:
    """Maxwell routing from the group's stored positions onward."""
    recs = distinct_records(_resumed(spark, tables_dir, MAXWELL_TABLE, group, False))
    return cdc.maxwell_routed(recs).select(*MAXWELL_OUT)


def cdc_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canal and Maxwell records that cannot be routed, with a reason."""
    canal = cdc.rejects(cdc.parse_canal(_records(spark, tables_dir, CANAL_TABLE)))
    maxwell = cdc.rejects(cdc.parse_maxwell(_records(spark, tables_dir, MAXWELL_TABLE)))
    return (canal.unionByName(maxwell)
            .select("topic", "partition", "offset", "value", "reject_reason").distinct())


def cdc_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every source row after all Canal changes."""
    return cdc.canal_snapshot(_records(spark, tables_dir, CANAL_TABLE))


def cdc_table_snapshot_maxwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every source row after all Maxwell changes."""
    return cdc.maxwell_snapshot(_records(spark, tables_dir, TWIN_TABLE))


def cdc_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every source row with the time it was valid."""
    return cdc.maxwell_history(_records(spark, tables_dir, TWIN_TABLE))


def cdc_column_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source table's columns with their types over time."""
    return cdc.canal_column_history(_records(spark, tables_dir, CANAL_TABLE))


def cdc_snapshot_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns on which the Canal and Maxwell snapshots disagree."""
    return cdc.reconcile(cdc_table_snapshot(spark, tables_dir),
                         cdc_table_snapshot_maxwell(spark, tables_dir))


def maxwell_bootstrap_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table as re-read by a Maxwell bootstrap."""
    return dims.bootstrap_users(_records(spark, tables_dir, MAXWELL_TABLE))


def user_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user dimension after merging Maxwell user changes."""
    return dims.user_upsert(read_table(spark, tables_dir, "user_dim"),
                            _records(spark, tables_dir, MAXWELL_TABLE))


def province_dim_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The province dimension after merging Canal province changes."""
    return dims.province_upsert(read_table(spark, tables_dir, "province_dim"),
                                _records(spark, tables_dir, CANAL_TABLE))


# Orders --------------------------------------------------------------------

def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_from_maxwell(_records(spark, tables_dir, MAXWELL_TABLE))


def order_info_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders from the Maxwell stream."""
    return _orders(spark, tables_dir)


def order_info_typed_canal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders from the Canal stream."""
    return orders.orders_from_canal(_records(spark, tables_dir, CANAL_TABLE))


def order_first_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order flagged as its user's first or not."""
    return orders.first_order_flags(_orders(spark, tables_dir))


def order_province_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its province name and area code."""
    o = _orders(spark, tables_dir).select("id", "province_id")
    return orders.province_attributes(o, read_table(spark, tables_dir, "province_dim"))


def order_user_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its user's age group and gender."""
    o = _orders(spark, tables_dir).select("id", "user_id", "create_time")
    out = orders.user_attributes(o, read_table(spark, tables_dir, "user_dim"))
    return out.select("id", "user_id", "user_age_group", "user_gender")


def order_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order wide table."""
    return orders.order_wide(_orders(spark, tables_dir),
                             read_table(spark, tables_dir, "province_dim"),
                             read_table(spark, tables_dir, "user_dim"))


def order_detail_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their order, province and share of the order's amount."""
    return orders.order_detail_wide(
        cdc.maxwell_snapshot(_records(spark, tables_dir, MAXWELL_TABLE)),
        read_table(spark, tables_dir, "province_dim"))


def purchase_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed-in users per day, and how many of them ordered and paid that day,
    by the local time of the order data."""
    return funnel.daily_funnel(_start_logs(spark, tables_dir, dims.SOURCE_UTC_OFFSET),
                               _records(spark, tables_dir, MAXWELL_TABLE))


def order_turnover_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnover by hour, with the day's total so far and that of the day before."""
    return sales.hourly_turnover(_records(spark, tables_dir, MAXWELL_TABLE))


def order_user_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its buyer's level and gender when it was placed."""
    return sales.orders_with_user_then(_records(spark, tables_dir, MAXWELL_TABLE),
                                       read_table(spark, tables_dir, "user_dim"))


def order_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the app channel that its buyer used last before it."""
    return sales.orders_with_channel(_records(spark, tables_dir, MAXWELL_TABLE), _logs(spark, tables_dir))


def product_stats_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's displays, views, cart and favourite actions and sales by day."""
    return sales.product_days(_logs(spark, tables_dir), _records(spark, tables_dir, MAXWELL_TABLE))


# Operational database ------------------------------------------------------

def jdbc_query_json(spark: SparkSession, tables_dir: str,
                    query: str = "SELECT * FROM {user_dim}") -> DataFrame:
    """Each result row of ``query`` as one JSON object keyed by column name
    (or alias), beside the row's ``id``.

    The stored ``user_dim`` stands for the operational table: ``query`` runs
    on Spark SQL with ``{user_dim}`` bound to it.
    :func:`tidepool.sources.jdbc.jdbc_query_scan` runs the same query text
    on a live database.
    """
    result = spark.sql(query, user_dim=read_table(spark, tables_dir, "user_dim"))
    return rows_as_json(result, key="id")
