"""App-log checks, the launch/event split and the daily archive lines.

An app log is one JSON object. A launch log carries a top-level ``start``
member that is not JSON null (objects, empty strings and ``false`` count);
every other object is an event log. Values that are not exactly one JSON
object are set aside with a reason instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json import (integer_text, is_object, present, stripped, text,
                                     with_parsed_object)
from tidepool.functions.time import utc_day_of_timestamp

START_TOPIC = "LOG_START"
EVENT_TOPIC = "LOG_EVENT"
NOT_JSON = "not_json"


# Where a record comes from, besides its topic position: the file of a log line.
SOURCE_FILE = "source_file"


def _file_column(records: DataFrame) -> list[str]:
    return [SOURCE_FILE] if SOURCE_FILE in records.columns else []


def with_log(records: DataFrame, name: str = "_log") -> DataFrame:
    """Adds the parsed log as a VARIANT column (null when not an object)."""
    return with_parsed_object(records, "value", name)


def split_logs(records: DataFrame, start_topic: str = START_TOPIC,
               event_topic: str = EVENT_TOPIC) -> DataFrame:
    """Accepted logs with the topic each one is published to.

    Keeps the record's position and arrival time, and for a line of a log file
    that file; ``value`` is unchanged.
    """
    df = with_log(records)
    return (df.filter(F.col("_log").isNotNull())
            .select("partition", "offset", "timestamp",
                    F.when(present(F.col("_log"), "$.start"), F.lit(start_topic))
                    .otherwise(F.lit(event_topic)).alias("topic"),
                    "value", *_file_column(records)))


def log_rejects(records: DataFrame) -> DataFrame:
    """Records whose value is not one JSON object, with ``reject_reason``."""
    return (with_log(records)
            .filter(F.col("_log").isNull())
            .select("topic", "partition", "offset", "timestamp", "value",
                    F.lit(NOT_JSON).alias("reject_reason"), *_file_column(records)))


def archive_lines(accepted: DataFrame) -> DataFrame:
    """One archive line per accepted log, filed under its UTC arrival day."""
    return accepted.select(
        "partition", "offset",
        utc_day_of_timestamp(F.col("timestamp")).alias("ingest_date"),
        stripped(F.col("value")).alias("line"), *_file_column(accepted))


def event_members(records: DataFrame) -> DataFrame:
    """Event logs unpacked as in :func:`event_details`, with ``body`` still parsed (a
    VARIANT) and members that are not objects."""
    log = F.col("_log")

    def one(kind: str, path: str) -> Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), F.lit(0).alias("pos"),
                                F.variant_get(log, path, "variant").alias("body")))

    def each(kind: str, path: str) -> Column:
        items = F.try_variant_get(log, path, "array<variant>")
        found = F.transform(items, lambda body, i: F.struct(
            F.lit(kind).alias("kind"), i.cast("int").alias("pos"), body.alias("body")))
        return F.coalesce(found, F.array().cast("array<struct<kind:string,pos:int,body:variant>>"))

    details = F.concat(one("page", "$.page"), one("error", "$.err"),
                       each("display", "$.displays"), each("action", "$.actions"))
    events = with_log(records).filter(log.isNotNull() & ~present(log, "$.start"))
    rows = (events.select("partition", "offset", text(log, "$.common.mid").alias("mid"),
                          text(log, "$.common.uid").alias("uid"),
                          text(log, "$.page.page_id").alias("page_id"),
                          integer_text(log, "$.ts").alias("_ts"), F.explode(details).alias("_d"))
            .filter(F.col("_d.body").isNotNull()))
    own = F.when(F.col("_d.kind") == "action", integer_text(F.col("_d.body"), "$.ts"))
    return rows.select("partition", "offset", "_d.kind", "_d.pos", "mid", "uid", "page_id",
                       F.coalesce(own, F.col("_ts")).alias("ts"), "_d.body")


def event_details(records: DataFrame) -> DataFrame:
    """Event logs unpacked: one row per page view, display, action and error.

    ``kind`` says which, ``pos`` is the place in the log's array (0 for a page
    or an error) and ``body`` the object itself. Members that are not objects
    give no row. An action has its own time; everything else has the log's.
    """
    return (event_members(records).filter(F.coalesce(is_object(F.col("body")), F.lit(False)))
            .withColumn("body", F.to_json("body")))
