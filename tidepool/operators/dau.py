"""Daily active devices.

A start log is parsed into the device's attributes and the event day and
hour of its ``ts``; each device's first start log of each day, by arrival,
becomes one detail row. Counts by day, hour and attribute are built on
those rows.

The dedup is a grouped ``min`` of a struct that leads with the arrival
order: Spark combines it map-side, so one device that sends a third of all
logs still reaches the shuffle as one row per map task, and identical copies
of a record collapse for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json import integer_text, is_object, present, text, with_parsed_object
from tidepool.functions.time import day_number, day_text, hour_text

DAU_COLUMNS = ["mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]
ARRIVAL_ORDER = ["timestamp", "offset", "partition"]
# The arrival order of a stored row, kept beside it so that a later batch
# can tell whether its candidate arrived before the stored one.
ARRIVAL_COLUMNS = ["arrival_ts", "arrival_offset", "arrival_partition"]
INDEX_PREFIX = "dau_info_"


def parse_start_logs(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse app logs into start-log columns.

    Adds ``is_start``, the five ``common`` members as text, ``ts`` as epoch
    milliseconds, ``dt`` and ``hr`` in ``tz``, and ``reject_reason``: the
    first failing check of ``not_json`` (any record), then, for start logs
    only, ``no_common``, ``no_mid`` and ``bad_ts``. A start log is usable
    when ``is_start`` holds and ``reject_reason`` is null.
    """
    df = with_parsed_object(
        records.select("topic", "partition", "offset", "timestamp", "value"),
        "value", "_log")
    v = F.col("_log")
    ts = integer_text(v, "$.ts")
    is_start = v.isNotNull() & present(v, "$.start")
    common_ok = is_object(F.variant_get(v, "$.common", "variant"))
    mid = text(v, "$.common.mid")
    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~is_start, F.lit(None))
              .when(~common_ok, F.lit("no_common"))
              .when(mid.isNull(), F.lit("no_mid"))
              .when(ts.isNull(), F.lit("bad_ts")))
    parsed = df.select(
        "topic", "partition", "offset", "timestamp", "value",
        F.coalesce(is_start, F.lit(False)).alias("is_start"),
        mid.alias("mid"),
        text(v, "$.common.uid").alias("uid"),
        text(v, "$.common.ar").alias("ar"),
        text(v, "$.common.ch").alias("ch"),
        text(v, "$.common.vc").alias("vc"),
        ts.alias("ts"),
        reason.alias("reject_reason"),
    )
    ok_ts = F.when(F.col("reject_reason").isNull() & F.col("is_start"), F.col("ts"))
    return (parsed
            .withColumn("dt", day_text(ok_ts, tz))
            .withColumn("hr", hour_text(ok_ts, tz)))


def usable_start_logs(parsed: DataFrame) -> DataFrame:
    """Start logs that passed every check."""
    return parsed.filter(F.col("is_start") & F.col("reject_reason").isNull())


def start_log_rejects(parsed: DataFrame) -> DataFrame:
    """Records the daily-active job cannot use, with ``reject_reason``."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reject_reason")


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  columns: list[str], order_as: list[str] | None = None) -> DataFrame:
    """For each key, the row that is smallest in ``order``.

    ``order`` must make rows unique within a key, up to identical copies.
    Planned as a partial aggregate before the shuffle and a final one after
    it, so a hot key is reduced on the map side. With ``order_as``, the
    winner's ``order`` columns are kept under those names.
    """
    rest = [c for c in columns if c not in keys]
    winner = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    kept = [F.col(f"_w.{c}").alias(a) for c, a in zip(order, order_as or [])]
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in rest], *kept)


def first_launch_per_day(start_logs: DataFrame, with_arrival: bool = False) -> DataFrame:
    """One row per ``(dt, mid)``: the device's first start log to arrive.

    ``with_arrival`` keeps the winner's arrival order as
    :data:`ARRIVAL_COLUMNS`, for sinks that merge batches by it.
    """
    rows = first_per_key(start_logs, ["dt", "mid"], ARRIVAL_ORDER,
                         ["uid", "ar", "ch", "vc", "hr", "ts"],
                         ARRIVAL_COLUMNS if with_arrival else None)
    return rows.select(*DAU_COLUMNS, *(ARRIVAL_COLUMNS if with_arrival else []))


def dau_index_route(rows: DataFrame, prefix: str = INDEX_PREFIX,
                    day: str = "dt") -> DataFrame:
    """Address each row to its daily index: ``_index`` is ``prefix`` and the
    ``day`` column, ``_id`` the device id. Arrival columns, when present,
    are carried along."""
    extra = [c for c in ARRIVAL_COLUMNS if c in rows.columns]
    return rows.select(F.concat(F.lit(prefix), F.col(day)).alias("_index"),
                       F.col("mid").alias("_id"), *DAU_COLUMNS, *extra)


def relocate_to_event_day(docs: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Daily-index documents moved to the index of their event day.

    An index named for the day a row was written holds late rows of the day
    before. Each ``(dt, mid)`` keeps the document from the earliest-named
    index (written first, so the first launch seen), then ``_id``; it is
    filed under ``prefix`` and its ``dt`` with ``_id`` the device id. The
    choice is a grouped ``min``, combined on the map side.
    """
    rest = ["uid", "ar", "ch", "vc", "hr", "ts"]
    kept = first_per_key(docs, ["dt", "mid"], ["_index", "_id"], rest)
    return dau_index_route(kept.select(*DAU_COLUMNS), prefix)


def daily_device_counts(start_logs: DataFrame) -> DataFrame:
    """Distinct devices per day: ``dt, devices``."""
    return (start_logs.select("dt", "mid").distinct()
            .groupBy("dt").agg(F.count(F.lit(1)).alias("devices")))


# log2 of the HyperLogLog sketch size: 2^14 buckets, about 0.8 % standard error.
SKETCH_LG_K = 14


def daily_device_sketches(start_logs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of device ids per day: ``dt, sketch``.

    Sketches are small binary values that merge with ``hll_union_agg``,
    so days, or stored sketches of earlier batches, combine without
    revisiting any log. Built per task and merged after the shuffle: no
    device id is shuffled, and repeated records change nothing. Ids get a
    prefix because sketches pass over empty text.
    """
    device = F.concat(F.lit("mid:"), "mid")
    return start_logs.groupBy("dt").agg(F.hll_sketch_agg(device, lg_k).alias("sketch"))


def approx_daily_device_counts(start_logs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct devices per day: ``dt, devices_approx``."""
    return daily_device_sketches(start_logs, lg_k).select(
        "dt", F.hll_sketch_estimate("sketch").alias("devices_approx"))


def devices_by_every_combination(start_logs: DataFrame,
                                 dimensions: tuple[str, ...] = ("dt", "ar", "ch", "vc"),
                                 lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct devices for every combination of the dimensions' values
    and every subtotal. ``grouped_by`` names the dimensions that a row is for; the
    others are null. Each log enters one sketch; the subtotals merge sketches."""
    device = F.concat(F.lit("mid:"), "mid")
    finest = start_logs.groupBy(*dimensions).agg(F.hll_sketch_agg(device, lg_k).alias("_sketch"))
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    return (finest.cube(*dimensions)
            .agg(names.alias("grouped_by"), F.hll_union_agg("_sketch").alias("_sketch"))
            .select("grouped_by", *dimensions,
                    F.hll_sketch_estimate("_sketch").cast("double").alias("devices_approx")))


def hourly_first_launch_counts(dau_rows: DataFrame) -> DataFrame:
    """Devices whose first launch of the day falls in each hour."""
    return dau_rows.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


def counts_by_dimension(dau_rows: DataFrame,
                        dimensions: tuple[str, ...] = ("ar", "ch", "vc")) -> DataFrame:
    """Devices per day for each value of each attribute of their first
    launch; a null attribute is its own value."""
    long = dau_rows.unpivot(["dt"], list(dimensions), "dimension", "value")
    return long.groupBy("dt", "dimension", "value").agg(
        F.count(F.lit(1)).alias("devices"))


def retention(start_logs: DataFrame, tz: str = "UTC", after: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per day, its active ``devices`` and how many of them are active again
    exactly so many days later (``back_1d``, ``back_7d``).

    Each active day of a device also vouches for the days before it that it is
    a return to. One aggregate per device and day, combined on the map side,
    then finds both; no join of the logs with themselves.
    """
    shifts = F.explode(F.array(*[F.lit(n) for n in (0, *after)])).alias("_shift")
    seen = start_logs.select("mid", "dt", day_number(F.col("ts"), tz).alias("_day"), shifts)
    flags = [F.max(F.col("_shift") == n).cast("int").alias(f"back_{n}d") for n in after]
    days = (seen.groupBy("mid", (F.col("_day") - F.col("_shift")).alias("_day"))
            .agg(F.max(F.when(F.col("_shift") == 0, F.col("dt"))).alias("dt"), *flags)
            .filter(F.col("dt").isNotNull()))
    return days.groupBy("dt").agg(F.count(F.lit(1)).alias("devices"),
                                  *[F.sum(f"back_{n}d").alias(f"back_{n}d") for n in after])
