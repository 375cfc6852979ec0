"""App visits: a device's logs, cut where it was silent for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.json import integer_text, is_object, member, present, text
from tidepool.operators.logs import with_log


def device_logs(records: DataFrame) -> DataFrame:
    """``mid, ts, launch, page`` of every log with a device and a time.

    Logs of equal text count once: clients send a log again when they get no
    answer. Only a digest of the text is shuffled.
    """
    log = F.col("_log")
    found = with_log(records).where(is_object(member(log, "$.common"))).select(
        F.sha2(F.col("value").cast("binary"), 256).alias("_text"), text(log, "$.common.mid").alias("mid"),
        integer_text(log, "$.ts").alias("ts"), present(log, "$.start").alias("launch"),
        F.coalesce(is_object(member(log, "$.page")), F.lit(False)).alias("page"))
    return found.where("mid is not null and ts is not null").distinct().drop("_text")


def sessions(logs: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """One row per visit: a device's logs with no more than ``gap_ms`` between them.

    Logs that fall into the same stretch of ``gap_ms`` are always in one visit, so
    each stretch first becomes one row, combined before the shuffle. The sort by
    time then sees as many rows as a device was active for stretches, however many
    logs it sent.
    """
    step = max(gap_ms, 1)
    stretches = logs.groupBy("mid", F.expr(f"ts div {step}").alias("_at"), (F.col("ts") < 0).alias("_early")).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count_if("launch").alias("launches"), F.count_if("page").alias("pages"))
    in_time = Window.partitionBy("mid").orderBy("start_ts")
    # No difference: the first stretch, or one too far off for a 64-bit number.
    silence = F.try_subtract(F.col("start_ts"), F.lag("end_ts").over(in_time))
    opens = F.when(silence <= gap_ms, 0).otherwise(1)
    numbered = (stretches.withColumn("_opens", opens)
                .withColumn("_visit", F.sum("_opens").over(in_time)))
    return (numbered.groupBy("mid", "_visit")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("launches").alias("launches"), F.sum("pages").alias("pages"))
            .select("mid", "start_ts", "end_ts", (F.col("end_ts") - F.col("start_ts")).alias("duration_ms"),
                    "launches", "pages"))
