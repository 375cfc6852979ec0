"""Joins with a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default largest side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
# A side the optimizer estimates above this size (for files, their size on
# disk) is joined by shuffle without counting its rows.
BROADCAST_MAX_BYTES = 512 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, if it has one."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return None


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Runs a bounded job: it reads ``max_rows + 1`` rows at most.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on: Column | list[str] | str,
               how: str = "left", max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it is proven
    small (a bounded row count, skipped when the size estimate already rules
    it out); otherwise leave the strategy to the optimizer (sort-merge or
    shuffled hash join, with adaptive skew handling)."""
    if small.isStreaming:
        return big.join(small, on, how)
    est = estimated_bytes(small)
    if (est is None or est <= BROADCAST_MAX_BYTES) and fits(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def as_of(rows: DataFrame, versions: DataFrame, key: str, row_key: str, order: list[str],
          attributes: list[str]) -> DataFrame:
    """Each row with the ``attributes`` of the last version of its key that is not
    later than the row; nulls where there is none.

    Both sides have ``key`` as text and ``at`` as a whole number of seconds. Of
    several versions at one second the greatest in ``order`` holds. Rows without
    a key or time stay, without attributes; ``row_key`` tells rows apart.
    """
    moments = (versions.select(*moment(key), F.struct(*order, *attributes).alias("_version"))
               .where("_key is not null")
               .unionByName(rows.select(*moment(key, row_key), F.struct("*").alias("_row")),
                            allowMissingColumns=True))
    return with_last_version(moments, rows.columns, attributes)


def moment(key: str, row_key: str | None = None) -> list[Column]:
    """The key and second under which a version or row takes part in
    :func:`with_last_version`. A row without them gets a key of its own, a
    version none."""
    known = F.col(key).isNotNull() & F.col("at").isNotNull()
    alone = F.concat(F.lit("row "), F.col(row_key).cast("string")) if row_key else F.lit(None)
    return [F.when(known, F.concat(F.lit("key "), key)).otherwise(alone).alias("_key"),
            F.coalesce("at", F.lit(0)).alias("_at")]


def with_last_version(moments: DataFrame, columns: list[str], attributes: list[str]) -> DataFrame:
    """Every ``_row`` with the attributes of the last ``_version`` of its ``_key``
    up to its ``_at``.

    Neither side is joined on a range. Versions and rows of one key and second
    become one row first, combined before the shuffle, so the sort by time sees at
    most one row a second for a key, however common it is.
    """
    seconds = moments.groupBy("_key", "_at").agg(F.max("_version").alias("_version"),
                                                 F.collect_list("_row").alias("_rows"))
    so_far = Window.partitionBy("_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (seconds.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
            .select("_version", F.explode("_rows").alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in columns],
                    *[F.col(f"_version.{a}").alias(a) for a in attributes]))
