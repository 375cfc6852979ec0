"""Helpers for intermediate tables and for Python work on large texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import checkpoint_root

# A staged table of at most this many rows is sent whole to every task.
BROADCAST_ROWS = 300_000
# Rows whose new values are held in a task's memory at once.
SLICE_ROWS = 256


def stage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def join_staged(big: DataFrame, staged: DataFrame, on: Column, how: str = "left") -> DataFrame:
    """Join with a staged table of narrow rows: broadcast when its row count
    proves it small, else left to the optimizer."""
    small = staged.count() <= BROADCAST_ROWS
    return big.join(F.broadcast(staged) if small else staged, on, how)


def number_in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group (0, 1, 2 and so on in
    ``order``) and the group's ``total`` of rows. The group must not be null.

    The rows are sorted across the cluster; only the number of each group's rows
    in each partition is summed up, so a group may hold any share of them.
    """
    placed = stage(stage(rows.withColumn("_tie", F.monotonically_increasing_id()))
                   .repartitionByRange(group, *order, "_tie")
                   .sortWithinPartitions(group, *order, "_tie").drop("_tie")
                   .withColumn("_row", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright("_row", 33)))
    whole = Window.partitionBy("_of")
    before = whole.orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(placed.groupBy(F.col(group).alias("_of"), F.col("_part").alias("_in"))
                   .agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
                   .select("_of", "_in", "_first", F.sum("_n").over(whole).alias("total"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    return (join_staged(placed, starts, (F.col(group) == F.col("_of")) & (F.col("_part") == F.col("_in")),
                        "inner")
            .withColumn("place", F.col("_start") + F.col("_row") - F.col("_first"))
            .drop("_of", "_in", "_first", "_start", "_row", "_part"))


def add_column(df: DataFrame, source: str, column: str, kind: T.DataType,
               prepare: Callable[[], Callable[[object], object]]) -> DataFrame:
    """``df`` with a column computed in Python from ``source``; a column of that
    name is replaced.

    ``prepare`` runs once per task and returns the function of one value. New
    values leave the task slice by slice, so a task never holds those of a
    whole batch.
    """
    kept = df.drop(column) if column != source else df.withColumnRenamed(column, "_source")
    at = kept.columns.index("_source" if column == source else source)
    schema = T.StructType([*kept.schema.fields, T.StructField(column, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(start, SLICE_ROWS)
                values = pa.array([make(v.as_py()) for v in rows.column(at)],
                                  pa.binary() if kind == T.BinaryType() else pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, values], names=schema.names)

    out = kept.mapInArrow(run, schema)
    return out.drop("_source") if column == source else out
