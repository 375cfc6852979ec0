"""Topic record frames.

A record frame holds the records of one or more topics as a consumer sees
them: ``topic, partition, offset, timestamp, key, value``, the columns of
Spark's Kafka source with key and value as text. The same frame can come
from a live Kafka subscription or from records stored as Parquet, so every
job runs unchanged on either.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tidepool.operators.joins import BROADCAST_MAX_ROWS, join_small
from tidepool.session import checkpoint_root

RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

# Partition first: sorts on the key compare numbers before the (constant) topic.
RECORD_KEY = ["partition", "offset", "topic"]

# Most partitions one topic is expected to have; positions are broadcast
# below this bound and shuffled above it.
MAX_TOPIC_PARTITIONS = 100_000

# Kafka's number for the end of a partition.
LATEST = -1

# Scans of fewer splits than this (4 GB at Spark's usual split size) may be
# spread over the cluster.
FEW_SPLITS = 32


def read_records(spark: SparkSession, path: str, spread_out: bool = True) -> DataFrame:
    """Stored records of a topic, as a batch record frame.

    ``spread_out=False`` leaves the scan's splits as they are, for plans
    whose first step is a shuffle anyway (such as removing copies).
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return spread(df) if spread_out else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a small batch frame over all task slots.

    Parsing JSON dominates the cost of every job, so a table stored as a few
    splits would otherwise be parsed by a few tasks. What is moved is bounded by
    :data:`FEW_SPLITS`; larger tables are read as their files lie.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(slots, FEW_SPLITS):
        return df.repartition(slots)
    return df


def read_kafka(spark: SparkSession, topic: str, bootstrap_servers: str, *,
               group_id: str | None = None,
               starting_offsets: str = "latest",
               streaming: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic`` on a Kafka cluster as a record frame.

    ``starting_offsets`` is ``latest``, ``earliest`` or the JSON of
    :func:`starting_offsets_json`; once a stream has a checkpoint, the
    checkpoint decides where it resumes. Needs Spark's Kafka connector on
    the class path.
    """
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic)
         .option("startingOffsets", starting_offsets))
    if group_id:
        r = r.option("kafka.group.id", group_id)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    df = r.load()
    return df.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def distinct_records(records: DataFrame, few_splits: int = FEW_SPLITS) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    A consumer that restarts re-reads records, which land in storage as exact
    copies; they must count once. Stored tables of more than ``few_splits`` splits
    keep their messages where they are: only record keys are shuffled, to find the
    few that occur again. Smaller ones are dealt out by range. Either way a task
    holds consecutive records if the files do.
    """
    if records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    repeated = None
    if records.rdd.getNumPartitions() > few_splits:
        repeated = _repeated_keys(records)
    if repeated is None:
        # The range holds all copies of a record, so they are dropped in place.
        return records.repartitionByRange(*RECORD_KEY[:2]).dropDuplicates(RECORD_KEY)
    same = [F.col(c) == F.col(f"_{c}") for c in RECORD_KEY]
    kept = F.col("_kept").isNull() | (F.col("_kept") == F.struct("_file", "_row"))
    return (records.select("*", *_file_place()).join(F.broadcast(repeated), same, "left")
            .where(kept).select(*records.columns))


def _file_place() -> list[Column]:
    """Where a stored record lies: a hash of its file's path, and its row there."""
    return [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]


def _repeated_keys(records: DataFrame) -> DataFrame | None:
    """The keys of records with copies, and the place of the copy to keep; None if
    the records come from no file or the list is too long to send to every task."""
    try:
        placed = records.select(*RECORD_KEY, *_file_place())
    except AnalysisException:
        return None
    checkpoint_root(records.sparkSession)
    repeated = (placed.groupBy(*[F.col(c).alias(f"_{c}") for c in RECORD_KEY])
                .agg(F.min(F.struct("_file", "_row")).alias("_kept"), F.count("*").alias("_copies"))
                .where("_copies > 1").drop("_copies").checkpoint())
    return repeated if repeated.count() <= BROADCAST_MAX_ROWS else None


def first_records(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct records in ``(partition, offset)`` order.

    Only the narrow record keys are shuffled to find the first ``n`` (copies
    collapse on the map side and each task hands on at most ``n`` keys); the
    full records are then picked with a broadcast semi join on those ``n``
    keys, so the payload of the rest of the topic never moves.
    """
    pos = ["partition", "offset"]
    keys = records.select(*pos).distinct().orderBy(*pos).limit(n)
    # The limit bounds the keys at n rows, so no count is needed to prove it.
    if n <= BROADCAST_MAX_ROWS:
        keys = F.broadcast(keys)
    picked = records.join(keys, pos, "left_semi")
    return picked.dropDuplicates(pos).orderBy(*pos)


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after stored positions.

    ``positions`` has ``partition_id`` and ``topic_offset`` (the next offset
    to read) for the partitions of the records' topic. A partition with a
    position keeps offsets ``>= topic_offset``; a partition without one is
    read from its first record. The positions are at most one row per topic
    partition, so they are broadcast after a size check.
    """
    pos = positions.select(
        F.col("partition_id").alias("_pos_partition"),
        F.col("topic_offset").alias("_pos_offset"))
    joined = join_small(records, pos,
                        records["partition"] == pos["_pos_partition"],
                        "left", max_rows=MAX_TOPIC_PARTITIONS)
    kept = joined.filter(F.col("_pos_offset").isNull()
                         | (F.col("offset") >= F.col("_pos_offset")))
    return kept.drop("_pos_partition", "_pos_offset")


def starting_offsets_json(positions: DataFrame, topic: str, partitions: int = 0) -> str:
    """Kafka ``startingOffsets`` JSON for a topic from stored positions.

    Used to seed a new stream; the positions are one row per partition of
    one topic, bounded by the topic's partition count. Kafka wants every
    partition named: of the first ``partitions`` those without a position start
    at their latest record.
    """
    rows = positions.select("partition_id", "topic_offset").take(
        MAX_TOPIC_PARTITIONS + 1)
    if len(rows) > MAX_TOPIC_PARTITIONS:
        raise ValueError("more positions than a topic has partitions")
    if not rows:
        return "latest"
    latest = {str(p): LATEST for p in range(partitions)}
    return json.dumps({topic: latest | {str(r.partition_id): int(r.topic_offset) for r in rows}})
