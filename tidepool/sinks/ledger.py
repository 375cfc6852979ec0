"""The offset ledger: a folder of commits, each a small Parquet folder.

A commit adds the current positions of one consumer group in one topic and
changes nothing that is stored, so jobs that finish together keep each
other's positions and an interrupted commit leaves the ledger as it was. The
latest commit of an entry counts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import offsets
from tidepool.sinks.tables import delete_folder, table_exists

LEDGER_SCHEMA = "group_id string, topic string, partition_id int, topic_offset bigint"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored positions. Files without a commit time, such as a ledger
    taken over from elsewhere, count as the oldest commit."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    commits = (spark.read.schema(f"{LEDGER_SCHEMA}, committed_at bigint")
               .option("recursiveFileLookup", "true").parquet(path))
    latest = F.max_by("topic_offset", F.coalesce("committed_at", F.lit(0)))
    return commits.groupBy(*offsets.LEDGER_KEY).agg(latest.alias("topic_offset"))


def commit_offsets(spark: SparkSession, path: str, records: DataFrame,
                   group: str, topic: str) -> str | None:
    """Store the exclusive end offset of every partition of ``topic`` in
    ``records`` for ``group`` and return the commit's folder. Other entries
    stay; an empty batch changes nothing and returns None; committing the same
    batch again gives the same positions."""
    ends = offsets.end_offsets(records.filter(records["topic"] == topic))
    if ends.isEmpty():
        return None
    own = read_ledger(spark, path).where((F.col("group_id") == group) & (F.col("topic") == topic))
    positions = offsets.ledger_commit(own, ends, offsets.group_topic_map(spark, {group: topic}))
    folder = f"{path}/commit-{uuid.uuid4().hex}"
    (positions.withColumn("committed_at", F.lit(time.time_ns() // 1000))
     .coalesce(1).write.parquet(folder))
    return folder


class StreamCommits:
    """The commits of one stream, one per micro-batch.

    Each holds all positions of the group, so older ones are not needed. The
    stream keeps its last two, one for readers that have just listed it, and
    removes those it made before.
    """

    def __init__(self, spark: SparkSession, path: str, group: str, topic: str):
        self.spark, self.path, self.group, self.topic = spark, path, group, topic
        self.made: list[str] = []

    def commit(self, records: DataFrame) -> None:
        folder = commit_offsets(self.spark, self.path, records, self.group, self.topic)
        if folder:
            self.made.append(folder)
        while len(self.made) > 2:
            delete_folder(self.spark, self.made.pop(0))
