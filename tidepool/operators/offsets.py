"""Stream progress: offset ranges, the offset ledger and consumer lag.

The ledger stores, per consumer group, topic and partition, the next offset
to read (the exclusive end of what was processed). It is a small table, one
row per partition of each consumed topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEDGER_KEY = ["group_id", "topic", "partition_id"]
LEDGER_COLUMNS = LEDGER_KEY + ["topic_offset"]

# The consumer group of each job, and the topic it reads.
GROUP_TOPICS = {
    "dau_consumer": "app_log",
    "canal_router": "db_canal",
    "maxwell_router": "db_maxwell",
}


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ``[from_offset, until_offset)`` range of each topic partition and
    the number of distinct offsets in it.

    Copies are removed on the full record key first (a balanced shuffle),
    so the per-partition count is a plain partial aggregate even when one
    partition holds most of the records.
    """
    offsets = records.select("topic", "partition", "offset").distinct()
    return offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))


# Offsets that one task sorts to find where they break off, as a power of two.
STRETCH_BITS = 20


def offset_stretches(records: DataFrame) -> DataFrame:
    """Each topic partition as alternating stretches of offsets that were
    ``received`` and that are ``missing``, from its first to its last record.

    Blocks of offsets are sorted apart, so a partition may hold any share of all
    records; only the stretches that they find are put in order per partition.
    Copies of a record change nothing.
    """
    place = ["topic", "partition"]
    within = Window.partitionBy(*place, "_block").orderBy("offset")
    blocks = records.select(*place, "offset", F.shiftright("offset", STRETCH_BITS).alias("_block"))

    def grouped(rows: DataFrame, window, by: list[str], breaks) -> DataFrame:
        """Neighbouring rows as one stretch, cut where ``breaks`` holds."""
        cut = rows.withColumn("_cut", F.coalesce(breaks.cast("int"), F.lit(0)))
        return (cut.withColumn("_run", F.sum("_cut").over(window)).groupBy(*by, "_run")
                .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
                .drop("_run"))

    pieces = grouped(blocks.withColumns({"from_offset": F.col("offset"), "until_offset": F.col("offset") + 1}),
                     within, [*place, "_block"], F.col("offset") > F.lag("offset").over(within) + 1)
    along = Window.partitionBy(*place).orderBy("from_offset")
    received = grouped(pieces, along, place, F.col("from_offset") > F.lag("until_offset").over(along))
    following = F.lead("from_offset").over(along)
    stretch = lambda start, end, status: F.struct(start.alias("from_offset"), end.alias("until_offset"),
                                                  F.lit(status).alias("status"))
    both = F.array(stretch(F.col("from_offset"), F.col("until_offset"), "received"),
                   stretch(F.col("until_offset"), F.col("_next"), "missing"))
    return (received.withColumn("_next", following).select(*place, F.inline(both))
            .where("until_offset is not null")
            .select(*place, "from_offset", "until_offset", "status",
                    (F.col("until_offset") - F.col("from_offset")).alias("offsets")))


def end_offsets(records: DataFrame) -> DataFrame:
    """The exclusive end offset of each topic partition."""
    return records.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"))


def group_topic_map(spark: SparkSession, groups: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(list(groups.items()), "group_id string, topic string")


def ledger_lookup(ledger: DataFrame, group: str, topic: str) -> DataFrame:
    """One group's stored positions in one topic: ``partition_id,
    topic_offset``. Parameters are compared as values, never spliced into
    SQL text."""
    return (ledger.filter((F.col("group_id") == F.lit(group))
                          & (F.col("topic") == F.lit(topic)))
            .select("partition_id", "topic_offset"))


def ledger_commit(ledger: DataFrame, ends: DataFrame,
                  groups: DataFrame) -> DataFrame:
    """The ledger after committing a processed batch.

    ``ends`` has ``topic, partition, end_offset`` for the partitions in the
    batch; ``groups`` maps ``group_id`` to the ``topic`` it consumes.
    Each group's entry for a partition in the batch becomes that partition's
    ``end_offset``; every other entry is kept. Committing the same batch
    twice gives the same ledger.
    """
    new = (ends.join(groups, "topic")
           .select("group_id", "topic",
                   F.col("partition").alias("partition_id"),
                   F.col("end_offset").alias("topic_offset")))
    # One read of each side: union, then per entry the new value if any.
    both = (ledger.select(*LEDGER_COLUMNS, F.lit(0).alias("_src"))
            .unionByName(new.select(*LEDGER_COLUMNS, F.lit(1).alias("_src"))))
    return both.groupBy(*LEDGER_KEY).agg(
        F.max_by("topic_offset", "_src").alias("topic_offset"))


def consumer_lag(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """How far each ledger entry is behind the end of its partition.

    ``end_offset`` is null for a partition without records; ``lag`` is
    negative for an entry that points past the end.
    """
    ends = end_offsets(records)
    joined = ledger.join(
        ends, (ledger["topic"] == ends["topic"])
        & (ledger["partition_id"] == ends["partition"]), "left")
    return joined.select(
        ledger["group_id"], ledger["topic"], ledger["partition_id"],
        ledger["topic_offset"], ends["end_offset"],
        (ends["end_offset"] - ledger["topic_offset"]).alias("lag"))
