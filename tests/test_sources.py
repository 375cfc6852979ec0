"""Record frames: the first records of a topic, removing copies, resuming
positions, and topic tables."""

import json
import os

from pyspark.sql import functions as F

from tidepool.plans import batch
from tidepool.sinks.topics import to_topic_tables, unkeyed
from tidepool.sources.topics import (distinct_records, first_records, read_records,
                                     starting_offsets_json)

from .conftest import tables
from .frames import records


def test_first_records_count_copies_once(spark):
    # The first record is copied many times; it must still count once.
    vals = [(0, 1, "a")] * 50 + [(0, 2, "b"), (1, 0, "c"), (0, 2, "b"), (1, 5, "d"), (0, 7, "e")]
    recs = records(spark, vals).select("partition", "offset", "value")
    got = [(r.partition, r.offset, r.value) for r in first_records(recs, 3).collect()]
    assert got == [(0, 1, "a"), (0, 2, "b"), (0, 7, "e")]
    everything = [(r.partition, r.offset) for r in first_records(recs, 100).collect()]
    assert everything == [(0, 1), (0, 2), (0, 7), (1, 0), (1, 5)]
    assert first_records(recs, 0).count() == 0


def test_distinct_records_keep_resent_values_at_other_offsets(spark):
    # A client retry is the same body at a new offset: it is a new record.
    recs = records(spark, [(0, 1, "x"), (0, 1, "x"), (0, 2, "x"), (1, 1, "x")])
    got = sorted((r.partition, r.offset) for r in distinct_records(recs).collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


def test_starting_offsets_from_stored_positions(spark):
    pos = spark.createDataFrame([(0, 10), (2, 7)], "partition_id int, topic_offset bigint")
    assert json.loads(starting_offsets_json(pos, "app_log")) == {"app_log": {"0": 10, "2": 7}}
    assert starting_offsets_json(pos.limit(0), "app_log") == "latest"


def test_topic_tables_keep_one_folder_per_topic(spark, scratch):
    recs = records(spark, [(0, 1, '{"a":1}'), (0, 2, '{"b":2}')])
    topic = F.when(F.col("offset") == 1, "TOPIC_A").otherwise("TOPIC_B").alias("topic")
    out = unkeyed(recs.select("partition", "offset", "value", topic))
    to_topic_tables(out, f"{scratch}/topics")
    folders = sorted(f for f in os.listdir(f"{scratch}/topics") if f.startswith("topic="))
    assert folders == ["topic=TOPIC_A", "topic=TOPIC_B"]
    back = spark.read.parquet(f"{scratch}/topics")
    got = sorted((r.topic, r.offset, r.key) for r in back.collect())
    assert got == [("TOPIC_A", 1, None), ("TOPIC_B", 2, None)]


def test_query_rows_as_json_follow_aliases(spark):
    df = batch.jdbc_query_json(spark, tables("odd"),
                               "SELECT id, login_name AS login, NULL AS gone FROM {user_dim}")
    row = df.orderBy("id").first()
    assert set(json.loads(row.json)) == {"id", "login"}


def test_copies_are_found_by_their_keys_alone(spark, scratch):
    rows = [(0, n, f"v{n}") for n in range(100)] + [(0, 7, "v7")] * 3 + [(1, 7, "x")]
    records(spark, rows).repartition(4).write.parquet(f"{scratch}/t")
    stored = read_records(spark, f"{scratch}/t", spread_out=False)
    for few_splits in (0, 100):
        found = distinct_records(stored, few_splits)
        assert sorted((r.partition, r.offset, r.value) for r in found.collect()) == sorted(set(rows))
    plan = distinct_records(stored, 0)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan, plan


def test_tasks_hold_consecutive_records(spark):
    recs = distinct_records(records(spark, [(n % 3, n, "v") for n in range(3000)] * 2))
    held = recs.groupBy(F.spark_partition_id()).agg(
        F.min(F.struct("partition", "offset")).alias("first"), F.max(F.struct("partition", "offset")).alias("last"))
    ends = [e for r in held.orderBy("first").collect() for e in (r["first"], r["last"])]
    assert ends == sorted(ends)


def test_partitions_without_a_position_start_at_the_latest_record(spark):
    pos = spark.createDataFrame([(1, 10)], "partition_id int, topic_offset bigint")
    assert json.loads(starting_offsets_json(pos, "t", 3)) == {"t": {"0": -1, "1": 10, "2": -1}}
