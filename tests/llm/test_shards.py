"""Placement on shards: even, numbered without gaps, and stable as trees grow."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.llm import shards


def placed(spark, tree, n=6000):
    df = shards.assign_shards(spark.range(n), "id", tree)
    return {r.id: r.shard for r in df.collect()}


@pytest.mark.parametrize("added", [0, 1, 2])
def test_one_more_shard_only_receives(spark, added):
    before = placed(spark, shards.build_tree(added=added))
    after = placed(spark, shards.build_tree(added=added + 1))
    moved = {k for k in before if before[k] != after[k]}
    assert {after[k] for k in moved} == {24 + added}
    assert len(moved) == pytest.approx(6000 / (25 + added), rel=0.3)
    assert all(170 < c < 340 for c in Counter(before.values()).values())


def test_weights_move_rows_only_in_or_out_of_their_subtree(spark):
    tree = shards.build_tree()
    heavier = (shards.Node("0", 16.0, tree[0].children), *tree[1:])
    before, after = placed(spark, tree), placed(spark, heavier)
    assert all(after[k] < 8 for k in before if before[k] != after[k])
    assert sum(s < 8 for s in after.values()) == pytest.approx(3000, rel=0.1)


def test_slots_have_no_gaps_with_odd_rows(spark):
    rows = [(i % 40, "x", 1) for i in range(400)] + [(None, None, 2)] * 30
    df = spark.createDataFrame(rows, "id int, slot string, shard int")
    out = shards.number_slots(shards.assign_shards(df, "id", shards.build_tree()),
                              ["id"]).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 430
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in out if r.id is None}) == 1
    empty = shards.assign_shards(df.where(F.lit(False)), "id", shards.build_tree())
    assert shards.number_slots(empty, ["id"]).count() == 0
