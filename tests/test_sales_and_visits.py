"""Visits, as-of joins, offset stretches and the device cube on hand-made rows."""

import json

import pytest
from pyspark.sql import functions as F

from tidepool.operators import dau, offsets, sales, visits
from tidepool.operators.joins import as_of
from tidepool.plans import batch

from .conftest import tables

LOGS = "mid string, ts bigint, launch boolean, page boolean"


def visits_of(spark, times, gap_ms):
    logs = spark.createDataFrame([("m", t, False, True) for t in times], LOGS)
    return sorted((r.start_ts, r.end_ts, r.pages) for r in visits.sessions(logs, gap_ms).collect())


def test_visits_end_after_the_gap_only(spark):
    assert visits_of(spark, [0, 10, 20, 31, -10, -21], 10) == [(-21, -21, 1), (-10, 20, 4), (31, 31, 1)]
    assert visits_of(spark, [5, 5, 6], 0) == [(5, 5, 2), (6, 6, 1)]
    far = 2 ** 63 - 1
    assert visits_of(spark, [-far, far, 1], 1000) == [(-far, -far, 1), (1, 1, 1), (far, far, 1)]


def test_as_of_keeps_every_row(spark):
    rows = spark.createDataFrame([(1, "a", 10), (2, "a", 9), (3, None, 10), (4, "a", None), (5, "b", 10),
                                  (6, "a", 10)], "id int, k string, at bigint")
    versions = spark.createDataFrame([("a", 10, 1, "first"), ("a", 10, 2, "last"), ("a", 11, 1, "later"),
                                      (None, 1, 1, "nobody")], "k string, at bigint, n int, name string")
    found = as_of(rows, versions, "k", "id", ["n"], ["name"])
    assert {r.id: r.name for r in found.collect()} == {1: "last", 2: None, 3: None, 4: None, 5: None, 6: "last"}
    assert found.count() == 6


def test_stretches_run_across_sorted_blocks(spark):
    edge = 1 << offsets.STRETCH_BITS
    rows = [("t", 0, o) for o in (edge - 2, edge - 1, edge - 1, edge, edge + 3, 5 * edge)]
    found = offsets.offset_stretches(spark.createDataFrame(rows, "topic string, partition int, offset bigint"))
    assert sorted((r.from_offset, r.until_offset, r.status) for r in found.collect()) == [
        (edge - 2, edge + 1, "received"), (edge + 1, edge + 3, "missing"), (edge + 3, edge + 4, "received"),
        (edge + 4, 5 * edge, "missing"), (5 * edge, 5 * edge + 1, "received")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cube_is_within_five_percent_of_exact_counts(spark, folder):
    dimensions = ["dt", "ar", "ch", "vc"]
    logs = dau.usable_start_logs(dau.parse_start_logs(batch._logs(spark, tables(folder)), "UTC"))
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions])
    exact = logs.cube(*dimensions).agg(names.alias("grouped_by"), F.countDistinct("mid").alias("n"))
    key = lambda r: (r.grouped_by, r.dt, r.ar, r.ch, r.vc)
    wanted = {key(r): r.n for r in exact.collect()}
    rows = batch.active_devices_cube(spark, tables(folder)).collect()
    assert len(rows) == len(wanted)
    for row in rows:
        assert abs(row.devices_approx - wanted[key(row)]) <= 0.05 * wanted[key(row)], row


def test_product_actions_parse_each_log_once(spark):
    """Items may be quoted or whole numbers with a point; members of other kinds and
    repeated logs do not count."""
    item = lambda value, **more: {"item": value, "item_type": "sku_id", **more}
    logs = [{"ts": 0, "page": item(number, page_id="good_detail")} for number in (12.0, "13", 13.5, "13.0", True)]
    logs.append({"ts": 0, "page": [1], "displays": [item(5), 3, None, {"item": 5}],
                 "actions": [item(5, action_id="cart_add", ts=86_400_000), item(5, action_id="other")]})
    rows = [(0, i, json.dumps(log)) for i, log in enumerate([*logs, logs[1]])]
    actions = sales.product_actions(spark.createDataFrame(rows, "partition int, offset bigint, value string"), "UTC")
    assert sorted(tuple(r) for r in actions.collect()) == [
        ("1970-01-01", 5, 1, 0, 0, 0), ("1970-01-01", 12, 0, 1, 0, 0), ("1970-01-01", 13, 0, 1, 0, 0),
        ("1970-01-02", 5, 0, 0, 1, 0)]
    assert actions._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
