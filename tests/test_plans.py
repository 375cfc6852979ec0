"""Physical plans: no Python in batch plans, no shuffle while parsing and
routing, pruned scans and size-checked broadcasts."""

import inspect
import re

import pytest

from tidepool.operators import cdc, logs
from tidepool.plans import batch
from tidepool.sources.tables import table_path
from tidepool.sources.topics import read_records

from .conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")
PLANS = sorted(name for name, fn in inspect.getmembers(batch, inspect.isfunction)
               if not name.startswith("_") and fn.__module__ == batch.__name__)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_batch_plans_run_no_python(spark, name):
    plan = _plan(getattr(batch, name)(spark, tables("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], plan


@pytest.mark.parametrize("route", [cdc.canal_routed, cdc.maxwell_routed, logs.split_logs])
def test_parse_and_route_do_not_shuffle(spark, route):
    recs = read_records(spark, table_path(tables("sf0.001"), "canal_records"), spread_out=False)
    plan = _plan(route(recs))
    assert "Exchange" not in plan, plan


def test_first_launch_shuffles_once_on_its_key_and_prunes_the_scan(spark):
    df = batch.dau_first_launch(spark, tables("sf0.001"))
    plan = _plan(df)
    hashed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(hashed) == 1 and "dt" in hashed[0] and "mid" in hashed[0], plan
    assert "partial_min" in plan, plan
    assert "ReadSchema: struct<partition:int,offset:bigint,timestamp:timestamp,value:string>" in plan


def test_province_dimension_is_broadcast(spark):
    plan = _plan(batch.order_province_enrich(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan, plan


def test_preview_shuffles_only_record_keys(spark):
    plan = _plan(batch.stream_preview(spark, tables("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("ReadSchema: struct<partition:int,offset:bigint>" in s for s in scans), plan
    assert "TakeOrderedAndProject" in plan and "BroadcastExchange" in plan, plan


@pytest.mark.parametrize("name", PLANS)
def test_each_record_table_is_parsed_once(spark, name):
    """A plan that used an expensive frame twice would parse a topic twice."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(batch, name)(spark, tables("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*?/(\w+_records)\.parquet", plan)
    # Scans that read the message text; key-only scans are cheap.
    full = [table for columns, table in scans
            if any(c.startswith("value#") for c in columns.split(","))]
    assert len(full) == len(set(full)), plan


def test_a_side_estimated_large_is_not_counted_or_hinted(spark, monkeypatch):
    from tidepool.operators import joins
    users = spark.read.parquet(f"{tables('sf0.001')}/user_dim.parquet")
    orders = users.select(users["id"].alias("user_id"))

    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(joins.join_small(orders, users, orders["user_id"] == users["id"]))
    counted = []
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 10)
    monkeypatch.setattr(joins, "fits", lambda df, n: counted.append(n) or True)
    joined = joins.join_small(orders, users, orders["user_id"] == users["id"])
    assert not hinted(joined) and not counted
