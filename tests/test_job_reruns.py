"""Batch jobs run again: nothing is lost, nothing comes twice."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidepool.functions.json import integer_text, parse_object
from tidepool.functions.time import day_text
from tidepool.operators.dau import approx_daily_device_counts
from tidepool.plans import jobs

RECORD = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
AT = dt.datetime(2026, 3, 1, 12)


def records(spark, topic, values, first=0):
    return spark.createDataFrame([(topic, 0, first + i, AT, None, v) for i, v in enumerate(values)],
                                 RECORD)


def canal(i):
    """A change message made up for the test."""
    return json.dumps({"table": "order_info", "type": "INSERT", "data": [{"id": str(i)}]})


def start_log(mid):
    """A launch log made up for the test."""
    return json.dumps({"common": {"mid": mid}, "start": {"entry": "icon"}, "ts": 1772366400000})


def test_second_run_keeps_the_first_runs_rows(spark, scratch):
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ledger")
    keys = lambda: sorted(r.key for r in spark.read.parquet(f"{scratch}/out/topics").collect())
    first = [canal(1), canal(2)]
    jobs.run_canal_job(spark, records(spark, "db_canal", first), paths)
    jobs.run_canal_job(spark, records(spark, "db_canal", first), paths)
    assert keys() == ["order_info_1", "order_info_2"]
    jobs.run_canal_job(spark, records(spark, "db_canal", [*first, canal(3)]), paths)
    assert keys() == ["order_info_1", "order_info_2", "order_info_3"]


def test_retry_before_the_commit_writes_each_row_once(spark, scratch, monkeypatch):
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ledger")

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_commit", stop)
        with pytest.raises(RuntimeError):
            jobs.run_canal_job(spark, records(spark, "db_canal", [canal(1)]), paths)
    jobs.run_canal_job(spark, records(spark, "db_canal", [canal(1), canal(2)]), paths)
    rows = spark.read.parquet(f"{scratch}/out/topics").collect()
    assert sorted(r.key for r in rows) == ["order_info_1", "order_info_2"]


@pytest.mark.parametrize("batch", [None, "same"])
def test_daily_active_devices_of_all_runs_stay(spark, scratch, batch):
    paths = jobs.JobPaths(f"{scratch}/out", f"{scratch}/ledger", batch)
    logs = [start_log("a"), start_log("b")]
    jobs.run_dau_job(spark, records(spark, "app_log", logs), paths)
    jobs.run_dau_job(spark, records(spark, "app_log", logs), paths)
    if batch is None:
        jobs.run_dau_job(spark, records(spark, "app_log", [*logs, start_log("c")]), paths)
    found = spark.read.parquet(f"{scratch}/out/index").select("_id").distinct().collect()
    assert {r._id for r in found} == ({"a", "b", "c"} if batch is None else {"a", "b"})


def test_log_lines_without_offsets_all_count(spark, scratch):
    lines = spark.createDataFrame([("app_log", None, None, AT, None, start_log(m)) for m in "abc"], RECORD)
    jobs.run_log_job(spark, lines, jobs.JobPaths(f"{scratch}/out", f"{scratch}/ledger"), copies=False)
    assert spark.read.parquet(f"{scratch}/out/topics").count() == 3


def test_exactly_one_object(spark):
    good = ['{"a":1}', ' {"a":"}{"}\n', '{}']
    bad = ['{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1},{"b":2}', '[{"a":1}]', '{"a":1', "", None, '{"a":1}]}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    rows = df.select("t", parse_object("t").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_integers_and_far_days(spark):
    values = {"12": 12, '"12"': 12, "12.0": None, "1.5": None, "true": None, "null": None,
              "9000000000000000000": 9 * 10 ** 18, "{}": None}
    df = spark.createDataFrame([(f'{{"ts":{v}}}',) for v in values], "t string")
    got = [r[0] for r in df.select(integer_text(parse_object("t"), "$.ts")).collect()]
    assert got == list(values.values())
    days = {0: "1970-01-01", 253402300800000: "10000-01-01", -1: "1969-12-31",
            300000000000000000: "9508518-07-06", 253402300799999: "9999-12-31"}
    df = spark.createDataFrame([(k,) for k in [*days, -2 ** 63, 2 ** 63 - 1]], "ts bigint")
    for zone in ("UTC", "Asia/Shanghai"):
        rows = [r[0] for r in df.select(day_text(F.col("ts"), zone)).collect()]
        assert len(rows) == 7 and None not in rows
        if zone == "UTC":
            assert rows[:3] == list(days.values())[:3] and rows[4] == "9999-12-31"


def test_sketch_counts_the_empty_device_id(spark):
    df = spark.createDataFrame([("2026-03-01", ""), ("2026-03-01", "a")], "dt string, mid string")
    assert [r.devices_approx for r in approx_daily_device_counts(df).collect()] == [2]
