"""Snapshots, histories, unpacked events, retention and the purchase funnel on
hand-made rows."""

import json

from pyspark.sql import functions as F

from tidepool.operators import cdc, dau, logs

from .frames import records


def _change(table, typ, ts, xid, data):
    return json.dumps({"table": table, "type": typ, "ts": ts, "xid": xid, "data": data})


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


CHANGES = [_change("sku", "insert", 10, 1, {"id": 1, "n": "a", "x": None}),
           _change("sku", "update", 10, 2, {"id": 1, "n": "b"}),
           _change("sku", "update", 30, 4, {"id": 1, "n": "d"}),
           _change("sku", "update", 20, 3, {"id": 1, "n": "c"}),
           _change("sku", "insert", 10, 1, {"id": 2}), _change("sku", "delete", 40, 5, {"id": 2}),
           _change("Sku", "bootstrap-insert", 5, None, {"id": 1}), _change("sku", "insert", 1, 1, {"n": 1}),
           _change("sku", "bootstrap-complete", 99, 9, {}), "{bad", None]


def test_history_ends_with_the_snapshot(spark):
    recs = records(spark, CHANGES)
    recs = recs.union(recs)
    history = cdc.maxwell_history(recs)
    assert _rows(history) == sorted([
        ("Sku", "1", 5, None, '{"id":1}'), ("sku", "1", 10, 20, '{"id":1,"n":"b"}'),
        ("sku", "1", 20, 30, '{"id":1,"n":"c"}'), ("sku", "1", 30, None, '{"id":1,"n":"d"}'),
        ("sku", "2", 10, 40, '{"id":2}')], key=repr)
    current = history.filter(F.col("valid_to").isNull()).select("table", "id", "row_json")
    assert _rows(current) == _rows(cdc.maxwell_snapshot(recs).select("table", "id", "row_json"))


def test_reconcile_compares_exact_values(spark):
    side = lambda rows: spark.createDataFrame(rows, "table string, id string, row_json string")
    canal = side([("t", "1", '{"a":"5.00","b":"x","c":"12345678901234567890.12","e":"1","f":"05"}'),
                  ("t", "2", "{}"), ("t", "4", '{"a":"-0.50"}')])
    maxwell = side([("t", "1", '{"a":5.0,"b":"x","c":12345678901234567890.13,"d":1,"f":"5"}'),
                    ("t", "3", "{}"), ("t", "4", '{"a":-0.5}')])
    assert _rows(cdc.reconcile(canal, maxwell)) == [
        ("t", "1", "c", "differs"), ("t", "1", "d", "differs"), ("t", "1", "e", "differs"),
        ("t", "1", "f", "differs"), ("t", "2", "", "only_canal"), ("t", "3", "", "only_maxwell")]


def test_plain_numbers_are_equal_for_equal_values(spark):
    for same in (["5", "5.00", "+5", "05.0", "0.5e1"], ["0", "-0", "0.00", ".0"], ["100", "1e2"], ["-0.5", "-.50"]):
        df = spark.createDataFrame([(s,) for s in same], "n string").select(cdc.plain_number(F.col("n")))
        assert len(df.distinct().collect()) == 1, same
    bad = spark.createDataFrame([("",), ("x",), (".",), ("1 ",)], "n string")
    assert {r[0] for r in bad.select(cdc.plain_number(F.col("n"))).collect()} == {None}


def test_events_unpack_into_details(spark):
    event = {"common": {"mid": "m", "uid": 7}, "page": {"page_id": "home"}, "err": "text", "ts": "50",
             "displays": [{"o": 1}, None, {"o": 2}], "actions": [{"a": 1, "ts": 60}, {"a": 2, "ts": "x"}]}
    recs = records(spark, [json.dumps(event), json.dumps({"start": {}, "page": {}}), '{"err":{"c":1}}', "["])
    assert _rows(logs.event_details(recs)) == sorted([
        (0, 0, "page", 0, "m", "7", "home", 50, '{"page_id":"home"}'),
        (0, 0, "display", 0, "m", "7", "home", 50, '{"o":1}'),
        (0, 0, "display", 2, "m", "7", "home", 50, '{"o":2}'),
        (0, 0, "action", 0, "m", "7", "home", 60, '{"a":1,"ts":60}'),
        (0, 0, "action", 1, "m", "7", "home", 50, '{"a":2,"ts":"x"}'),
        (0, 2, "error", 0, None, None, None, None, '{"c":1}')], key=repr)


def _launches(spark, rows, tz="UTC"):
    values = [json.dumps({"start": {}, "common": {"mid": m, "uid": u}, "ts": day * 86_400_000 + 1})
              for m, u, day in rows]
    return dau.usable_start_logs(dau.parse_start_logs(records(spark, values), tz))


def test_retention_counts_exact_days_later(spark):
    seen = [("a", None, 0), ("a", None, 0), ("a", None, 1), ("a", None, 7), ("b", None, 0), ("b", None, 7),
            ("", None, 0), ("a", None, 90_000_000), ("a", None, 90_000_001)]
    got = {r.dt: tuple(r)[1:] for r in dau.retention(_launches(spark, seen)).collect()}
    assert got.pop("1970-01-01") == (3, 1, 2)
    assert got.pop("1970-01-02") == (1, 0, 0) and got.pop("1970-01-08") == (2, 0, 0)
    assert sorted(got.values()) == [(1, 0, 0), (1, 1, 0)]


def test_columns_are_told_apart_once_a_run_of_messages(spark):
    """A message without a column ends no run, a copy counts once, and only messages
    are sorted before those that agree on all types are one row."""
    hour = 3_600_000
    types = [{"a": "int", "b": "text"}, {"a": "int"}, {"b": "text", "a": "int"}, {"a": "bigint", "b": 7},
             {"a": "int", "b": "text"}]
    rows = [(0, i, json.dumps({"table": "t", "es": i * hour // 2, "id": i, "mysqlType": t}))
            for i, t in enumerate(types)]
    messages = spark.createDataFrame(rows + rows[:2], "partition int, offset bigint, value string")
    history = cdc.canal_column_history(messages.withColumns({
        "topic": F.lit("t"), "timestamp": F.timestamp_seconds(F.lit(0))}))
    assert sorted(tuple(r) for r in history.collect()) == [
        ("t", "a", 1, "int", 0, hour, 3), ("t", "a", 2, "bigint", 3 * hour // 2, 3 * hour // 2, 1),
        ("t", "a", 3, "int", 2 * hour, 2 * hour, 1), ("t", "b", 1, "text", 0, 2 * hour, 3)]
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Window [") > plan.index("Generate explode(try_variant_get")
