"""Canal and Maxwell routing, rejects and snapshots."""

import json
from decimal import Decimal

from tidepool.operators import cdc

from .frames import records


def _routed(df, cols):
    return sorted((tuple(getattr(r, c) for c in cols) for r in df.collect()), key=repr)


def test_canal_fans_out_rows_in_order(spark):
    df = records(spark, ['{"table":"Sku","data":[{"id":"1"},{"id":2,"n":null}]}',
                         '{"table":"t","type":"DELETE","data":[{"x":1}]}',
                         '{"table":"t","data":[]}'], topic="db_canal")
    got = _routed(cdc.canal_routed(df), ["offset", "pos", "topic", "key", "value", "type"])
    assert got == [
        (0, 0, "ODS_CANAL_SKU", "Sku_1", '{"id":"1"}', None),
        (0, 1, "ODS_CANAL_SKU", "Sku_2", '{"id":2}', None),
        (1, 0, "ODS_CANAL_T", "t_null", '{"x":1}', "DELETE"),
    ]


def test_canal_rejects(spark):
    bad = ['{"table":"t","data":null}', '{"table":"t","data":[null]}', '{"data":[{"id":1}]}',
           '{"table":"t"}', '{"table":5,"data":[]}', '{"table":"t","data":[1]}', 'nope',
           '{"table":"t","type":"ALTER","isDdl":true,"data":null}']
    df = records(spark, bad + ['{"table":"t","data":[]}'], topic="db_canal")
    rejected = cdc.rejects(cdc.parse_canal(df)).collect()
    assert sorted(r.value for r in rejected) == sorted(bad)
    assert all(r.reject_reason for r in rejected)


def test_maxwell_routes_and_skips_markers(spark):
    big = '{"table":"t","type":"delete","data":{"id":1,"x":12345678901234567890.123456789}}'
    df = records(spark, ['{"type":"bootstrap-start"}', '{"type":"bootstrap-complete","data":{}}',
                         '{"table":"t","type":"bootstrap-insert","data":{"id":1}}', big,
                         '{"table":"t","data":{"id":1}}', '{"table":"t","type":"insert","data":null}'],
                 topic="db_maxwell")
    parsed = cdc.parse_maxwell(df)
    got = _routed(cdc.route(cdc.maxwell_rows(parsed), cdc.MAXWELL_PREFIX), ["offset", "topic", "key", "value"])
    assert [g[:3] for g in got] == [(2, "ODS_MAXWELL_T", "t_1"), (3, "ODS_MAXWELL_T", "t_1")]
    assert got[0][3] == '{"id":1}'
    x = json.loads(got[1][3], parse_float=Decimal)["x"]
    assert x == Decimal("12345678901234567890.123456789")
    assert sorted(r.offset for r in cdc.rejects(parsed).collect()) == [4, 5]


def test_snapshot_applies_changes_in_order(spark):
    msgs = [
        '{"table":"t","type":"INSERT","es":1,"id":1,"data":[{"id":"1","v":"a"},{"id":"2","v":"b"}]}',
        '{"table":"t","type":"DELETE","es":3,"id":3,"data":[{"id":"2","v":"b"}]}',
        '{"table":"t","type":"UPDATE","es":2,"id":2,"data":[{"id":"1","v":"c","w":null},{"id":"2","v":"z"}]}',
        '{"table":"t","type":"INSERT","es":4,"id":4,"data":[{"v":"no id"}]}',
    ]
    snap = cdc.canal_snapshot(records(spark, msgs, topic="db_canal")).collect()
    assert [(r.table, r.id, r.row_json, r.last_type) for r in snap] == [("t", "1", '{"id":"1","v":"c"}', "UPDATE")]
