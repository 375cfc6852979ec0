"""Comparing Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _json(text):
    if text is None:
        return None
    obj = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    if isinstance(obj, dict):
        obj = {k: v for k, v in obj.items() if v is not None}
    return json.dumps(obj, sort_keys=True, default=lambda d: format(d.normalize(), "f"))


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def normalize(columns, rows, json_columns=()):
    idx = [columns.index(c) for c in json_columns]
    out = []
    for r in rows:
        r = [_norm(v) for v in r]
        for i in idx:
            r[i] = _json(r[i])
        out.append(tuple(r))
    return sorted(out, key=repr)


def assert_same(spark_df, tables_dir, sql, json_columns=()):
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a = normalize(s_cols, s_rows, json_columns)
    b = normalize(d_cols, d_rows, json_columns)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} reference rows; only in result: "
            f"{sorted(sa - sb, key=repr)[:3]}; only in reference: {sorted(sb - sa, key=repr)[:3]}")
