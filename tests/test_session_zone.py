"""Results do not depend on the session time zone."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidepool.plans import batch

from .conftest import tables

OTHER_ZONE = "America/Los_Angeles"


def _rows(df):
    """Rows with instants as epoch microseconds, which no zone changes."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
            else F.col(f.name) for f in df.schema.fields]
    return sorted(map(repr, df.select(*cols).collect()))


def _in_other_zone(spark, fn):
    spark.conf.set("spark.sql.session.timeZone", OTHER_ZONE)
    try:
        return fn()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", ["dau_first_launch", "dau_hourly_count", "log_archive_daily",
                                  "user_dim_upsert", "order_wide"])
def test_same_rows_in_another_session_zone(spark, name):
    plan = getattr(batch, name)
    utc = _rows(plan(spark, tables("odd")))
    assert _in_other_zone(spark, lambda: _rows(plan(spark, tables("odd")))) == utc


def test_json_rows_name_the_same_instants(spark):
    def instants():
        out = []
        for r in batch.jdbc_query_json(spark, tables("odd")).collect():
            obj = json.loads(r.json)
            out.append(sorted((k, dt.datetime.fromisoformat(v).timestamp() if k.endswith("_time")
                               else v) for k, v in obj.items()))
        return sorted(map(repr, out))
    assert _in_other_zone(spark, instants) == instants()
