"""Small record frames built inside tests."""

from __future__ import annotations

import datetime as dt

from tidepool.sources.topics import RECORD_SCHEMA

BASE = dt.datetime(2020, 8, 28, 0, 0, 0)


def records(spark, values, topic="app_log", partition=0, start_offset=0, start=BASE,
            step_seconds=1):
    """One record per value, in arrival order, with ascending offsets and
    arrival times. A value may also be a tuple ``(partition, offset, value)``."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, tuple):
            p, o, v = v
        else:
            p, o = partition, start_offset + i
        rows.append((topic, p, o, start + dt.timedelta(seconds=i * step_seconds), None, v))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
