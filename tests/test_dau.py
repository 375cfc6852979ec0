"""First launch of the day: arrival order, time zone, quoted times, rejects."""

from pyspark.sql import functions as F

from tidepool.operators import dau

from .frames import records


def _log(mid, ts, **common):
    parts = []
    if mid is not None:
        parts.append(f'"mid":"{mid}"')
    parts += [f'"{k}":"{v}"' for k, v in common.items()]
    ts_part = "" if ts is None else f',"ts":{ts}'
    return '{"common":{' + ",".join(parts) + '},"start":{"entry":"icon"}' + ts_part + "}"


ARRIVALS = [
    _log("a", 1598493600000, ch="c1"),
    _log("a", 1598490000000, ch="c2"),
    _log("a", 1598543999999, ch="c3"),
    _log("a", 1598544000000, ch="c4"),
    _log("b", '"1598544000000"', ch="c5"),
    _log("b", 1598543999999, ch="c6"),
    _log("c", None),
    _log(None, 1598544000000),
]


def test_first_arrival_wins_per_local_day(spark):
    parsed = dau.parse_start_logs(records(spark, ARRIVALS), "Asia/Shanghai")
    rows = dau.first_launch_per_day(dau.usable_start_logs(parsed)).collect()
    got = sorted((r.mid, r.dt, r.hr, r.ch, r.ts) for r in rows)
    assert got == [
        ("a", "2020-08-27", "10", "c1", 1598493600000),
        ("a", "2020-08-28", "00", "c4", 1598544000000),
        ("b", "2020-08-27", "23", "c6", 1598543999999),
        ("b", "2020-08-28", "00", "c5", 1598544000000),
    ]


def test_utc_day_merges_what_shanghai_splits(spark):
    parsed = dau.parse_start_logs(records(spark, ARRIVALS[:4]), "UTC")
    rows = dau.first_launch_per_day(dau.usable_start_logs(parsed)).collect()
    assert [(r.dt, r.hr, r.ch) for r in rows] == [("2020-08-27", "02", "c1")]


def test_rejects_name_the_first_failing_check(spark):
    values = ARRIVALS[6:] + ['{"start":{},"ts":1}', '{"start":{},"common":"x","ts":1}',
                             '{"start":{},"common":{"mid":null},"ts":1}',
                             '{"start":{},"common":{"mid":"m"},"ts":1.5}',
                             '{"start":{},"common":{"mid":"m"},"ts":"12a"}',
                             '{"common":{},"ts":"x"}', "{oops"]
    parsed = dau.parse_start_logs(records(spark, values), "UTC")
    got = {r.value: r.reject_reason for r in dau.start_log_rejects(parsed).collect()}
    assert got == {
        ARRIVALS[6]: "bad_ts", ARRIVALS[7]: "no_mid",
        values[2]: "no_common", values[3]: "no_common", values[4]: "no_mid",
        values[5]: "bad_ts", values[6]: "bad_ts", "{oops": "not_json",
    }


def test_blank_and_odd_mids_are_devices(spark):
    values = [_log("", 1598544000000), _log(" A", 1598544000000), _log("a", 1598544000000)]
    parsed = dau.parse_start_logs(records(spark, values), "UTC")
    counts = dau.daily_device_counts(dau.usable_start_logs(parsed)).collect()
    assert [(r.dt, r.devices) for r in counts] == [("2020-08-27", 3)]


def test_copies_count_once_and_change_nothing(spark):
    once = records(spark, ARRIVALS[:6])
    twice = once.unionByName(once)
    a = dau.first_launch_per_day(dau.usable_start_logs(dau.parse_start_logs(once))).collect()
    b = dau.first_launch_per_day(dau.usable_start_logs(dau.parse_start_logs(twice))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_counts_by_dimension_keep_null_as_a_value(spark):
    values = [_log("a", 1598544000000, ar="1"), _log("b", 1598544000000)]
    rows = dau.first_launch_per_day(dau.usable_start_logs(dau.parse_start_logs(records(spark, values))))
    got = sorted(((r.dimension, r.value, r.devices) for r in dau.counts_by_dimension(rows).collect()),
                 key=repr)
    assert ("ar", None, 1) in got and ("ar", "1", 1) in got and ("ch", None, 2) in got


def test_relocation_files_late_rows_under_their_event_day(spark):
    cols = "_index string, _id string, mid string, uid string, ar string, ch string, " \
           "vc string, dt string, hr string, ts bigint"
    docs = spark.createDataFrame([
        ("dau_info_2026-03-02", "a", "a", None, "1", "x", "v1", "2026-03-01", "23", 1),
        ("dau_info_2026-03-01", "a", "a", "7", "1", "y", "v1", "2026-03-01", "10", 2),
        ("dau_info_2026-03-03", "b", "b", None, "2", "z", "v2", "2026-03-02", "22", 3),
        ("dau_info_2026-03-02", "c", "c", None, "3", "w", "v3", "2026-03-02", "01", 4),
    ], cols)
    got = sorted((r._index, r._id, r.ch, r.hr) for r in dau.relocate_to_event_day(docs).collect())
    assert got == [("dau_info_2026-03-01", "a", "y", "10"),
                   ("dau_info_2026-03-02", "b", "z", "22"),
                   ("dau_info_2026-03-02", "c", "w", "01")]


def test_device_sketches_estimate_merge_and_ignore_copies(spark):
    ids = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, "d1").otherwise("d2").alias("dt"),
        F.concat(F.lit("m"), F.col("id").cast("string")).alias("mid"))
    exact = {r.dt: r.n for r in ids.groupBy("dt").agg(F.countDistinct("mid").alias("n")).collect()}
    twice = ids.unionByName(ids)
    got = {r.dt: r.devices_approx for r in dau.approx_daily_device_counts(twice).collect()}
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n
    assert got == {r.dt: r.devices_approx for r in dau.approx_daily_device_counts(ids).collect()}
    # Sketches of two halves merge into the sketch of the whole.
    low = dau.daily_device_sketches(ids.filter(F.col("mid") < F.lit("m3")))
    high = dau.daily_device_sketches(ids.filter(F.col("mid") >= F.lit("m3")))
    merged = (low.unionByName(high).groupBy("dt")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n")))
    assert {r.dt: r.n for r in merged.collect()} == got


def test_quoted_times_must_be_whole_integers(spark):
    base = '{"start":{},"common":{"mid":"a"},"ts":%s}'
    values = [base % json_text for json_text in
              ('"123"', '"-5"', '"123\\n"', '" 1"', '"+5"', '1.5', '"1e3"', '123')]
    got = [r.reject_reason for r in dau.parse_start_logs(records(spark, values))
           .orderBy("offset").collect()]
    assert got == [None, None, "bad_ts", "bad_ts", "bad_ts", "bad_ts", "bad_ts", None]
