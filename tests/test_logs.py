"""Launch/event split, archive lines and log rejects."""

import os

from tidepool.operators import logs
from tidepool.plans.jobs import JobPaths, run_log_job
from tidepool.sinks.archive import write_archive
from tidepool.sources.logs import read_log_lines

from .frames import records

START_VALUES = ['{"start":{"entry":"icon"}}', '{"start":{}}', '{"start":""}', '{"start":false}']
EVENT_VALUES = ['{"start":null}', '{"Start":1}', '{}', '{"page":{"start":1}}']
BAD_VALUES = ['{bad', '[{"start":1}]', '', '   ', '"text"', '{"start":1']


def test_split_routes_by_top_level_start(spark):
    df = records(spark, START_VALUES + EVENT_VALUES + BAD_VALUES)
    out = {r.value: r.topic for r in logs.split_logs(df).collect()}
    assert {v: out[v] for v in START_VALUES} == {v: "LOG_START" for v in START_VALUES}
    assert {v: out[v] for v in EVENT_VALUES} == {v: "LOG_EVENT" for v in EVENT_VALUES}
    assert not set(BAD_VALUES) & set(out)


def test_rejects_and_accepted_add_up(spark):
    df = records(spark, START_VALUES + EVENT_VALUES + BAD_VALUES)
    rejected = logs.log_rejects(df).collect()
    assert sorted(r.value for r in rejected) == sorted(BAD_VALUES)
    assert {r.reject_reason for r in rejected} == {"not_json"}
    assert logs.split_logs(df).count() + len(rejected) == df.count()


def test_archive_line_strips_white_space_and_files_by_arrival_day(spark):
    df = records(spark, ['  {"a":1}\n', '\t{"b":2}\r\n'])
    lines = logs.archive_lines(logs.split_logs(df)).collect()
    assert sorted(r.line for r in lines) == ['{"a":1}', '{"b":2}']
    assert {r.ingest_date for r in lines} == {"2020-08-28"}


def test_archive_reads_back_as_the_same_logs(spark, scratch):
    values = ['  {"start":{"entry":"icon"},"ts":1}\n', '{"page":{"id":"x"}}', "{bad", ""]
    accepted = logs.split_logs(records(spark, values))
    write_archive(logs.archive_lines(accepted), f"{scratch}/archive")
    again = read_log_lines(spark, f"{scratch}/archive")
    assert sorted(r.value for r in again.collect()) == \
        ['{"page":{"id":"x"}}', '{"start":{"entry":"icon"},"ts":1}']
    topics = sorted(r.topic for r in logs.split_logs(again).collect())
    assert topics == [logs.EVENT_TOPIC, logs.START_TOPIC]
    assert again.filter("timestamp is null or source_file is null").isEmpty()


def test_log_files_give_a_log_per_line_under_their_day(spark, scratch):
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/app.2020-08-27.log", "w", newline="") as f:
        f.write('{"a":1}\n{"a":1}\r\n{"a":1}\n\n  \n{bad\n')
    lines = read_log_lines(spark, f"{scratch}/files")
    run_log_job(spark, lines, JobPaths(f"{scratch}/out", f"{scratch}/ledger"), copies=False)
    published = spark.read.parquet(f"{scratch}/out/topics").collect()
    assert [(r.value, r.topic, r.key) for r in published] == [('{"a":1}', logs.EVENT_TOPIC, None)] * 3
    assert [r.value for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == ["{bad"]
    assert os.path.isdir(f"{scratch}/out/archive/ingest_date=2020-08-27")


def test_archive_is_compressed(spark, scratch):
    accepted = logs.split_logs(records(spark, START_VALUES))
    write_archive(logs.archive_lines(accepted), f"{scratch}/archive")
    files = [name for _, _, names in os.walk(f"{scratch}/archive") for name in names if name.startswith("part-")]
    assert files and all(name.endswith(".txt.gz") for name in files)
