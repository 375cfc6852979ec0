"""Batch jobs with sinks: two batches resumed from the ledger equal one."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidepool.operators.dau import ARRIVAL_COLUMNS, DAU_COLUMNS
from tidepool.plans import batch
from tidepool.plans.jobs import (JobPaths, run_canal_job, run_dau_job, run_log_job,
                                 run_maxwell_job)
from tidepool.sinks.docs import read_first_docs
from tidepool.sinks.ledger import read_ledger
from tidepool.sources.tables import table_path
from tidepool.sources.topics import read_records

from .conftest import tables
from .frames import records


def _first_part(records):
    """Records before a cut that lies at a different share of each
    partition, so the two batches are not aligned in arrival time."""
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"),
                                             F.max("offset").alias("hi"))
    share = F.when(F.col("partition") % 2 == 0, F.lit(0.3)).otherwise(F.lit(0.7))
    cut = bounds.select("partition", (F.col("lo") + (F.col("hi") - F.col("lo")) * share)
                        .cast("bigint").alias("cut"))
    return records.join(cut, "partition").filter(F.col("offset") < F.col("cut")).drop("cut")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dau_job_in_two_batches_equals_one(spark, scratch):
    folder = tables("odd")
    recs = read_records(spark, table_path(folder, "log_records"))
    path = f"{scratch}/dau/index"
    paths = JobPaths(f"{scratch}/dau", f"{scratch}/ledger", "1")
    run_dau_job(spark, _first_part(recs), paths)
    paths.batch = "2"
    run_dau_job(spark, recs, paths)
    index = read_first_docs(spark, path, ARRIVAL_COLUMNS)
    want = batch.dau_first_launch(spark, folder)
    assert _rows(index.select(*DAU_COLUMNS)) == _rows(want)
    assert index.filter(F.col("_index") != F.concat(F.lit("dau_info_"), "dt")).isEmpty()
    assert index.filter(F.col("_id") != F.col("mid")).isEmpty()
    # Running again, even over the same records from the start, appends nothing.
    stored = spark.read.parquet(path).count()
    paths.batch = "3"
    run_dau_job(spark, recs, paths)
    run_dau_job(spark, recs, paths, resume_from_ledger=False)
    assert spark.read.parquet(path).count() == stored
    assert _rows(read_first_docs(spark, path, ARRIVAL_COLUMNS).select(*DAU_COLUMNS)) == _rows(want)
    ends = recs.groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    ledger = read_ledger(spark, f"{scratch}/ledger").filter(F.col("group_id") == "dau_consumer")
    assert _rows(ledger.select("partition_id", "topic_offset")) == _rows(ends)


def _route_check(spark, scratch, name, job, route):
    folder = tables("odd")
    recs = read_records(spark, table_path(folder, name))
    paths = JobPaths(f"{scratch}/{name}", f"{scratch}/ledger", "1")
    job(spark, _first_part(recs), paths)
    paths.batch = "2"
    job(spark, recs, paths)
    out = spark.read.parquet(f"{scratch}/{name}/topics")
    want = route(spark, folder)
    cols = want.columns
    # Each routed row is written in exactly one batch.
    assert _rows(out.select(*cols)) == _rows(want)
    rejects = spark.read.parquet(f"{scratch}/{name}/rejects")
    keys = rejects.select("partition", "offset")
    assert keys.count() == keys.distinct().count()


def test_canal_job_resumes_without_gap_or_overlap(spark, scratch):
    _route_check(spark, scratch, "canal_records", run_canal_job, batch.canal_route)


def test_maxwell_job_resumes_without_gap_or_overlap(spark, scratch):
    _route_check(spark, scratch, "maxwell_records", run_maxwell_job, batch.maxwell_route)


def test_log_job_archives_and_splits(spark, scratch):
    folder = tables("odd")
    recs = read_records(spark, table_path(folder, "log_records"))
    first = _first_part(recs)
    rest = recs.join(first.select("partition", "offset"), ["partition", "offset"], "left_anti")
    paths = JobPaths(f"{scratch}/logs", f"{scratch}/ledger", "1")
    # The first batch twice (a rerun), then the rest, sharing days with it.
    for _ in range(2):
        run_log_job(spark, first, paths)
    paths.batch = "2"
    run_log_job(spark, rest, paths)
    topics = spark.read.parquet(f"{scratch}/logs/topics")
    assert _rows(topics.select("partition", "offset", "topic", "value")) == \
        _rows(batch.log_split(spark, folder))
    assert topics.filter(F.col("key").isNotNull()).isEmpty()
    archive = spark.read.text(f"{scratch}/logs/archive")
    want = batch.log_archive_daily(spark, folder)
    assert _rows(archive.select(F.col("ingest_date").cast("string"), "value")) == \
        _rows(want.select("ingest_date", F.col("line").alias("value")))


def test_fail_mode_stops_before_writing_anything(spark, scratch):
    folder = tables("odd")
    recs = read_records(spark, table_path(folder, "canal_records"))
    paths = JobPaths(f"{scratch}/canal", f"{scratch}/ledger", "1")
    with pytest.raises(PySparkException, match="rejected record"):
        run_canal_job(spark, recs, paths, on_error="fail")
    assert not os.path.exists(f"{scratch}/canal") and not os.path.exists(f"{scratch}/ledger")
    # Clean records pass in either mode.
    clean = records(spark, ['{"start":{},"common":{"mid":"a"},"ts":1}', '{"page":{}}'])
    run_log_job(spark, clean, JobPaths(f"{scratch}/logs", f"{scratch}/ledger", "1"),
                on_error="fail")
    assert spark.read.parquet(f"{scratch}/logs/topics").count() == 2
    with pytest.raises(ValueError):
        run_log_job(spark, clean, paths, on_error="ignore")
