"""The command line runs the batch and streaming jobs."""

import os
import shutil

from tidepool.cli import main
from tidepool.plans import batch
from tidepool.sinks.ledger import read_ledger

from .conftest import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batch_canal_job_from_the_command_line(spark, scratch):
    folder = tables("odd")
    main(["batch", "canal", "--records", f"{folder}/canal_records.parquet",
          "--out", f"{scratch}/out", "--ledger", f"{scratch}/ledger", "--batch", "1"], spark)
    want = batch.canal_route(spark, folder)
    got = spark.read.parquet(f"{scratch}/out/topics").select(*want.columns)
    assert _rows(got) == _rows(want)
    ledger = read_ledger(spark, f"{scratch}/ledger")
    assert ledger.filter("group_id != 'canal_router'").isEmpty() and ledger.count() > 0


def test_dimension_jobs_replace_the_snapshot_in_place(spark, scratch):
    folder = tables("odd")
    for job, table, records_table, plan in (
            ("user-dim", "user_dim", "maxwell_records", batch.user_dim_upsert),
            ("province-dim", "province_dim", "canal_records", batch.province_dim_upsert)):
        dim = f"{scratch}/{table}"
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(dim)
        args = ["batch", job, "--records", f"{folder}/{records_table}.parquet",
                "--dim", dim, "--out", dim]
        main(args, spark)
        want = plan(spark, folder)
        assert _rows(spark.read.parquet(dim).select(*want.columns)) == _rows(want)
        main(args, spark)  # the same changes again change nothing
        assert _rows(spark.read.parquet(dim).select(*want.columns)) == _rows(want)


def test_routed_rows_are_also_published(spark, scratch, monkeypatch):
    sent = []
    monkeypatch.setattr("tidepool.sinks.topics.to_kafka",
                        lambda rows, servers: sent.extend((servers, r.topic, r.key, r.value) for r in rows.collect()))
    folder = tables("sf0.001")
    main(["batch", "canal", "--records", f"{folder}/canal_records.parquet", "--out", f"{scratch}/out",
          "--ledger", f"{scratch}/ledger", "--publish-to", "kafka:9092"], spark)
    want = [("kafka:9092", r.topic, r.key, r.value) for r in batch.canal_route(spark, folder).collect()]
    assert sorted(sent) == sorted(want)


def test_stream_starts_from_the_ledger_and_commits(spark, scratch):
    folder = tables("odd")
    os.makedirs(f"{scratch}/records")
    shutil.copy(f"{folder}/canal_records.parquet", f"{scratch}/records")
    main(["stream", "canal", "--records-dir", f"{scratch}/records", "--out", f"{scratch}/out", "--checkpoint",
          f"{scratch}/ck", "--available-now", "--ledger", f"{scratch}/ledger"], spark)
    assert read_ledger(spark, f"{scratch}/ledger").where("group_id = 'canal_router'").count() > 0
