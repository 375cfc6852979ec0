"""Command line for the batch and streaming jobs.

Batch jobs read a stored record table, write their outputs below ``--out``
and commit offsets to the ledger at ``--ledger``::

    python -m tidepool.cli batch dau --records s3://lake/log_records --out s3://lake/dau \
        --ledger s3://lake/ledger --batch 2026-03-01T10

Streaming jobs read a Kafka topic (``--kafka``) or new record files
(``--records-dir``) and run until stopped, or until the records present at
start are done with ``--available-now``::

    python -m tidepool.cli stream canal --kafka broker:9092 --topic db_canal \
        --out s3://lake/ods --checkpoint s3://lake/checkpoints/canal

The same module works as a ``spark-submit`` application file.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.offsets import GROUP_TOPICS, ledger_lookup
from tidepool.plans import jobs as batch_jobs
from tidepool.session import build_session
from tidepool.sinks.ledger import read_ledger
from tidepool.sinks.topics import Publisher, kafka_publisher
from tidepool.sources.topics import read_records, starting_offsets_json
from tidepool.streaming import jobs as stream_jobs
from tidepool.streaming.sources import stream_kafka, stream_records

BATCH_JOBS = ("logs", "log-files", "dau", "canal", "maxwell", "user-dim", "province-dim")
LEDGER_JOBS = ("dau", "canal", "maxwell")
# The consumer group of each stream that can start from the ledger and commit to it.
STREAM_GROUPS = {"dau": "dau_consumer", "canal": "canal_router", "maxwell": "maxwell_router"}
STREAM_JOBS = ("logs", "dau", "dau-expiry", "daily-count", "canal", "maxwell")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidepool", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="mode", required=True)
    b = sub.add_parser("batch", help="run a batch job over stored records")
    b.add_argument("job", choices=BATCH_JOBS)
    b.add_argument("--records", required=True,
                   help="stored record table (Parquet); for log-files the folder of log files")
    b.add_argument("--out", required=True,
                   help="output folder (for a dimension: where the merged table goes)")
    b.add_argument("--ledger", help="offset ledger (dau, canal and maxwell jobs), or for "
                   "log-files the ledger of files read")
    b.add_argument("--dim", help="dimension table to merge into (user-dim, province-dim)")
    b.add_argument("--batch", help="name of this batch's output folders (default: made "
                   "from the offsets it starts at)")
    b.add_argument("--tz", default="UTC", help="time zone of event days and hours")
    b.add_argument("--no-resume", action="store_true",
                   help="read all records instead of resuming from the ledger")
    b.add_argument("--on-error", choices=("quarantine", "fail"), default="quarantine",
                   help="set malformed records aside (default) or fail the batch")
    b.add_argument("--publish-to", help="Kafka servers that the split or routed rows are also sent to")
    s = sub.add_parser("stream", help="start a streaming job")
    s.add_argument("job", choices=STREAM_JOBS)
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="Kafka bootstrap servers")
    src.add_argument("--records-dir", help="folder receiving stored record files")
    s.add_argument("--topic", help="Kafka topic (with --kafka)")
    s.add_argument("--starting-offsets", default="latest",
                   help="Kafka startingOffsets for a new checkpoint")
    s.add_argument("--ledger", help="offset ledger to start from and commit to (dau, canal and maxwell)")
    s.add_argument("--partitions", type=int, default=0,
                   help="partitions of the Kafka topic; those without a position start at the latest record")
    s.add_argument("--publish-to", help="Kafka servers that the split or routed rows are also sent to")
    s.add_argument("--out", required=True, help="output folder")
    s.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    s.add_argument("--tz", default="UTC", help="time zone of event days and hours")
    s.add_argument("--available-now", action="store_true",
                   help="process what is there, then stop")
    s.add_argument("--max-per-trigger", type=int,
                   help="most Kafka offsets (or record files) one micro-batch reads")
    return p


def run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job == "log-files":
        if not args.ledger:
            raise SystemExit("--ledger is required for log-files")
        batch_jobs.run_log_files_job(
            spark, args.records, batch_jobs.JobPaths(args.out, args.ledger, publish=_publisher(args)), args.on_error)
        return
    records = read_records(spark, args.records)
    if args.job in ("user-dim", "province-dim"):
        if not args.dim:
            raise SystemExit(f"--dim is required for {args.job}")
        run = batch_jobs.run_user_dim_job if args.job == "user-dim" else \
            batch_jobs.run_province_dim_job
        run(spark, records, args.dim, args.out)
        return
    if args.job in LEDGER_JOBS and not args.ledger:
        raise SystemExit(f"--ledger is required for {args.job}")
    paths = batch_jobs.JobPaths(args.out, args.ledger, args.batch, _publisher(args))
    resume = not args.no_resume
    mode = args.on_error
    if args.job == "logs":
        batch_jobs.run_log_job(spark, records, paths, on_error=mode)
    elif args.job == "dau":
        batch_jobs.run_dau_job(spark, records, paths, args.tz, resume_from_ledger=resume,
                               on_error=mode)
    elif args.job == "canal":
        batch_jobs.run_canal_job(spark, records, paths, resume_from_ledger=resume, on_error=mode)
    else:
        batch_jobs.run_maxwell_job(spark, records, paths, resume_from_ledger=resume,
                                   on_error=mode)


def _publisher(args: argparse.Namespace) -> Publisher | None:
    return kafka_publisher(args.publish_to) if args.publish_to else None


def _starting_offsets(spark: SparkSession, args: argparse.Namespace) -> str:
    """Where a new Kafka stream starts: at its group's positions in the ledger, if any."""
    group = STREAM_GROUPS.get(args.job)
    if not args.ledger or not group:
        return args.starting_offsets
    positions = ledger_lookup(read_ledger(spark, args.ledger), group, GROUP_TOPICS[group])
    stored = starting_offsets_json(positions, args.topic, args.partitions)
    return args.starting_offsets if stored == "latest" else stored


def _source(spark: SparkSession, args: argparse.Namespace) -> tuple[DataFrame, bool]:
    """The record stream, and whether it can hold copies of a record."""
    if args.kafka:
        if not args.topic:
            raise SystemExit("--topic is required with --kafka")
        return stream_kafka(spark, args.topic, args.kafka, _starting_offsets(spark, args),
                            args.max_per_trigger), False
    return stream_records(spark, args.records_dir,
                          max_files_per_trigger=args.max_per_trigger), True


def start_stream(spark: SparkSession, args: argparse.Namespace) -> list:
    records, copies = _source(spark, args)
    trigger = {"availableNow": True} if args.available_now else None
    out, ck, publish = args.out, args.checkpoint, _publisher(args)
    if args.ledger and args.job not in STREAM_GROUPS:
        raise SystemExit(f"{args.job} does not use --ledger")
    if args.job == "logs":
        queries = stream_jobs.start_log_split(records, out, ck, trigger, copies, publish)
    elif args.job == "dau" and args.ledger:
        queries = stream_jobs.start_dau_from_ledger(records, f"{out}/index", f"{out}/rejects", ck,
                                                    args.ledger, args.tz, trigger, copies)
    elif args.job == "dau":
        queries = stream_jobs.start_dau_first_launch(records, f"{out}/index", f"{out}/rejects",
                                                     ck, args.tz, trigger, copies)
    elif args.job == "dau-expiry":
        queries = stream_jobs.start_dau_with_expiry(records, f"{out}/index", f"{out}/rejects",
                                                    ck, args.tz, trigger=trigger)
    elif args.job == "daily-count":
        queries = stream_jobs.start_dau_daily_count(records, f"{out}/counts", ck, args.tz,
                                                    trigger)
    elif args.job == "canal":
        queries = stream_jobs.start_canal_route(records, out, ck, trigger, copies, args.ledger, publish)
    else:
        queries = stream_jobs.start_maxwell_route(records, out, ck, trigger, copies, args.ledger, publish)
    return queries if isinstance(queries, list) else [queries]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or build_session(app_name=f"tidepool-{args.mode}-{args.job}")
    if args.mode == "batch":
        run_batch(spark, args)
        return
    queries = start_stream(spark, args)
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


if __name__ == "__main__":
    main()
