"""Batch jobs: the plans of ``tidepool.plans.batch`` with their sinks.

Each job reads a record frame, writes its outputs, then commits the batch's
exclusive end offsets to the offset ledger for its consumer group, so a
stopped job resumes where the last committed batch ended. Every write is
idempotent (keyed merges, per-day or per-batch overwrites), so rerunning a
batch that failed before its commit repeats nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import cdc, dau, dims, logs, offsets
from tidepool.operators.errors import QUARANTINE, check_mode, raise_on_rejects
from tidepool.sinks.archive import write_archive
from tidepool.sinks.docs import append_earlier_docs
from tidepool.sinks.files import FILES_AT_ONCE, commit_files, unread_files
from tidepool.sinks.ledger import commit_offsets, read_ledger
from tidepool.sinks.tables import replace_table
from tidepool.sinks.topics import Publisher, unkeyed
from tidepool.sources.logs import read_log_lines
from tidepool.sources.topics import distinct_records, from_positions


@dataclass
class JobPaths:
    """Where a job writes. ``batch`` names this run's output folders. By default
    the name comes from where the batch starts: a rerun of a batch that failed
    before its commit starts at the same place and overwrites its folders, and
    the next batch gets folders of its own. ``publish`` also sends the routed rows
    on, before the batch's positions are committed."""
    out_dir: str
    ledger: str
    batch: str | None = None
    publish: Publisher | None = None

    def part(self, name: str) -> str:
        return f"{self.out_dir}/{name}/batch={self.batch}"


def resume(spark: SparkSession, records: DataFrame, ledger_path: str, group: str,
           topic: str) -> DataFrame:
    """The records at or after ``group``'s stored positions in ``topic``."""
    positions = offsets.ledger_lookup(read_ledger(spark, ledger_path), group, topic)
    return from_positions(records, positions)


def batch_name(starts: DataFrame) -> str:
    """A name made from the start of each topic partition (``topic, partition,
    offset``; as many rows as there are partitions)."""
    places = sorted((str(t), p or 0, o or 0) for t, p, o in starts.collect())
    return f"from-{hashlib.sha256(repr(places).encode()).hexdigest()[:16]}"


def named_batch(paths: JobPaths, starts: DataFrame) -> JobPaths:
    """``paths`` with a batch name, by default that of the batch's start."""
    return paths if paths.batch is not None else replace(paths, batch=batch_name(starts))


def _start(spark: SparkSession, records: DataFrame, paths: JobPaths, group: str,
           from_ledger: bool) -> tuple[DataFrame, JobPaths]:
    """The records to process and the batch's paths."""
    topic = offsets.GROUP_TOPICS[group]
    if not from_ledger:
        return records, named_batch(paths, first_offsets(records))
    stored = offsets.ledger_lookup(read_ledger(spark, paths.ledger), group, topic)
    starts = stored.select(F.lit(topic), "partition_id", "topic_offset")
    return resume(spark, records, paths.ledger, group, topic), named_batch(paths, starts)


def first_offsets(records: DataFrame) -> DataFrame:
    """Where each partition of ``records`` starts: its first offset, or for
    records without offsets the time of the first one."""
    return records.groupBy("topic", "partition").agg(
        F.coalesce(F.min("offset"), F.min(F.unix_millis("timestamp"))).alias("offset"))


def _commit(spark: SparkSession, records: DataFrame, paths: JobPaths, group: str) -> None:
    commit_offsets(spark, paths.ledger, records, group, offsets.GROUP_TOPICS[group])


def run_log_job(spark: SparkSession, records: DataFrame, paths: JobPaths,
                start_topic: str = logs.START_TOPIC,
                event_topic: str = logs.EVENT_TOPIC, on_error: str = QUARANTINE,
                copies: bool = True) -> None:
    """Archive app logs by arrival day, publish launch and event logs to
    their topics and quarantine malformed records (or, with
    ``on_error="fail"``, fail on the first one before writing anything).

    Pass ``copies=False`` for the lines of log files: each of them counts. They
    are written under the name of their file, so reading a file again replaces
    what it gave before and never touches another file's lines."""
    check_mode(on_error)
    if logs.SOURCE_FILE in records.columns and paths.batch is None:
        batch = F.concat(F.lit("file-"), F.substring(F.sha2(F.col(logs.SOURCE_FILE).cast("binary"), 256), 1, 16))
    else:
        batch = F.lit(named_batch(paths, first_offsets(records)).batch)
    recs = (distinct_records(records) if copies else records).persist()
    try:
        rejects = logs.log_rejects(recs)
        if on_error != QUARANTINE:
            raise_on_rejects(rejects)
        accepted = logs.split_logs(recs, start_topic, event_topic)
        write_archive(logs.archive_lines(accepted), f"{paths.out_dir}/archive", batch)
        _write_parts(unkeyed(accepted), batch, ["topic"], f"{paths.out_dir}/topics")
        _write_parts(rejects, batch, [], f"{paths.out_dir}/rejects")
        if paths.publish:
            paths.publish(unkeyed(accepted))
    finally:
        recs.unpersist()


def _write_parts(rows: DataFrame, batch: Column, partition_cols: list[str], path: str) -> None:
    """Write rows under ``batch=<batch>``, replacing only the batches they hold."""
    (rows.withColumn("batch", batch).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch", *partition_cols).parquet(path))


def run_log_files_job(spark: SparkSession, folder: str, paths: JobPaths,
                      on_error: str = QUARANTINE, files_at_once: int = FILES_AT_ONCE) -> int:
    """Run the log job over the files below ``folder`` that are new or have
    changed since they were read, and return how many there were.

    ``paths.ledger`` lists the files read, each with its size and time of change.
    A file enters it once its lines are written. After a crash it is read again,
    which replaces the lines it gave; so is a file that has grown.
    """
    done = 0
    while files := unread_files(spark, folder, paths.ledger, files_at_once):
        lines = read_log_lines(spark, [f.path for f in files])
        run_log_job(spark, lines, replace(paths, batch=None), on_error=on_error, copies=False)
        commit_files(spark, paths.ledger, files)
        done += len(files)
    return done


def run_dau_job(spark: SparkSession, records: DataFrame, paths: JobPaths,
                tz: str = "UTC", group: str = "dau_consumer",
                resume_from_ledger: bool = True, on_error: str = QUARANTINE) -> None:
    """Daily active devices: write each device's first launch of the day
    to ``index/`` (``dau_info_<dt>``, id ``mid``), set unusable records
    aside in ``rejects/`` and commit the group's offsets after the write.

    The index keeps each document's arrival order. A batch appends only
    launches that arrived before every stored version of their document
    (new devices, or a partition read behind the others), so it never
    rewrites the index and the result does not depend on where batches end.
    Read the index with :func:`tidepool.sinks.docs.read_first_docs` (or
    ``read_dau_index``)."""
    check_mode(on_error)
    records, paths = _start(spark, records, paths, group, resume_from_ledger)
    parsed = dau.parse_start_logs(records, tz).persist()
    try:
        if parsed.isEmpty():
            return
        rejects = dau.start_log_rejects(parsed).dropDuplicates(["topic", "partition", "offset"])
        if on_error != QUARANTINE:
            raise_on_rejects(rejects)
        rows = dau.first_launch_per_day(dau.usable_start_logs(parsed), with_arrival=True)
        append_earlier_docs(spark, f"{paths.out_dir}/index", dau.dau_index_route(rows),
                            dau.ARRIVAL_COLUMNS, paths.batch)
        rejects.write.mode("overwrite").parquet(paths.part("rejects"))
        # From the rows processed: the source may hold newer records by now.
        _commit(spark, parsed, paths, group)
    finally:
        parsed.unpersist()


def _route_job(spark: SparkSession, records: DataFrame, paths: JobPaths, group: str,
               parsed: DataFrame, routed: DataFrame, columns: list[str],
               order: list[str], on_error: str) -> None:
    parsed = parsed.persist()
    try:
        if parsed.isEmpty():
            return
        if on_error != QUARANTINE:
            raise_on_rejects(cdc.rejects(parsed))
        # Each output file holds its rows in source order.
        rows = routed.select(*columns).sortWithinPartitions(*order)
        rows.write.mode("overwrite").partitionBy("topic").parquet(paths.part("topics"))
        cdc.rejects(parsed).write.mode("overwrite").parquet(paths.part("rejects"))
        if paths.publish:
            paths.publish(rows)
        # From the rows processed: the source may hold newer records by now.
        _commit(spark, parsed, paths, group)
    finally:
        parsed.unpersist()


def run_canal_job(spark: SparkSession, records: DataFrame, paths: JobPaths,
                  group: str = "canal_router", resume_from_ledger: bool = True,
                  on_error: str = QUARANTINE) -> None:
    """Route Canal rows to per-table topics in ``topics/``, quarantine bad
    envelopes in ``rejects/`` and commit the group's offsets after both."""
    check_mode(on_error)
    records, paths = _start(spark, records, paths, group, resume_from_ledger)
    parsed = cdc.parse_canal(distinct_records(records))
    routed = cdc.route(cdc.explode_canal(parsed), cdc.CANAL_PREFIX)
    _route_job(spark, records, paths, group, parsed, routed,
               ["partition", "offset", "pos", "topic", "key", "value", "type"],
               ["partition", "offset", "pos"], on_error)


def run_maxwell_job(spark: SparkSession, records: DataFrame, paths: JobPaths,
                    group: str = "maxwell_router", resume_from_ledger: bool = True,
                    on_error: str = QUARANTINE) -> None:
    """Route Maxwell rows (bootstrap markers skipped) to per-table topics,
    quarantine bad messages and commit the group's offsets after both."""
    check_mode(on_error)
    records, paths = _start(spark, records, paths, group, resume_from_ledger)
    parsed = cdc.parse_maxwell(distinct_records(records))
    routed = cdc.route(cdc.maxwell_rows(parsed), cdc.MAXWELL_PREFIX)
    _route_job(spark, records, paths, group, parsed, routed,
               ["partition", "offset", "topic", "key", "value", "type"],
               ["partition", "offset"], on_error)


def run_user_dim_job(spark: SparkSession, records: DataFrame, dim_path: str,
                     out_path: str | None = None) -> None:
    """Merge the Maxwell user changes in ``records`` into the user dimension
    at ``dim_path`` and write the result to ``out_path`` (by default over
    the dimension itself: the rows are checkpointed first, so the rewrite
    never reads the files it replaces). Running it again over the same
    changes gives the same dimension."""
    merged = dims.user_upsert(spark.read.parquet(dim_path), records)
    replace_table(merged, out_path or dim_path)


def run_province_dim_job(spark: SparkSession, records: DataFrame, dim_path: str,
                         out_path: str | None = None) -> None:
    """Merge the Canal province changes in ``records`` into the province
    dimension at ``dim_path``, written as :func:`run_user_dim_job` does."""
    merged = dims.province_upsert(spark.read.parquet(dim_path), records)
    replace_table(merged, out_path or dim_path)
