"""The raw-log archive: one text line per log, one folder per arrival day.
Files are compressed; Spark reads them like plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_archive(lines: DataFrame, path: str, batch: Column | str = "0") -> None:
    """Write ``ingest_date, line`` rows as text under
    ``ingest_date=<day>/batch=<batch>``.

    A rerun of the same batch replaces only that batch's folders, so it
    gives the same archive, while other batches' lines of the same day stay.
    Each task writes its share of every day it holds: a day is never
    funnelled through one task.
    """
    (lines.select("ingest_date", (F.lit(batch) if isinstance(batch, str) else batch).alias("batch"), "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy("ingest_date", "batch").text(path))
