"""App logs as JSON-lines text files, the form a log collector writes.

Each line is one log as received. Lines become a record frame of topic
``topic`` whose ``timestamp`` is the start of the file's day, the last
``yyyy-MM-dd`` in its path, or else its modification time (when the collector
closed it), and whose ``partition`` and ``offset`` are null: lines
in files have no topic position, so they must not be passed to copy removal
keyed on it. Blank lines are no logs. The same reader takes the daily archive back in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json import stripped

DAY_IN_PATH = r".*(?<![0-9])([0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])"


def read_log_lines(spark: SparkSession, path: str | list[str], topic: str = "app_log",
                   streaming: bool = False) -> DataFrame:
    """Log lines under ``path`` (batch, or a stream picking up new files).
    ``source_file`` names the file of each."""
    reader = spark.readStream if streaming else spark.read
    lines = reader.text(path).where(stripped("value") != "")
    day = F.regexp_extract("_metadata.file_path", DAY_IN_PATH, 1).try_cast("date")
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.coalesce(F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400),
                   F.col("_metadata.file_modification_time")).alias("timestamp"),
        F.lit(None).cast("string").alias("key"),
        F.col("value"),
        F.col("_metadata.file_path").alias("source_file"))
