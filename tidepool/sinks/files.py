"""The ledger of processed files: a folder of commits, each a small table.

A file is known by its path, size and time of change, so one that has changed
since it was read counts as unread.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from tidepool.sinks.tables import table_exists

FILE_SCHEMA = "path string, length bigint, modificationTime timestamp"
# Most files that one round of a job reads; their names pass through the driver.
FILES_AT_ONCE = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files below ``folder``, however deep. Their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "length", "modificationTime"))


def read_files_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The file versions read so far."""
    if not table_exists(spark, ledger):
        return spark.createDataFrame([], FILE_SCHEMA)
    return spark.read.schema(FILE_SCHEMA).option("recursiveFileLookup", "true").parquet(ledger)


def unread_files(spark: SparkSession, folder: str, ledger: str, most: int = FILES_AT_ONCE) -> list[Row]:
    """The first ``most`` files, by path, that the ledger lacks in their present version."""
    known = ["path", "length", "modificationTime"]
    return (list_files(spark, folder).join(read_files_ledger(spark, ledger), known, "left_anti")
            .orderBy("path").limit(most).collect())


def commit_files(spark: SparkSession, ledger: str, files: list[Row]) -> None:
    """Enter the files that a round has processed."""
    (spark.createDataFrame(files, FILE_SCHEMA).coalesce(1)
     .write.parquet(f"{ledger}/commit-{uuid.uuid4().hex}"))
