"""Queries against an operational database over JDBC.

A query runs on the database, and Spark reads the result in parallel when a
numeric ``partition_column`` and its bounds are given. Each result row can
be turned into one JSON object keyed by column name (or alias).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_query_scan(spark: SparkSession, url: str, query: str, *,
                    driver: str | None = None, user: str | None = None,
                    password: str | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """The result of ``query`` as a DataFrame.

    With ``partition_column`` the query is wrapped as a derived table and
    read by ``num_partitions`` tasks over ``[lower_bound, upper_bound)``;
    without it, one task reads the result.
    """
    r = spark.read.format("jdbc").option("url", url)
    if driver:
        r = r.option("driver", driver)
    if user is not None:
        r = r.option("user", user)
    if password is not None:
        r = r.option("password", password)
    if partition_column:
        r = (r.option("dbtable", f"({query}) q")
             .option("partitionColumn", partition_column)
             .option("lowerBound", str(lower_bound))
             .option("upperBound", str(upper_bound))
             .option("numPartitions", str(num_partitions or 8)))
    else:
        r = r.option("query", query)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load()


def rows_as_json(result: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON object keyed by column name, without null
    members; dates as ``yyyy-MM-dd``, timestamps as ISO-8601 text with their
    offset. With ``key``, that column is kept beside the JSON."""
    payload = F.to_json(F.struct(*[F.col(c) for c in result.columns]),
                        {"ignoreNullFields": "true",
                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                         "dateFormat": "yyyy-MM-dd"}).alias("json")
    cols = [F.col(key), payload] if key else [payload]
    return result.select(*cols)
