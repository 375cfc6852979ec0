"""What to do with records that fail a check.

By default a job sets them aside in a reject table with their reason
(``quarantine``). With ``fail`` the query stops at the first such record,
naming its position and reason, for feeds where any malformed message means
something upstream is broken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARANTINE = "quarantine"
FAIL = "fail"


def check_mode(on_error: str) -> str:
    if on_error not in (QUARANTINE, FAIL):
        raise ValueError(f"on_error must be {QUARANTINE!r} or {FAIL!r}, not {on_error!r}")
    return on_error


def fail_on_reject(parsed: DataFrame, reason: str = "reject_reason") -> DataFrame:
    """``parsed`` unchanged for rows without a reason; evaluating a row with
    one fails the query (``raise_error``), inside the engine."""
    where = F.concat_ws("", F.lit("rejected record "), F.col("topic"), F.lit(" partition "),
                        F.col("partition").cast("string"), F.lit(" offset "),
                        F.col("offset").cast("string"), F.lit(": "), F.col(reason))
    checked = F.when(F.col(reason).isNotNull(), F.raise_error(where).cast("string"))
    return parsed.withColumn(reason, checked)


def raise_on_rejects(rejects: DataFrame) -> None:
    """Fail now if ``rejects`` has any row; run before a job writes, so a
    failing batch writes nothing."""
    fail_on_reject(rejects).write.format("noop").mode("overwrite").save()
