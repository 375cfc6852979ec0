"""Calendar parts of epoch-millisecond times.

The day and hour are computed with integer arithmetic on the local epoch
milliseconds, so the result depends only on the ``tz`` argument and never on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Years 1 to 9999, which Spark's dates write as yyyy-MM-dd.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999
# The calendar repeats every 400 years.
CYCLE_DAYS, CYCLE_YEARS = 146_097, 400


def usual(ts_ms: Column) -> Column:
    """True for years 1 to 9999, with a day to spare for time zones."""
    return ts_ms.between(FIRST_MS + MS_PER_DAY, LAST_MS - MS_PER_DAY)


def local_epoch_ms(ts_ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted to the wall clock of ``tz``. Instants outside
    years 1 to 9999 stay in UTC."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return ts_ms
    shifted = F.from_utc_timestamp(F.timestamp_millis(F.when(usual(ts_ms), ts_ms)), F.lit(tz))
    return F.coalesce(F.unix_millis(shifted), ts_ms)


def day_text(ts_ms: Column, tz: str = "UTC") -> Column:
    """The day ``yyyy-MM-dd`` of epoch milliseconds in ``tz``. Later years have
    as many digits as they need, years before 1 a minus sign."""
    local = local_epoch_ms(ts_ms, tz)
    near = F.when(usual(ts_ms), local)
    day = F.date_from_unix_date(F.floor(near / F.lit(MS_PER_DAY)).cast("int")).cast("string")
    far = day_number(ts_ms, tz)
    within = F.date_from_unix_date(F.pmod(far, F.lit(CYCLE_DAYS)).cast("int"))
    year = F.year(within) + F.floor(far / F.lit(CYCLE_DAYS)) * CYCLE_YEARS
    sign = F.when(year < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.abs(year).cast("string")
    padded = F.lpad(digits, F.greatest(F.lit(4), F.length(digits)), F.lit("0"))
    return F.when(usual(ts_ms), day).otherwise(
        F.concat(sign, padded, F.date_format(within, "-MM-dd")))


def hour_text(ts_ms: Column, tz: str = "UTC") -> Column:
    """The zero-padded hour ``HH`` (00-23) of epoch milliseconds in ``tz``."""
    local = local_epoch_ms(ts_ms, tz)
    hour = F.floor(F.pmod(local, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_day_of_timestamp(ts: Column) -> Column:
    """The UTC day ``yyyy-MM-dd`` of a TIMESTAMP column."""
    return day_text(F.unix_millis(ts), "UTC")


def day_number(ts_ms: Column, tz: str = "UTC") -> Column:
    """Days from 1970-01-01 to the day of epoch milliseconds in ``tz``."""
    # Decimal: a double cannot hold every far-off instant.
    local = local_epoch_ms(ts_ms, tz).cast("decimal(20,0)")
    return F.floor(local / F.lit(MS_PER_DAY)).cast("long")
