"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60 * 1_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def month_start(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: str) -> Column:
    """Return a sequential month index that is continuous across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def period_start(timestamp_col: str, period_micros: int) -> Column:
    """Floor a timestamp to the start of its UTC period of ``period_micros`` microseconds."""
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (F.unix_micros(period_start(timestamp_col, DAY)) / DAY).cast("int")
    )
