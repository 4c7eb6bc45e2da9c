"""Calendar arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day (DATE) of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """The first instant (UTC) of the timestamp's UTC calendar month."""
    day = utc_day(ts)
    return F.try_make_timestamp(F.year(day), F.month(day), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def utc_days_between(start: Column, end: Column) -> Column:
    """Whole UTC calendar days from ``start``'s day to ``end``'s day."""
    return F.datediff(utc_day(end), utc_day(start))
