"""Date and time expressions. All days are UTC days; the session time zone is pinned to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def usage_date(ts: Column) -> Column:
    """The UTC day of a timestamp."""
    return F.to_date(ts)


def months_ago(day: Column, months: int) -> Column:
    """``day`` minus calendar months, clamped at month end (2025-03-31 minus 13 is 2024-02-29)."""
    return F.add_months(day, -months)


def next_day_text(day_text: Column) -> Column:
    """The ISO day after an ISO day, the exclusive end of a one-day period."""
    return F.date_format(F.date_add(F.to_date(day_text), 1), "yyyy-MM-dd")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def yyyymm(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMM")


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3_600_000_000.0)


def day_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every day from start to end inclusive."""
    first, last = as_date(start), as_date(end)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def day_sequence(spark, start: str | dt.date, end: str | dt.date, name: str = "day"):
    """A one-column DataFrame of every day in [start, end], generated by Spark from the two bounds."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias(name)
    )
