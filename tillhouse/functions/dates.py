"""Date parts and durations that don't depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def year_month(column: str) -> Column:
    """Format a date or local timestamp as 'yyyy-MM'."""
    return F.expr(f"left(CAST({column} AS string), 7)")


def iso_weekday(column: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.expr(f"weekday({column}) + 1")


def truncate_to_hour(column: str) -> Column:
    """Truncate a local timestamp to the start of the hour."""
    return F.expr(
        f"CAST(CAST({column} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({column}) / 86400) AS int))"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds between two local timestamps (``end - start``)."""
    return F.expr(
        f"CAST(CAST({end} - {start} AS decimal(19,6)) * {MICROS_PER_SECOND} AS bigint)"
    )


def minutes_open() -> Column:
    """Return how long a receipt was open, in fractional minutes."""
    return micros_between("opened_at", "closed_at") / MICROS_PER_MINUTE


def months_overlapping(start: date, end: date) -> list[str]:
    """Return the 'yyyy-MM' months that overlap the half-open range ``[start, end)``."""
    if end <= start:
        return []
    last_day = end - timedelta(days=1)
    month_indexes = range(
        start.year * 12 + start.month - 1, last_day.year * 12 + last_day.month
    )
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indexes]
