"""Date helpers. Data is partitioned and recomputed by calendar month, identified by its first day."""

import calendar
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: date) -> date:
    return day.replace(day=1)


def month_end(day: date) -> date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def months_of(days: Iterable[date]) -> list[date]:
    """Return the sorted, distinct months that ``days`` fall in."""
    return sorted({month_start(day) for day in days})


def months_between(start: date, end: date) -> list[date]:
    """Return every month from the month of ``start`` to the month of ``end``, inclusive."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def days_between(start: date, end: date) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def date_literal(day: date | None) -> Column:
    """Return a nullable date literal. Unlike ``lit``, this supports three-digit years caused by typos in feeds."""
    return F.lit(day and day.isoformat()).cast("date")


def month_of(day: Column | str) -> Column:
    return F.trunc(day, "month")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def audit_timestamp(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal, defaulting to the current UTC time regardless of the session time zone."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
