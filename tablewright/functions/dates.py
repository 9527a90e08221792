"""Date and time expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_format`` and ``timestamp_diff`` convert these timestamps through the session time zone, which shifts
times that fall in a daylight saving gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.numeric import truncated_quotient

SECONDS_PER_DAY = 86_400


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def format_datetime(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2025-03-09 14:05:00``, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_time(timestamp: ColumnOrName) -> Column:
    """Format the time of day like ``14:05:00``."""
    return F.substring_index(format_datetime(timestamp), " ", -1)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format the year and month like ``2025-03``."""
    date_str = day_of(timestamp).cast("string")
    return F.left(date_str, F.length(date_str) - len("-01"))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return F.trunc(day_of(timestamp), "week")


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(day_of(timestamp)) - 1).cast("bigint")


def add_months_with_overflow(timestamp: ColumnOrName, months: int) -> Column:
    """Add months, preserving the day of month. Days past the end of the target month overflow into the next."""
    return F.date_add(
        F.add_months(month_start(timestamp), months),
        F.dayofmonth(day_of(timestamp)) - 1,
    )


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional 24-hour days."""
    return _seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete 24-hour days from ``start`` to ``end``."""
    return truncated_quotient(_seconds_between(start, end), SECONDS_PER_DAY)
