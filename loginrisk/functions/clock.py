"""Date and time arithmetic on timezone-naive timestamps.

Timestamps stay ``timestamp_ntz`` throughout. ``timestamp_diff``, ``date_trunc`` and ``unix_micros`` are avoided
because they convert through the session time zone and are an hour off inside a daylight-saving gap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end``, truncated to whole units."""
    return F.call_function("div", end - start, F.lit(unit))


def hours_between(start: Column, end: Column) -> Column:
    return whole_units_between(start, end, MICROSECOND) / (HOUR / MICROSECOND)


def days_between(start: Column, end: Column) -> Column:
    return whole_units_between(start, end, MICROSECOND) / (DAY / MICROSECOND)


def floor_timestamp(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval``, measured from midnight of the same day."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.lit(interval) * whole_units_between(
        midnight, timestamp, interval
    )


def date_sequence(start: Column, end: Column) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    days = F.sequence(F.unix_date(start.cast("date")), F.unix_date(end.cast("date")))
    return F.transform(days, lambda day: F.date_from_unix_date(day))


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp.cast("date")) - 1


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")
