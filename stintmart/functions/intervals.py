"""Durations, period flags and age bands over zone-less (wall-clock) timestamps.

Durations are integer microseconds of wall-clock time between two
``timestamp_ntz`` values, so a limit such as 12 hours is compared exactly and
no daylight-saving shift can turn 12 hours into 11.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintmart.policy import MICROS_PER_DAY, MICROS_PER_HOUR, Policy


def parse_timestamp(col: Column) -> Column:
    """Text or timestamp to ``timestamp_ntz``; unreadable values become NULL instead of failing."""
    return col.try_cast("timestamp_ntz")


def ts_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def duration_micros(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds; NULL when either is NULL; negative when end precedes start.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval without
    consulting any time zone; ``timestamp_diff`` instead resolves wall-clock
    values through the session zone, which moves a book-in that falls in a
    daylight-saving gap by an hour.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def epoch() -> Column:
    """1970-01-01 00:00 as a wall-clock timestamp."""
    return ts_literal("1970-01-01 00:00:00")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, without any time zone."""
    return duration_micros(epoch(), ts)


def to_hours(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_HOUR))


def to_days(micros: Column) -> Column:
    return micros / F.lit(float(MICROS_PER_DAY))


def age_at(ts: Column, birth_year: Column) -> Column:
    """Year of ``ts`` minus the birth year (a difference of calendar years)."""
    return (F.year(ts) - birth_year).cast("bigint")


def is_child(age: Column, policy: Policy) -> Column:
    return age < F.lit(policy.child_under)


def is_elderly(age: Column, policy: Policy) -> Column:
    return age > F.lit(policy.elderly_over)


def before(ts: Column, cutoff: datetime) -> Column:
    return ts < ts_literal(cutoff)


def since(ts: Column, cutoff: datetime) -> Column:
    return ts >= ts_literal(cutoff)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")
