"""Exact time arithmetic on wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end``; null if either is null."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``, exact to the microsecond."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text (no time zone involved)."""
    return F.lit(value).cast("timestamp_ntz")


# Origin of the time buckets used to spread a person's rows over tasks.
EPOCH = "1970-01-01 00:00:00"


def micros_since_epoch(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 wall clock; independent of the session time zone."""
    return micros_between(ts_literal(EPOCH), c)


def is_midnight(c: Column) -> Column:
    """True when the timestamp has no time of day, to the microsecond."""
    return c == F.to_date(c).cast("timestamp_ntz")


def month_start(c: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(c), "month")
