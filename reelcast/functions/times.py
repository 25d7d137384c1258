"""Time arithmetic on wall-clock UTC timestamps, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)


def within_days_after(start: Column, end: Column, days: int) -> Column:
    """0 <= end - start <= days, both ends inclusive; false when either is null."""
    d = micros_between(start, end)
    return F.coalesce((d >= 0) & (d <= F.lit(days * MICROS_PER_DAY)), F.lit(False))


def ntz(text: str) -> Column:
    """A literal wall-clock timestamp."""
    return F.lit(text).cast("timestamp_ntz")
