"""Event-time helpers: durations, epoch conversions and window ends."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "us": 1, "microsecond": 1, "microseconds": 1,
    "ms": 1_000, "millisecond": 1_000, "milliseconds": 1_000,
    "s": 1_000_000, "sec": 1_000_000, "second": 1_000_000, "seconds": 1_000_000,
    "min": 60_000_000, "minute": 60_000_000, "minutes": 60_000_000,
    "h": 3_600_000_000, "hour": 3_600_000_000, "hours": 3_600_000_000,
    "d": 86_400_000_000, "day": 86_400_000_000, "days": 86_400_000_000,
}


def micros(duration: str | int | float) -> int:
    """A duration such as ``"1 hour"``, ``"5 minutes"`` or a number of seconds, in microseconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    match = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", duration)
    if not match or match.group(2).lower() not in _UNITS:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(round(float(match.group(1)) * _UNITS[match.group(2).lower()]))


def from_micros(us: Column) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(us)


def utc_text(ts: Column, fmt: str) -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def window_end_list(ts_us: Column, size_us: int, slide_us: int) -> Column:
    """Ends (in microseconds) of every window ``[end - size, end)`` that holds ``ts_us``.

    Ends are multiples of ``slide_us`` since the epoch; an event exactly on an
    end is outside that window.
    """
    first = (F.floor(ts_us / F.lit(slide_us)) + 1) * F.lit(slide_us)
    last = F.floor((ts_us + F.lit(size_us)) / F.lit(slide_us)) * F.lit(slide_us)
    return F.sequence(first.cast("bigint"), last.cast("bigint"), F.lit(slide_us).cast("bigint"))


def window_day(end: Column) -> Column:
    """The UTC day of a window by its last instant: a window ending at midnight is the day before."""
    return utc_date(end - F.expr("INTERVAL 1 MICROSECOND"))
