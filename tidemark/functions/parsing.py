"""Strict field parsing for raw text records.

The raw feeds are split the way Java's ``String.split`` does it: at every
separator, with trailing empty fields dropped. Numbers must be plain base-10
integers; Spark's own casts are more lenient (they trim spaces), so a pattern
check comes first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss Z"

# Largest epoch second that is still a valid timestamp: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799
# The same for the start of year 1.
MIN_EPOCH_SECONDS = -62135596800


def split_fields(line: Column, sep: str) -> Column:
    """Split at every ``sep`` and drop trailing empty fields."""
    escaped = "\\" + sep if sep in r".|+*?()[]{}^$\ " else sep
    trimmed = F.regexp_replace(line, escaped + r"+\z", "")
    return F.split(trimmed, escaped, -1)


def field(fields: Column, number: int) -> Column:
    """Field ``number`` counted from 1, or null when the line is shorter."""
    return F.get(fields, number - 1)


def is_integer_text(text: Column) -> Column:
    """True for an optional sign followed by ASCII digits and nothing else."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def to_bigint(text: Column) -> Column:
    """The integer value, or null when it does not fit a bigint."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """The integer value, or null when it does not fit an int."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def epoch_in_range(seconds: Column) -> Column:
    """True when epoch seconds map to a timestamp Spark can hold."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def epoch_timestamp(seconds: Column) -> Column:
    """The timestamp of epoch seconds, also before 1970; null outside the years 1 to 9999."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def parse_log_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy:HH:mm:ss`` strictly, as UTC; null when invalid.

    The pattern check rejects unpadded or extra characters and the strict
    formatter rejects impossible dates such as day 32 or second 60.
    """
    return F.when(
        F.coalesce(text.rlike(LOG_TIME_PATTERN), F.lit(False)),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(LOG_TIME_FORMAT)))
