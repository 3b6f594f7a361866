"""Sessions: a key's events, split wherever the key was quiet for longer than a gap.

A session has no largest length, and a busy key may never pause. Events are
therefore first put into *slots* as long as the gap. Two events of one slot are
closer than the gap, so a slot never lies in two sessions, and its first and last
time are all it takes to find where sessions begin. These times combine before the
shuffle. What is then ordered per key is one row for each slot with events: it grows
with the time that a key covers, not with its events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import micros


def slot(ts: Column, gap: str | int) -> Column:
    """Start of the slot that holds a timestamp, in microseconds since the epoch."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(micros(gap)))


def session_starts(parts: DataFrame, keys: Sequence[str], gap: str | int,
                   first: str = "first_ts", last: str = "last_ts") -> DataFrame:
    """The session of each key's slots: ``*keys, slot, session_start``.

    ``parts`` has one or more rows per key and slot with the ``first`` and ``last``
    time of some of its events. A session begins at an event more than ``gap``
    after the key's event before it.
    """
    slots = parts.groupBy(*keys, "slot").agg(F.min(first).alias("_first"), F.max(last).alias("_last"))
    ordered = Window.partitionBy(*keys).orderBy("slot")
    quiet = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(ordered))
    begun = slots.withColumn("_begin", F.when(quiet.isNull() | (quiet > micros(gap)), F.col("_first")))
    return begun.select(*keys, "slot", F.last("_begin", ignorenulls=True).over(ordered).alias("session_start"))
