"""Failure bursts as a keyed timer job emits them on a live feed.

On a live feed the watermark trails the rows: each arriving row (together
with any redelivered copies of it) is buffered first, then the watermark
moves to the largest event time seen so far less one millisecond, and the
timers it passes fire. Every selected row of a key is buffered and sets a
timer ``gap`` seconds after its time; any timer of the key empties the
buffer and, when it held two or more rows, emits the first one. At the end of
the input every pending timer fires. Unlike the event-time rule, other keys'
traffic moves the watermark, so the result depends on arrival order.

With whole-second times this comes down to two lookups:

* the timer of a row arriving at ``p`` with time ``t`` fires at the first
  arrival whose time is above ``max(t + gap, M)``, where ``M`` is the largest
  time among arrivals up to ``p`` (a timer set after the watermark passed it
  fires on the watermark's next move), or at the end of the input;
* a buffered row arriving at ``p`` is drained by the earliest timer of its
  key that fires at or after ``p``.

Rows drained together form one burst. Both lookups are suffix minima. Each is
split into buckets (of event time for the first, of arrival number within a
key for the second), finished inside every bucket, and completed from a table
of per-bucket minima, so neither a busy hour nor a busy key goes to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.lateness import with_max_seen

# Firing position of timers that only fire at the end of the input.
END_OF_INPUT = 2**63 - 1


def _list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _suffix_min(data: DataFrame, asks: DataFrame, part: list[str], pos: str, val: str,
                bucket: Column, inclusive: bool) -> DataFrame:
    """For each row of ``asks``: the least ``val`` of ``data`` in its ``part`` at a later ``pos``.

    Later means ``pos`` greater than the ask's (or equal when ``inclusive``).
    ``bucket`` is an expression of ``pos`` that is non-decreasing in it.
    Returns the ``asks`` columns plus ``_found`` (null when nothing is later).
    """
    ask_cols = [c for c in asks.columns if c not in part and c != pos]
    carried = [F.struct(*ask_cols).alias("_ask")] if ask_cols else []
    tagged = (data.select(*part, pos, F.col(val).alias("_val"), F.lit(0).alias("_k"))
              .unionByName(asks.select(*part, pos, F.lit(None).cast(data.schema[val].dataType)
                                       .alias("_val"), F.lit(1).alias("_k"), *carried),
                           allowMissingColumns=True)
              .withColumn("_b", bucket))
    # At an equal position an ask sorts before the data when data there does not count.
    tie = F.col("_k").asc() if inclusive else F.col("_k").desc()
    within = (Window.partitionBy(*part, "_b").orderBy(F.col(pos).desc(), tie)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.min("_val").over(within)).where(F.col("_k") == 1)
    # One row per bucket that holds data or asks: the buckets after each bucket
    # contribute their least value through a window over this small table.
    per_bucket = tagged.groupBy(*part, "_b").agg(F.min("_val").alias("_m"))
    after = per_bucket.select(*part, "_b", F.min("_m").over(
        Window.partitionBy(*part).orderBy(F.col("_b").desc())
        .rowsBetween(Window.unboundedPreceding, -1)).alias("_after"))
    found = local.join(after, [*part, "_b"], "left")
    return found.select(*part, pos, *(["_ask.*"] if ask_cols else []),
                        F.least("_local", "_after").alias("_found"))


def live_bursts(events: DataFrame, keys: str | Sequence[str], where: Column, gap: int,
                min_count: int = 2, time_col: str = "event_time", seq_col: str = "event_id",
                time_bucket: int = 3600, seq_bucket: int = 1 << 20) -> DataFrame:
    """First row of every burst of at least ``min_count`` selected rows, live-feed timing.

    ``events`` is the whole feed: every row moves the watermark, only rows
    where ``where`` holds are buffered. ``time_col`` holds whole seconds and
    ``seq_col`` the arrival number (copies of a row share it). Rows with a
    null key or time are left out.
    """
    keys = _list(keys)
    rows = events.where(F.col(time_col).isNotNull() & F.col(seq_col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    seen = with_max_seen(rows, seq_col, time_col, out_col="_seen")
    selected = seen.where(F.coalesce(where, F.lit(False))).withColumn(
        "_due", F.greatest(F.col(time_col) + F.lit(gap), F.col("_seen")))

    # Lookup 1: the first arrival whose time is above each distinct due time.
    firsts = rows.groupBy(F.col(time_col).alias("_t")).agg(F.min(seq_col).alias("_a"))
    dues = selected.select(F.col("_due").alias("_t")).distinct()
    fire_at = _suffix_min(firsts, dues, [], "_t", "_a",
                          F.floor(F.col("_t") / F.lit(time_bucket)), inclusive=False)
    fire_at = fire_at.select(F.col("_t").alias("_due"),
                             F.coalesce("_found", F.lit(END_OF_INPUT)).alias("_fire"))
    timed = selected.join(fire_at, "_due")

    # Lookup 2: the earliest timer of the key firing at or after each arrival.
    row = F.struct(*[F.col(c) for c in events.columns])
    fires = timed.select(*keys, F.col("_fire").alias("_p")).distinct()
    fires = fires.withColumn("_f", F.col("_p"))
    asks = timed.select(*keys, F.col(seq_col).alias("_p"), row.alias("_row"))
    drained = _suffix_min(fires, asks, keys, "_p", "_f",
                          F.floor(F.col("_p") / F.lit(seq_bucket)), inclusive=True)

    grouped = drained.groupBy(*keys, F.col("_found").alias("_drain")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.col("_row"), F.col("_p")).alias("_first"))
    return grouped.where(F.col("_n") >= min_count).select("_first.*")
