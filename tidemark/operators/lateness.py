"""Arrival-order replay: what a streaming job with a watermark would drop.

For each row ``e`` of a feed, ``max_seen(e)`` is the largest event time among
rows that arrived before it (smaller arrival number). A streaming window job
closes a window once ``max_seen`` passes its end plus the allowed delay, so a
row arriving after that misses the window.

``max_seen`` is a running maximum over the whole feed. Computing it with one
unpartitioned window would put every row into one task, so the feed is cut
into contiguous ranges of arrival numbers with about equally many rows: each range gets
its own maximum, a prefix maximum over those few range maxima is broadcast (one row per
shuffle partition), and each range finishes its own running maximum in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import micros
from tidemark.operators.windows import over_windows


def in_ranges(events: DataFrame, seq_col: str, ranges: int | None = None, out_col: str = "_r") -> DataFrame:
    """Add the number of a row's range: contiguous in ``seq_col``, about equally many rows in each.

    Equal numbers share a range. The rows are written to the checkpoint folder, so that every
    use sees the same ranges. They are read twice, once to find where to cut, and should
    come from a table and not from unparsed text. By default there are as many ranges as
    shuffle partitions.
    """
    cut = [ranges, seq_col] if ranges else [seq_col]
    return events.repartitionByRange(*cut).withColumn(out_col, F.spark_partition_id()).checkpoint()


def with_max_seen(events: DataFrame, seq_col: str, ts_col: str = "ts",
                  ranges: int | None = None, out_col: str = "max_seen",
                  carried=None) -> DataFrame:
    """Add ``max_seen``: the largest ``ts_col`` among rows with a smaller ``seq_col``.

    Null for the first row. ``carried`` is the largest value seen before these
    rows (for a stream, in earlier micro-batches). Works for timestamps and
    numbers alike. See :func:`in_ranges` for ``ranges`` and how often the rows are read.
    """
    before = F.lit(carried).cast(events.schema[ts_col].dataType)
    tagged = in_ranges(events, seq_col, ranges)
    range_max = tagged.groupBy("_r").agg(F.max(ts_col).alias("_m"))
    # One row per range, so a single window over them is cheap
    # and the result is safe to broadcast.
    prefix = range_max.select(
        "_r", F.max("_m").over(Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    local = F.max(ts_col).over(Window.partitionBy("_r").orderBy(seq_col)
                               .rangeBetween(Window.unboundedPreceding, -1))
    joined = tagged.withColumn("_local", local).join(F.broadcast(prefix), "_r", "left")
    return joined.withColumn(out_col, F.greatest("_local", "_before", before)).drop(
        "_r", "_local", "_before")


def _window_bounds(ts: Column, size_us: int, slide_us: int):
    pane = F.floor(F.unix_micros(ts) / F.lit(slide_us))
    return pane, size_us // slide_us


def replay_window_counts(events: DataFrame, keys: list[str], seq_col: str, ts: str = "ts",
                         size: str = "1 hour", slide: str = "5 minutes", delay: str | int = 0,
                         where: Column | None = None, ranges: int | None = None,
                         count_name: str = "cnt", carried=None) -> DataFrame:
    """Window counts as an arrival-order stream with a watermark would emit them.

    A selected event counts in each of its windows whose end plus ``delay`` is
    after ``max_seen``; earlier windows had closed. ``max_seen`` is taken over
    all rows given, selected or not. Events are first counted per key, pane
    and first open window, so the fan-out to windows works on counts.
    """
    size_us, slide_us, delay_us = micros(size), micros(slide), micros(delay)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    seen = with_max_seen(events.where(F.col(ts).isNotNull()), seq_col, ts, ranges,
                         carried=carried)
    if where is not None:
        seen = seen.where(where)
    pane, k = _window_bounds(F.col(ts), size_us, slide_us)
    cut = F.unix_micros(F.col("max_seen")) - F.lit(delay_us)
    start = F.greatest(pane + 1, F.floor(cut / F.lit(slide_us)) + 1)  # without a largest time so far: the first one
    grouped = seen.groupBy(*keys, pane.alias("_pane"), start.alias("_start")).agg(
        F.count(F.lit(1)).alias("_c"))
    counted = over_windows(grouped, keys, F.col("_start"), F.col("_pane") + F.lit(k))
    return counted.select(F.timestamp_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"), *keys,
                          F.col("_c").alias(count_name))


def late_events(events: DataFrame, seq_col: str, ts: str = "ts", size: str = "1 hour",
                slide: str = "5 minutes", delay: str | int = 0, where: Column | None = None,
                ranges: int | None = None) -> DataFrame:
    """Selected events that missed at least one window: adds ``max_seen`` and ``missed_windows``."""
    size_us, slide_us, delay_us = micros(size), micros(slide), micros(delay)
    seen = with_max_seen(events.where(F.col(ts).isNotNull()), seq_col, ts, ranges)
    if where is not None:
        seen = seen.where(where)
    pane, k = _window_bounds(F.col(ts), size_us, slide_us)
    cut = F.unix_micros(F.col("max_seen")) - F.lit(delay_us)
    missed = F.least(F.greatest(F.floor(cut / F.lit(slide_us)) - pane, F.lit(0)), F.lit(k))
    return (seen.withColumn("missed_windows", missed.cast("int"))
            .where(F.col("missed_windows") > 0))
