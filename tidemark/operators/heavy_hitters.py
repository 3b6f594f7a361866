"""Approximate per-window top-N with a bounded number of counters per window.

Each slide-long pane is reduced to a frequent-items summary of at most
``capacity`` counters (the Misra-Gries summary of the pane's exact counts):
with ``t`` the ``capacity + 1``-th largest count of the pane (0 if it has
fewer keys), every key keeps ``count - t`` if that is positive. Others are
dropped, but for a pane's first ``n`` keys, which stay with 0 so that a window
whose keys are all equally rare still has a leaderboard. Summaries are
mergeable by adding counters and adding ``t``, so a window's summary is the sum of its panes' summaries, and only those bounded
summaries are fanned out to the ``size / slide`` windows.

For a key with true count ``c`` in a window whose summed thresholds are ``T``,
the merged counter ``f`` satisfies ``c - T <= f <= c``, and ``T`` is at most
``N / (capacity + 1)`` for a window of ``N`` events. The reported count
``f + T`` therefore never undercounts and overcounts by at most that much.
Every key whose true count exceeds the true ``n``-th count by more than ``T``
ranks in the top ``n``; a window with at most ``capacity`` keys per pane is
exact.

The pane counts themselves are an ordinary partial-then-final aggregate, and
the ``capacity + 1`` cut per pane is a ``row_number`` limit that Spark prunes
before its shuffle, so no pane is ever held whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import from_micros, micros
from tidemark.operators.ranking import top_n


def counters_for(error: float) -> int:
    """Counters per pane so that a window's overcount stays within ``error`` times its events."""
    if not 0 < error < 1:
        raise ValueError("error must lie strictly between 0 and 1")
    return max(1, math.ceil(1 / error) - 1)


def pane_summaries(events: DataFrame, key: str, ts: str, slide_us: int,
                   capacity: int, where: Column | None = None, least: int = 0) -> DataFrame:
    """Per pane: kept counters ``(_pane, key, _f)`` and one threshold row with a null key.

    The threshold row carries ``t`` in ``_f``; keys are never null otherwise,
    since rows with a null key are left out. The pane's first ``least`` keys
    are kept even if their counter is 0.
    """
    rows = events.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
    if where is not None:
        rows = rows.where(where)
    pane = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us))
    counts = rows.groupBy(pane.alias("_pane"), key).agg(F.count(F.lit(1)).alias("_c"))
    cut = capacity + 1
    order = Window.partitionBy("_pane").orderBy(F.col("_c").desc(), F.col(key).asc())
    head = counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= cut)
    whole_pane = Window.partitionBy("_pane")
    with_t = head.withColumn(
        "_t", F.when(F.max("_r").over(whole_pane) == cut, F.min("_c").over(whole_pane))
        .otherwise(F.lit(0)))
    key_type = counts.schema[key].dataType
    counter = F.struct(F.col(key).alias("k"), (F.col("_c") - F.col("_t")).alias("f"))
    threshold = F.struct(F.lit(None).cast(key_type).alias("k"), F.col("_t").alias("f"))
    both = F.when(F.col("_r") == 1, F.array(counter, threshold)).otherwise(F.array(counter))
    return (with_t.where((F.col("_r") <= least) | (F.col("_r") == 1) | (F.col("_c") > F.col("_t")))
            .select("_pane", F.explode(both).alias("_e"))
            .select("_pane", F.col("_e.k").alias(key), F.col("_e.f").alias("_f")))


def approx_top_n(events: DataFrame, key: str, n: int, ts: str = "ts",
                 size: str | int = "1 hour", slide: str | int = "5 minutes",
                 where: Column | None = None, error: float = 0.001,
                 capacity: int | None = None) -> DataFrame:
    """Approximate ``n`` most frequent keys per window: ``window_end, rank, key, cnt``.

    ``cnt`` lies between the true count and the true count plus ``error``
    times the window's number of selected events (``capacity`` counters per
    pane may be given instead of ``error``). Rows with a null key or time are
    left out; windows without events give no rows.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    capacity = max(n, capacity or counters_for(error))
    summaries = pane_summaries(events, key, ts, slide_us, capacity, where, n)
    steps = size_us // slide_us
    ends = F.explode(F.sequence((F.col("_pane") + 1) * F.lit(slide_us),
                                (F.col("_pane") + F.lit(steps)) * F.lit(slide_us),
                                F.lit(slide_us)))
    merged = (summaries.select(key, "_f", ends.alias("_end"))
              .groupBy("_end", key).agg(F.sum("_f").alias("_f"))
              .withColumn("window_end", from_micros(F.col("_end"))))
    # A window holds at most `capacity` counters per pane plus one threshold
    # row per pane, so summing its thresholds over a window partition is cheap.
    slack = F.sum(F.when(F.col(key).isNull(), F.col("_f"))).over(Window.partitionBy("window_end"))
    estimated = merged.withColumn("_slack", slack).where(F.col(key).isNotNull()).select(
        "window_end", key, (F.col("_f") + F.col("_slack")).cast("bigint").alias("cnt"))
    return top_n(estimated, "window_end", key, n)
