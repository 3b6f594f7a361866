"""Sliding and tumbling event-time window counts.

Windows are ``[end - size, end)`` with ``end`` a multiple of ``slide`` since
the epoch. With ``size`` a multiple of ``slide`` every event lies in exactly
``size / slide`` windows.

Events are first counted per key and *pane* (the slide-long interval they fall
in), combined partially before the shuffle, so a hot key costs one row per pane
and partition. A pane's count enters its key's running total at the pane's first
window and leaves it after the last one. The total between two such steps is the count
of every window there, so only pane counts are shuffled, and the ``size / slide``
times as many window counts are made where they are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import from_micros, micros, window_end_list


#: Partitions of pane counts for each shuffle partition. Sorting them takes several times the memory of other steps.
SHARES = 4


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def over_windows(counts: DataFrame, keys: Sequence[str], first: Column, last: Column) -> DataFrame:
    """``*keys, _end, _c``: the sums of ``_c`` for each key and window number ``_end``.

    A row counts in the windows ``first`` to ``last``, if there are any. Each key's
    rows come to one partition. There are ``SHARES`` times as many partitions as
    usual, and they are not reduced to fit the small rows that are shuffled, since many
    times as many come out.
    """
    partitions = SHARES * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = counts.select(*keys, "_c", first.cast("bigint").alias("_first"), (last + 1).cast("bigint").alias("_after"))
    steps = (spans.where(F.col("_first") < F.col("_after")).repartition(partitions, *keys)
             .select(*keys, F.inline(F.array(F.struct(F.col("_first").alias("_at"), F.col("_c").alias("_step")),
                                             F.struct(F.col("_after").alias("_at"), (-F.col("_c")).alias("_step"))))))
    order = Window.partitionBy(*keys).orderBy("_at")  # steps at one window are summed together
    totals = steps.select(*keys, "_at", F.sum("_step").over(order).alias("_c"), F.lead("_at").over(order).alias("_next"))
    return (totals.where((F.col("_c") > 0) & (F.col("_at") < F.col("_next")))
            .select(*keys, F.explode(F.sequence(F.col("_at"), F.col("_next") - 1)).alias("_end"), "_c"))


def window_counts(events: DataFrame, keys: str | Sequence[str], ts: str = "ts",
                  size: str | int = "1 hour", slide: str | int = "5 minutes",
                  where: Column | None = None, count_name: str = "cnt",
                  end_name: str = "window_end") -> DataFrame:
    """Count events per key and window: ``window_end, *keys, cnt``.

    ``where`` selects the counted events (rows where it is null count as not
    selected). Rows with a null time are left out. Windows without events give
    no rows.
    """
    keys = _keys(keys)
    size_us, slide_us = micros(size), micros(slide)
    rows = events.where(F.col(ts).isNotNull())
    if where is not None:
        rows = rows.where(where)
    t_us = F.unix_micros(F.col(ts))
    if size_us % slide_us == 0:
        panes = (rows.groupBy(*keys, F.floor(t_us / F.lit(slide_us)).alias("_pane"))
                 .agg(F.count(F.lit(1)).alias("_c")))
        counted = (over_windows(panes, keys, F.col("_pane") + 1, F.col("_pane") + F.lit(size_us // slide_us))
                   .select((F.col("_end") * F.lit(slide_us)).alias("_end"), *keys, F.col("_c").alias(count_name)))
    else:
        fanned = rows.select(*keys, F.explode(window_end_list(t_us, size_us, slide_us)).alias("_end"))
        counted = fanned.groupBy("_end", *keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.select(from_micros(F.col("_end")).alias(end_name), *keys,
                          F.col(count_name).cast("bigint").alias(count_name))


def window_distinct_counts(events: DataFrame, keys: str | Sequence[str], distinct_col: str,
                           ts: str = "ts", size: str | int = "1 hour",
                           slide: str | int = "5 minutes", count_name: str = "events",
                           distinct_name: str = "users") -> DataFrame:
    """Events and distinct values of ``distinct_col`` per key and window.

    Events are first counted per key, value and window, which spreads a key over many tasks.
    """
    keys = _keys(keys)
    size_us, slide_us = micros(size), micros(slide)
    if size_us % slide_us:
        raise ValueError("size must be a multiple of slide")
    rows = events.where(F.col(ts).isNotNull())
    t_us = F.unix_micros(F.col(ts))
    panes = (rows.groupBy(*keys, distinct_col, F.floor(t_us / F.lit(slide_us)).alias("_pane"))
             .agg(F.count(F.lit(1)).alias("_c")))
    per_value = over_windows(panes, [*keys, distinct_col], F.col("_pane") + 1, F.col("_pane") + F.lit(size_us // slide_us))
    counted = per_value.groupBy("_end", *keys).agg(
        F.sum("_c").cast("bigint").alias(count_name),
        F.count(F.col(distinct_col)).cast("bigint").alias(distinct_name))
    return counted.select(from_micros(F.col("_end") * F.lit(slide_us)).alias("window_end"), *keys,
                          count_name, distinct_name)


def tumbling_counts(events: DataFrame, keys: str | Sequence[str], ts: str = "ts",
                    size: str | int = "1 hour", where: Column | None = None,
                    count_name: str = "cnt") -> DataFrame:
    """Count events per key and fixed window ``[end - size, end)``; each event in one window."""
    keys = _keys(keys)
    size_us = micros(size)
    rows = events.where(F.col(ts).isNotNull())
    if where is not None:
        rows = rows.where(where)
    end = (F.floor(F.unix_micros(F.col(ts)) / F.lit(size_us)) + 1) * F.lit(size_us)
    counted = rows.groupBy(end.alias("_end"), *keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.select(from_micros(F.col("_end")).alias("window_end"), *keys, count_name)
