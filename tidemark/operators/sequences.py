"""Per-key temporal sequence detectors on batch tables.

Rows of one key are ordered by ``(time, seq)``, where ``seq`` is a unique
arrival number that breaks ties (identical redelivered copies tie, and any of
their orders gives the same result).

A busy key (an attacked account, a hot order) can hold a large share of all
rows. None of the detectors puts a whole key into one task: rows are split
into time buckets of the key, each bucket is processed on its own, and the
little that crosses a bucket edge is carried over explicitly:

* ``adjacent_pairs``, ``bursts`` and ``first_follower`` look a bounded time back or
  ahead, so rows near a bucket edge are copied into the neighbouring bucket as a
  halo;
* ``bursts`` first reduces a key's events to one row per time value, so that
  a bucket's size depends on its width and not on the key's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def adjacent_pairs(events: DataFrame, keys: str | Sequence[str], first: Column, second: Column,
                   within: int, time_col: str = "event_time", seq_col: str = "event_id",
                   carry: Sequence[str] = (), bucket: int = 60) -> DataFrame:
    """Rows whose directly preceding row of the same key satisfies ``first``.

    Returns the rows ``b`` for which ``second`` holds, the key's previous row
    ``a`` (in ``(time, seq)`` order, among *all* rows given) satisfies
    ``first`` and ``b.time - a.time < within``. Any other row between them
    breaks the pair, and matches overlap. Columns named in ``carry`` are
    returned from ``a`` with a ``prev_`` prefix.

    ``bucket`` is the width of the time buckets (same unit as ``time_col``)
    that split a key across tasks.
    """
    keys = _list(keys)
    width = max(bucket, within)
    rows = events.where(F.col(time_col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    home = F.floor(F.col(time_col) / F.lit(width))
    near_next = F.col(time_col) > (home + 1) * F.lit(width) - F.lit(within)
    spread = rows.withColumn("_home", home).withColumn(
        "_b", F.explode(F.when(near_next, F.array("_home", F.col("_home") + 1)).otherwise(F.array("_home"))))
    prev = F.struct(F.col(time_col).alias("t"), F.coalesce(first, F.lit(False)).alias("f"),
                    *[F.col(c).alias(f"prev_{c}") for c in carry])
    paired = spread.withColumn("_prev", F.lag(prev).over(
        Window.partitionBy(*keys, "_b").orderBy(time_col, seq_col)))
    matched = paired.where(
        (F.col("_b") == F.col("_home")) & second & F.col("_prev.f")
        & ((F.col(time_col) - F.col("_prev.t")) < F.lit(within)))
    return matched.select(*events.columns, *[F.col(f"_prev.prev_{c}") for c in carry])


def with_drain(rows: DataFrame, keys: str | Sequence[str], gap: int,
               time_col: str = "event_time", bucket: int = 3600,
               out_col: str = "_drain") -> DataFrame:
    """Add ``drain(t) = min{t' : t - gap <= t' <= t} + gap`` over the key's rows.

    Rows are split into time buckets of their key, and rows within ``gap`` of
    the next bucket's start are copied into it as a halo, so a busy
    key is spread over many tasks.
    """
    keys = _list(keys)
    width = max(bucket, gap)
    b = F.floor(F.col(time_col) / F.lit(width))
    near_next = F.col(time_col) >= (b + 1) * F.lit(width) - F.lit(gap)
    # Each row in its own bucket, plus a halo copy in the next bucket when it
    # lies within `gap` of that bucket's start.
    spread = rows.withColumn("_home", b).withColumn(
        "_b", F.explode(F.when(near_next, F.array(b, b + 1)).otherwise(F.array(b))))
    w = (Window.partitionBy(*keys, "_b").orderBy(F.col(time_col))
         .rangeBetween(-gap, 0))
    return (spread.withColumn(out_col, F.min(time_col).over(w) + F.lit(gap))
            .where(F.col("_b") == F.col("_home")).drop("_b", "_home"))


def bursts(events: DataFrame, keys: str | Sequence[str], where: Column, gap: int,
           min_count: int = 2, time_col: str = "event_time", seq_col: str = "event_id",
           bucket: int = 3600) -> DataFrame:
    """First event of every burst of at least ``min_count`` selected events.

    An event at ``t`` belongs to the burst that ends when the earliest timer
    still pending at ``t`` fires: ``drain(t) = min{t' : t - gap <= t' <= t} +
    gap`` over the key's selected times. Events with the same key and drain
    form a burst; the output is its first event by ``(time, seq)``. Rows where
    ``where`` is false or null are ignored and reset nothing.
    """
    keys = _list(keys)
    rows = events.where(F.col(time_col).isNotNull() & F.coalesce(where, F.lit(False)))
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    row = F.struct(*[F.col(c) for c in events.columns])
    moments = rows.groupBy(*keys, F.col(time_col).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(row, F.struct(F.col(seq_col))).alias("_first"))
    grouped = with_drain(moments, keys, gap, "_t", bucket).groupBy(*keys, "_drain").agg(
        F.sum("_n").alias("_n"), F.min_by("_first", "_t").alias("_first"))
    return grouped.where(F.col("_n") >= min_count).select("_first.*")


def first_per_key(events: DataFrame, keys: str | Sequence[str], where: Column,
                  min_count: int = 2, time_col: str = "event_time",
                  seq_col: str = "event_id") -> DataFrame:
    """First selected event of every key with at least ``min_count`` selected events."""
    keys = _list(keys)
    rows = events.where(F.col(time_col).isNotNull() & F.coalesce(where, F.lit(False)))
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    row = F.struct(*[F.col(c) for c in events.columns])
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(row, F.struct(F.col(time_col), F.col(seq_col))).alias("_first"))
    return grouped.where(F.col("_n") >= min_count).select("_first.*")


def first_follower(events: DataFrame, keys: str | Sequence[str], first: Column, follower: Column,
                   horizon: int, time_col: str = "event_time", seq_col: str = "event_id",
                   bucket: int = 3600) -> DataFrame:
    """For every ``first`` row, the first later ``follower`` row of its key.

    Later means after it in ``(time, seq)`` order; other rows in between are
    skipped. Returns the ``first`` rows with ``next_time`` and ``next_seq``,
    exact whenever that follower comes less than ``horizon`` after the row,
    and otherwise either a follower at least ``horizon`` later or null. One
    follower can serve several rows.

    Looking at most ``horizon`` ahead is what lets a busy key be split into
    time buckets: followers near the start of a bucket are copied into the
    previous bucket as a halo.
    """
    keys = _list(keys)
    width = max(bucket, horizon)
    rows = events.where(F.col(time_col).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    rows = rows.withColumns({"_is_first": F.coalesce(first, F.lit(False)),
                             "_is_next": F.coalesce(follower, F.lit(False))})
    rows = rows.where(F.col("_is_first") | F.col("_is_next"))
    b = F.floor(F.col(time_col) / F.lit(width))
    near_prev = F.col("_is_next") & (F.col(time_col) < b * F.lit(width) + F.lit(horizon))
    spread = rows.withColumn("_home", b).withColumn(
        "_b", F.explode(F.when(near_prev, F.array(b, b - 1)).otherwise(F.array(b))))
    later = (Window.partitionBy(*keys, "_b")
             .orderBy(F.col(time_col).desc(), F.col(seq_col).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    nxt = F.min(F.when(F.col("_is_next"), F.struct(F.col(time_col).alias("t"),
                                                    F.col(seq_col).alias("s")))).over(later)
    found = spread.withColumn("_next", nxt).where(
        F.col("_is_first") & (F.col("_b") == F.col("_home")))
    return found.select(*events.columns, F.col("_next.t").alias("next_time"),
                        F.col("_next.s").alias("next_seq"))
