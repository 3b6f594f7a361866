"""How far each unit (a visit, an order) gets through steps that have to come in order.

A unit's rows may come from many slots of time and from a busy key. Each slot is
worked out by itself: for every stretch of steps, from i to j, whether the slot holds
them in that order. Slots are then put together in order of time, where a slot carries on
from the step that earlier slots have reached. No task has to hold all rows of a unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def useful_steps(events: DataFrame, keys: Sequence[str], step: Column, order: Sequence[str], steps: int) -> DataFrame:
    """Rows that decide how far a key gets: ``*keys, step, first, last``.

    Of a key's first step only the earliest row matters, and of the last step only the
    latest. Both combine before the shuffle. Rows of the steps between all stay. ``first``
    and ``last`` hold the ``order`` columns. Rows where ``step`` is 0 (no step) are combined too.
    """
    place = F.struct(*order)
    return (events.groupBy(*keys, step.alias("step"), F.when(step.between(2, steps - 1), place).alias("_own"))
            .agg(F.min(place).alias("first"), F.max(place).alias("last")).drop("_own"))


def steps_reached(rows: DataFrame, unit: Sequence[str], steps: int) -> DataFrame:
    """The number of steps that each unit takes in order: ``*unit, reached``.

    ``rows`` come from :func:`useful_steps` with ``slot`` among its keys. Other rows in
    between don't matter. A step without the ones before it doesn't count; units
    without any are left out.
    """
    found = rows.where(F.col("step") > 0).withColumn(
        "_at", F.when(F.col("step") == steps, F.col("last")).otherwise(F.col("first")))
    earlier = Window.partitionBy(*unit, "slot").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    for length in range(steps):
        for i in range(1, steps - length + 1):
            ends = F.col("step") == i + length
            if length:
                ends &= F.coalesce(F.max(f"_{i}_{i + length - 1}").over(earlier), F.lit(False))
            found = found.withColumn(f"_{i}_{i + length}", ends)
    runs = [f"_{i}_{j}" for i in range(1, steps + 1) for j in range(i, steps + 1)]
    slots = found.groupBy(*unit, "slot").agg(*[F.max(r).alias(r) for r in runs])
    before = Window.partitionBy(*unit).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    for j in range(1, steps + 1):
        reached = F.col(f"_1_{j}")
        for i in range(2, j + 1):
            reached |= F.col(f"_before_{i - 1}") & F.col(f"_{i}_{j}")
        slots = slots.withColumn(f"_reached_{j}", reached)
        slots = slots.withColumn(f"_before_{j}", F.coalesce(F.max(f"_reached_{j}").over(before), F.lit(False)))
    furthest = F.greatest(*[F.when(F.col(f"_reached_{j}"), j).otherwise(0) for j in range(1, steps + 1)])
    return slots.groupBy(*unit).agg(F.max(furthest).alias("reached")).where(F.col("reached") > 0)
