"""The latest earlier row of a key, within some reach: as-of joins and transitions.

A busy key is cut into time buckets that different tasks take. What a bucket has
to know of the time before it is one row, the latest that counts. Each bucket hands its
latest row on to the buckets within reach, which keep the latest they were given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], pick: Column,
                       reach: int, bucket: int, out_col: str) -> DataFrame:
    """Add ``pick`` of the key's latest earlier row where it isn't null.

    Rows are ordered by the ``order`` columns, of which the first is a whole number
    of seconds (or another unit, that of ``reach`` and ``bucket``). ``out_col`` is null if
    that latest row is more than ``reach`` before. ``bucket`` is the width of the time
    buckets; each hands on at most ``reach / bucket`` rows, rounded up.
    """
    time = order[0]
    placed = rows.select("*", F.floor(F.col(time) / F.lit(bucket)).alias("_b"), F.struct(*order).alias("_order"),
                         F.when(pick.isNotNull(), F.struct(F.col(time).alias("at"), pick.alias("value"))).alias("_pick"))

    def latest(frame: DataFrame) -> DataFrame:
        return frame.groupBy(*keys, "_b").agg(F.max_by("_pick", "_order").alias("_pick"), F.max("_order").alias("_order"))

    following = F.sequence(F.col("_b") + 1, F.col("_b") + F.lit(-(-reach // bucket)))
    handed_on = latest(latest(placed.where(F.col("_pick").isNotNull()).select(*keys, "_b", "_pick", "_order"))
                       .withColumn("_b", F.explode(following)))
    both = placed.withColumn("_own", F.lit(True)).unionByName(
        handed_on.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    earlier = Window.partitionBy(*keys, "_b").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_found", F.last("_pick", ignorenulls=True).over(earlier)).where("_own")
    near = F.col(time) - F.col("_found.at") <= F.lit(reach)
    return found.select(*rows.columns, F.when(near, F.col("_found.value")).alias(out_col))
