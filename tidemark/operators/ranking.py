"""Per-window rankings and top-N leaderboards.

Ties on the count are broken by the key ascending, so every ranking is
deterministic and equal counts get different ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.sinks import stored


def _list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def top_n(counts: DataFrame, group: str | Sequence[str], key: str | Sequence[str],
          n: int, count_col: str = "cnt", rank_name: str = "rank") -> DataFrame:
    """The ``n`` highest counts per group, ranked from 1.

    The ``row_number() <= n`` filter lets Spark plan a partial group limit
    before the shuffle on the group, so at most ``n`` rows per group leave
    each map task and no group is ever materialised in full.
    """
    group, key = _list(group), _list(key)
    order = [F.col(count_col).desc()] + [F.col(k).asc() for k in key]
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = counts.withColumn(rank_name, F.row_number().over(w))
    return (ranked.where(F.col(rank_name) <= n)
            .select(*group, F.col(rank_name).cast("int").alias(rank_name), *key, count_col))


def full_rank(counts: DataFrame, group: str | Sequence[str], key: str | Sequence[str],
              count_col: str = "cnt", rank_name: str = "rank") -> DataFrame:
    """Rank every row of each group by count descending, then key ascending.

    A group can hold very many keys, and most of them may share one count, so
    no single task numbers a whole group. The rows are range-partitioned and sorted
    in rank order, which splits a large group over several partitions, and written
    with their place in their partition. A small table with the first place and
    size of every (partition, group) piece then tells how many rows of its group
    come before each piece. Its size grows with the number of groups and
    partitions, not with the rows.
    """
    group, key = _list(group), _list(key)
    order = [F.col(count_col).desc()] + [F.col(k).asc() for k in key]
    by_rank = [F.col(g).asc() for g in group] + order
    placed = (counts.repartitionByRange(*by_rank).sortWithinPartitions(*by_rank)
              .select(*group, *key, count_col, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")))
    pieces = stored(placed, "ranks")
    sizes = pieces.groupBy("_part", *group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(*group).orderBy("_part")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = pieces.join(sizes.select("_part", *group, (before - F.col("_first") + 1).alias("_shift")), ["_part", *group])
    return joined.select(*group, (F.col("_id") + F.col("_shift")).cast("int").alias(rank_name), *key, count_col)
