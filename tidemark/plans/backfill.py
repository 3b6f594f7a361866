"""Recompute a day range of a day-partitioned leaderboard table.

A window belongs to the UTC day of its last instant (``window_end`` minus one
microsecond), so a window ending at midnight belongs to the day before. The
windows of days ``first..last`` end in ``(first 00:00, last + 1 00:00]`` and
are reached by views at ``[first 00:00 - size, last + 1 00:00)``; only those
views are counted. The new rows replace the partitions of the given days with
dynamic partition overwrite, so other days keep their files, and a repeated
run writes the same rows again. A given day that has no rows any more, say
after a correction of the input, is overwritten with none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import micros, utc_date, window_day
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import window_counts
from tidemark.plans.ingest import behavior_events_of
from tidemark.plans.replay import is_view
from tidemark.session import run_dir
from tidemark.sources.sinks import stored
from tidemark.sources.tables import is_directory

COLUMNS = ["day", "window_end", "rank", "item_id", "cnt"]


def hot_items_for_days(events: DataFrame, first: dt.date, last: dt.date, size: str = "1 hour",
                       slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` viewed items of every window that falls on days ``first..last``."""
    start, stop = (F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))
                   for day in (first, last + dt.timedelta(days=1)))
    reach = F.unix_micros(F.col("ts")) >= F.unix_micros(start) - F.lit(micros(size))
    views = events.where(reach & (F.col("ts") < stop))
    counts = window_counts(views, "item_id", size=size, slide=slide, where=is_view())
    ranked = top_n(counts, "window_end", "item_id", n).withColumn("day", window_day(F.col("window_end")))
    return ranked.where(F.col("day").between(F.lit(first), F.lit(last))).select(*COLUMNS)


def backfill_hot_items(spark: SparkSession, source_dir: str, results_path: str,
                       first: dt.date, last: dt.date) -> DataFrame:
    """Replace the given days of the results table; return the table's rows for them."""
    rows = stored(hot_items_for_days(behavior_events_of(spark, source_dir), first, last), "backfill")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(results_path))
    if not is_directory(spark, results_path):
        return spark.createDataFrame([], rows.schema)
    filled = {row.day for row in rows.select("day").distinct().collect()}
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        partition = f"{results_path.rstrip('/')}/day={day.isoformat()}"
        if day not in filled and is_directory(spark, partition):
            rows.drop("day").limit(0).write.mode("overwrite").parquet(partition)
    table = spark.read.schema(rows.schema).parquet(results_path)
    return table.where(F.col("day").between(F.lit(first), F.lit(last))).select(*COLUMNS)


def hot_items_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every day the behaviour feed's windows fall on; return those days."""
    events = behavior_events_of(spark, source_dir)
    # The last window of a view ends up to an hour after it.
    first, last = events.agg(F.min(utc_date(F.col("ts"))),
                             F.max(utc_date(F.col("ts") + F.expr("INTERVAL 1 HOUR")))).first()
    out = f"{run_dir(spark, 'hot_items_backfill')}/table"
    if first is None:
        return spark.createDataFrame([], "day date, window_end timestamp, rank int, "
                                         "item_id bigint, cnt bigint")
    return backfill_hot_items(spark, source_dir, out, first, last)


def _sql():
    from tidemark.plans.leaderboards import HOT_ITEMS_SQL
    return f"""SELECT CAST(window_end - INTERVAL 1 MICROSECOND AS DATE) AS day, window_end, rank,
  item_id, cnt FROM ({HOT_ITEMS_SQL}) h"""


# Reference SQL (DuckDB): hot items of every day, with the day of each window.
HOT_ITEMS_BACKFILL_SQL = _sql()
