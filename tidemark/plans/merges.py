"""Results tables kept current as their input grows, by upserting what changed.

The input tables grow by appended rows with larger arrival numbers
(``line_no``, ``event_id``). Each run reads only the rows above the last run's
high-water mark (a filter the Parquet scan pushes down, so old files are
skipped by their statistics), computes the affected part of the results and
replaces just that part.

The results table is partitioned by day (of window end or order creation),
and a run rewrites only the partitions it touched, with
dynamic partition overwrite; other partitions keep their files.

A run commits in two steps so that a run interrupted at any point and
repeated gives the table of one clean run:

1. the new content of every touched partition is written to a staging folder
   of the run, then a ``staged`` marker with the new high-water mark;
2. the staged partitions replace the table's, then a ``committed`` marker.

A run that finds its predecessor staged but not committed first finishes
step 2 for it, which only copies the staged rows again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.timecols import window_day
from tidemark.operators.windows import window_counts
from tidemark.plans.orders import OUTCOME_COLUMNS, outcomes_of
from tidemark.plans.replay import is_hit, is_view
from tidemark.session import run_dir
from tidemark.sources import access_log, behavior, typed_events
from tidemark.sources.tables import SCHEMAS, is_directory, table_path
from tidemark.streaming.batches import last_batch_id, read_batch, write_batch

MARK_SCHEMA = StructType([StructField("high_water", LongType())])


class UpsertedTable:
    """A partitioned results table with its progress markers below one folder.

    ``changed(spark, new_rows, run)`` returns the full new content of every
    partition the new input rows touch, with the partition column.
    """

    def __init__(self, root: str, part_col: str, columns: list[str], ddl: str):
        self.root = root.rstrip("/")
        self.part_col, self.columns, self.ddl = part_col, columns, ddl

    @property
    def data_dir(self) -> str:
        return f"{self.root}/data"

    def _last(self, spark: SparkSession, marker: str) -> tuple[int, int | None]:
        run = last_batch_id(spark, f"{self.root}/{marker}")
        if run is None:
            return -1, None
        return run, read_batch(spark, f"{self.root}/{marker}", run, MARK_SCHEMA).first()[0]

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table as last committed (no rows before the first run)."""
        if not is_directory(spark, self.data_dir):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.data_dir)

    def _apply(self, spark: SparkSession, run: int, high_water: int | None) -> None:
        staged = f"{self.root}/staging/batch_id={run}"
        if is_directory(spark, staged):
            (spark.read.parquet(staged).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.part_col).parquet(self.data_dir))
        write_batch(spark.createDataFrame([(high_water,)], MARK_SCHEMA),
                    f"{self.root}/committed", run)

    def run(self, spark: SparkSession, read_new: Callable[[int | None], DataFrame],
            seq_col: str, changed: Callable[[SparkSession, DataFrame, int], DataFrame]) -> bool:
        """Process the rows above the high-water mark; returns whether anything changed."""
        done, high_water = self._last(spark, "committed")
        staged, staged_mark = self._last(spark, "staged")
        if staged > done:
            self._apply(spark, staged, staged_mark)
            done, high_water = staged, staged_mark
        new_rows = read_new(high_water)
        top = new_rows.agg(F.max(seq_col)).first()[0]
        if top is None:
            return False
        run = done + 1
        # Rows arriving while this run works belong to the next one.
        new_rows = new_rows.where(F.col(seq_col) <= F.lit(top))
        content = changed(spark, new_rows, run)
        content.write.mode("overwrite").partitionBy(self.part_col).parquet(
            f"{self.root}/staging/batch_id={run}")
        write_batch(spark.createDataFrame([(top,)], MARK_SCHEMA), f"{self.root}/staged", run)
        self._apply(spark, run, top)
        return True

    def rows(self, spark: SparkSession) -> DataFrame:
        """The table's rows without the partition column."""
        if not is_directory(spark, self.data_dir):
            return spark.createDataFrame([], self.ddl)
        return spark.read.parquet(self.data_dir).select(*self.columns)


def _new_rows(spark: SparkSession, source_path: str, kind: str, seq_col: str):
    def read(high_water: int | None) -> DataFrame:
        rows = spark.read.schema(SCHEMAS[kind]).parquet(source_path)
        if high_water is not None:
            rows = rows.where(F.col(seq_col) > F.lit(high_water))
        return rows
    return read


def merge_window_counts(spark: SparkSession, source_path: str, results_root: str, kind: str,
                        key: str, where, size: str, slide: str) -> UpsertedTable:
    """One run of a window-count table: add the new rows' counts to their windows."""
    key_ddl = "bigint" if key == "item_id" else "string"
    table = UpsertedTable(results_root, "day", ["window_end", key, "cnt"],
                          f"window_end timestamp, {key} {key_ddl}, cnt bigint")
    parse = (lambda df: behavior.accepted(behavior.parse_behavior_lines(df))) \
        if kind == "behavior_lines" else (
        lambda df: access_log.accepted(access_log.parse_access_log_lines(df)))

    def changed(spark_, new_rows, run):
        delta = window_counts(parse(new_rows), key, size=size, slide=slide, where=where()) \
            .withColumn("day", window_day(F.col("window_end")))
        if not is_directory(spark_, table.data_dir):
            return delta.select("window_end", key, "cnt", "day")
        days = [r[0] for r in delta.select("day").distinct().collect()]
        key_type = delta.schema[key].dataType
        schema = StructType([StructField("window_end", delta.schema["window_end"].dataType),
                             StructField(key, key_type), StructField("cnt", LongType()),
                             StructField("day", delta.schema["day"].dataType)])
        before = table.current(spark_, schema).where(F.col("day").isin(days))
        return (before.unionByName(delta).groupBy("day", "window_end", key)
                .agg(F.sum("cnt").cast("bigint").alias("cnt"))
                .select("window_end", key, "cnt", "day"))

    table.run(spark, _new_rows(spark, source_path, kind, "line_no"), "line_no", changed)
    return table


def merge_order_outcomes(spark: SparkSession, source_path: str, results_root: str,
                         within: int = 900) -> UpsertedTable:
    """One run of the order outcome table: decide the days again that new rows can change.

    A payment settles creations of less than ``within`` seconds before it, so it
    changes its own day and, early in the day, the one before. Those days are
    decided from a history of usable rows kept under the results folder by day.
    Older days keep their files.
    """
    table = UpsertedTable(results_root, "day", OUTCOME_COLUMNS,
                          "order_id bigint, event_id bigint, create_time bigint, status string")
    history = f"{results_root.rstrip('/')}/history"

    def day(seconds: Column) -> Column:
        return F.floor(seconds / F.lit(86_400))

    def changed(spark_, new_rows, run):
        fresh = typed_events.order_events(new_rows).drop("ts").withColumn("day", day(F.col("event_time")))
        fresh.write.mode("overwrite").partitionBy("day").parquet(f"{history}/batch_id={run}")
        reached = F.explode(F.sequence(day(F.col("event_time") - F.lit(within - 1)), F.col("day")))
        days = [r[0] for r in fresh.select(reached).distinct().collect()]
        ahead = -(-within // 86_400)
        read = sorted({d + i for d in days for i in range(ahead + 1)})
        schema = StructType([*SCHEMAS["order_events"].fields, StructField("day", LongType()),
                             StructField("batch_id", LongType())])
        rows = (spark_.read.schema(schema).option("basePath", history).parquet(history)
                .where(F.col("day").isin(read) & (F.col("batch_id") <= run)))
        return (outcomes_of(rows, within).select(*OUTCOME_COLUMNS)
                .withColumn("day", day(F.col("create_time"))).where(F.col("day").isin(days)))

    table.run(spark, _new_rows(spark, source_path, "order_events", "event_id"), "event_id",
              changed)
    return table


def item_view_counts_merge_run(spark: SparkSession, source_path: str,
                               results_root: str) -> UpsertedTable:
    """One run keeping item views per hour-long window (every 5 minutes) current."""
    return merge_window_counts(spark, source_path, results_root, "behavior_lines", "item_id",
                               is_view, "1 hour", "5 minutes")


def url_view_counts_merge_run(spark: SparkSession, source_path: str,
                              results_root: str) -> UpsertedTable:
    """One run keeping GET hits per URL per 60 s window (every 5 s) current."""
    return merge_window_counts(spark, source_path, results_root, "access_log_lines", "url",
                               is_hit, "60 seconds", "5 seconds")


def _twice(spark: SparkSession, source_dir: str, name: str, kind: str, run) -> DataFrame:
    """Run over the whole table, then again with nothing new; return the table."""
    out = run_dir(spark, name)
    path = table_path(source_dir, kind)
    run(spark, path, out)
    table = run(spark, path, out)
    return table.rows(spark)


def item_view_counts_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item view count table after catching up with the behaviour feed."""
    return _twice(spark, source_dir, "item_view_counts_merge", "behavior_lines",
                  item_view_counts_merge_run)


def url_view_counts_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The URL hit count table after catching up with the access log."""
    return _twice(spark, source_dir, "url_view_counts_merge", "access_log_lines",
                  url_view_counts_merge_run)


def order_outcomes_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order outcome table after catching up with the order feed."""
    return _twice(spark, source_dir, "order_outcomes_merge", "order_events",
                  merge_order_outcomes)
