"""Event-time window counts and leaderboards on a stream of text lines.

The feed is read as a file stream in arrival order. A row is late for a
window once a row that arrived before it carried a time past the window's
end (plus the allowed delay); the rule is applied per row, across and within
micro-batches, with the same arrival-order replay as the batch jobs.

Each micro-batch (``foreachBatch``):

1. writes its typed rows down, since the next steps read them several times, and
   reads the largest event time of all earlier batches and the counts of
   windows still open, both left by the previous batch;
2. counts its own rows into the windows still open for each row;
3. emits every window the batch closed, final and once, optionally ranked to
   a top N;
4. keeps the remaining open windows and the new largest time for the next
   batch, and deletes what older batches kept.

Every table a batch writes is keyed by its batch id and overwritten if the
batch runs again, and the source offsets live in the query's checkpoint, so a
stopped job resumes where it left off without losing or doubling rows.
When the input has ended for now, :func:`run_to_end` adds the windows still open
to what it returns. It emits nothing for them, so a later run over a feed that
has grown goes on counting them and emits each window once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidemark.functions.timecols import micros
from tidemark.operators.lateness import replay_window_counts
from tidemark.operators.ranking import top_n
from tidemark.session import run_dir
from tidemark.sources import access_log, behavior
from tidemark.sources.tables import read_stream_table
from tidemark.streaming.batches import State, last_batch_id, read_all, write_batch

MAX_SCHEMA = StructType([StructField("max_ts", TimestampType())])


class WindowStream:
    """Settings and state folders of one windowed count stream."""

    def __init__(self, state_dir: str, keys: list[str], key_types: list, size: str, slide: str,
                 delay: str | int, where: Callable[[], Column], n: int | None = None,
                 seq_col: str = "line_no"):
        self.state_dir = state_dir.rstrip("/")
        self.state = State(self.state_dir)
        self.keys, self.size, self.slide, self.delay = keys, size, slide, delay
        self.where, self.n, self.seq_col = where, n, seq_col
        self.counts_schema = StructType(
            [StructField("window_end", TimestampType())]
            + [StructField(k, t) for k, t in zip(keys, key_types)]
            + [StructField("cnt", LongType())])

    @property
    def output_dir(self) -> str:
        return f"{self.state_dir}/emitted"

    def _ranked(self, counts: DataFrame) -> DataFrame:
        return top_n(counts, "window_end", self.keys, self.n) if self.n else counts

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of typed, accepted events."""
        spark = events.sparkSession
        typed = events.select(*self.keys, self.seq_col, "ts", self.where().alias("_counts"))
        self.state.write(typed, "rows", batch_id)
        rows = self.state.read(spark, "rows", batch_id, typed.schema)
        prev = self.state.read(spark, "max", batch_id - 1, MAX_SCHEMA).first()
        carried = prev[0] if prev else None
        fresh = replay_window_counts(rows, self.keys, self.seq_col, "ts", self.size,
                                     self.slide, self.delay, F.col("_counts"), carried=carried)
        batch_max = rows.agg(F.max("ts")).first()[0]
        new_max = max([t for t in (carried, batch_max) if t is not None], default=None)
        open_before = self.state.read(spark, "open", batch_id - 1, self.counts_schema)
        merged = fresh if prev is None else (
            open_before.unionByName(fresh).groupBy("window_end", *self.keys).agg(F.sum("cnt").cast("bigint").alias("cnt")))
        if new_max is None:
            closed_flag = F.lit(False)
        else:
            closed_flag = (F.unix_micros("window_end") + F.lit(micros(self.delay))
                           <= F.unix_micros(F.lit(new_max).cast("timestamp")))
        merged = merged.withColumn("_closed", closed_flag).persist()
        try:
            write_batch(self._ranked(merged.where("_closed").drop("_closed")), self.output_dir,
                        batch_id)
            self.state.write(merged.where(~F.col("_closed")).drop("_closed"), "open", batch_id)
        finally:
            merged.unpersist()
        self.state.write(spark.createDataFrame([(new_max,)], MAX_SCHEMA), "max", batch_id)
        self.state.expire(spark, batch_id)

    def still_open(self, spark: SparkSession, last_batch_id: int) -> DataFrame:
        """What the windows left open by the last batch come to if no more input arrives."""
        return self._ranked(self.state.read(spark, "open", last_batch_id, self.counts_schema))

    def results(self, spark: SparkSession) -> DataFrame:
        """Everything emitted so far."""
        if self.n:
            schema = StructType([StructField("window_end", TimestampType()),
                                 StructField("rank", IntegerType())]
                                + self.counts_schema.fields[1:])
        else:
            schema = self.counts_schema
        return read_all(spark, self.output_dir, schema)


def _parser(kind: str):
    if kind == "behavior_lines":
        return lambda df: behavior.accepted(behavior.parse_behavior_lines(df))
    return lambda df: access_log.accepted(access_log.parse_access_log_lines(df))


def start(spark: SparkSession, source_dir: str, kind: str, job: WindowStream, checkpoint: str,
          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the windowed count query over one text feed; returns the query."""
    parse = _parser(kind)
    stream = read_stream_table(spark, source_dir, kind, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job.process(parse(batch), batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def run_to_end(spark: SparkSession, source_dir: str, kind: str, job: WindowStream,
               checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything present; return all emitted rows and those of windows still open."""
    start(spark, source_dir, kind, job, checkpoint, True, max_files_per_trigger).awaitTermination()
    last = last_batch_id(spark, f"{job.state_dir}/max")
    emitted = job.results(spark)
    return emitted if last is None else emitted.unionByName(job.still_open(spark, last))


def is_view() -> Column:
    """Item view: behaviour exactly ``pv``."""
    return F.col("behavior") == "pv"


def is_hit() -> Column:
    """Page hit: method exactly ``GET``."""
    return F.col("method") == "GET"


def item_view_job(state_dir: str, n: int | None = None) -> WindowStream:
    """Item views per hour-long window every 5 minutes, no disorder allowed."""
    return WindowStream(state_dir, ["item_id"], [LongType()], "1 hour", "5 minutes", 0,
                        is_view, n)


def url_hit_job(state_dir: str, n: int | None = None) -> WindowStream:
    """GET hits per URL per 60 s window every 5 s, one second of disorder allowed."""
    return WindowStream(state_dir, ["url"], [StringType()], "60 seconds", "5 seconds",
                        "1 second", is_hit, n)


def _run(spark: SparkSession, source_dir: str, kind: str, name: str, make) -> DataFrame:
    out = run_dir(spark, name)
    return run_to_end(spark, source_dir, kind, make(f"{out}/state"), f"{out}/checkpoint")


def item_view_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item view counts of the behaviour feed read as a stream."""
    return _run(spark, source_dir, "behavior_lines", "item_view_counts_stream", item_view_job)


def url_view_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """URL hit counts of the access log read as a stream."""
    return _run(spark, source_dir, "access_log_lines", "url_view_counts_stream", url_hit_job)


def hot_items_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top three viewed items per window, emitted once per closed window."""
    return _run(spark, source_dir, "behavior_lines", "hot_items_stream",
                lambda d: item_view_job(d, 3))


def hot_urls_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five GET URLs per window, emitted once per closed window."""
    return _run(spark, source_dir, "access_log_lines", "hot_urls_stream",
                lambda d: url_hit_job(d, 5))



def _sql():
    from tidemark.plans import replay

    def ranked(counts: str, n: int, key: str) -> str:
        return f"""SELECT window_end, rank, {key}, cnt FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, {key}) AS INTEGER)
         AS rank
  FROM ({counts}) c) r WHERE rank <= {n}"""

    return {
        "item_view_counts_stream": replay.ITEM_COUNTS_LATE_REPLAY_SQL,
        "url_view_counts_stream": replay.URL_COUNTS_LATE_REPLAY_SQL,
        "hot_items_stream": ranked(replay.ITEM_COUNTS_LATE_REPLAY_SQL, 3, "item_id"),
        "hot_urls_stream": ranked(replay.URL_COUNTS_LATE_REPLAY_SQL, 5, "url"),
    }


_REFERENCE = _sql()

# Reference SQL (DuckDB): the arrival-order replay counts, and their top N per window.
ITEM_VIEW_COUNTS_STREAM_SQL = _REFERENCE["item_view_counts_stream"]
URL_VIEW_COUNTS_STREAM_SQL = _REFERENCE["url_view_counts_stream"]
HOT_ITEMS_STREAM_SQL = _REFERENCE["hot_items_stream"]
HOT_URLS_STREAM_SQL = _REFERENCE["hot_urls_stream"]
