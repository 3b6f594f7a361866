"""Login and order detectors on typed event feeds read as streams.

The feed arrives in ``event_id`` order. A usable row (key and event time set)
is late, and ignored, when a usable row that arrived before it carried a
larger event time; the remaining rows are then in event-time order, so each
detector needs to remember only a little per key between micro-batches:

* consecutive failures: the key's last row, kept only while it is a failure
  that a later row could still pair with;
* failure bursts: the key's failures of the last ``gap`` seconds (with their
  drain time) and the bursts that can still grow;
* order timeouts: the creates that are neither paid nor past their deadline.

Each micro-batch (``foreachBatch``) reads the state the previous batch left,
emits what it decided, and writes the new state, all in folders keyed by its
batch id that a repeated batch overwrites. Source offsets live in the query's
checkpoint, so a stopped job resumes without losing or doubling rows. Every
state table is bounded by the activity of a short stretch of event time, not
by the number of keys ever seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators.lateness import with_max_seen
from tidemark.operators.sequences import adjacent_pairs, first_follower, with_drain
from tidemark.plans.logins import is_fail
from tidemark.plans.orders import OUTCOME_COLUMNS, SUCCESS, TIMEOUT, is_create, is_pay
from tidemark.session import run_dir
from tidemark.sources import typed_events
from tidemark.sources.tables import read_stream_table
from tidemark.streaming.batches import State, last_batch_id, read_all, write_batch

MAX_SCHEMA = StructType([StructField("max_time", LongType())])
LOGIN_SCHEMA = StructType([StructField("event_id", LongType()), StructField("user_id", LongType()),
                           StructField("ip", StringType()), StructField("event_type", StringType()),
                           StructField("event_time", LongType())])
ORDER_SCHEMA = StructType([StructField("event_id", LongType()), StructField("order_id", LongType()),
                           StructField("event_type", StringType()),
                           StructField("event_time", LongType())])
OUTCOME_SCHEMA = StructType([StructField("order_id", LongType()), StructField("event_id", LongType()),
                             StructField("create_time", LongType()),
                             StructField("status", StringType())])


def in_order(events: DataFrame, carried: int | None, seq_col: str = "event_id",
             time_col: str = "event_time") -> DataFrame:
    """Rows not late: event time at least that of every row that arrived before."""
    seen = with_max_seen(events, seq_col, time_col, carried=carried, out_col="_max_seen")
    return seen.where(F.col("_max_seen").isNull() | (F.col(time_col) >= F.col("_max_seen"))) \
        .drop("_max_seen")


class EventStream:
    """A detector over one typed feed; subclasses say what one batch does."""

    kind = "login_events"
    schema = LOGIN_SCHEMA

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.state = State(self.state_dir)

    def usable(self, batch: DataFrame) -> DataFrame:
        return typed_events.login_events(batch).drop("ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = self.state.read(spark, "max", batch_id - 1, MAX_SCHEMA).first()
        carried = prev[0] if prev else None
        rows = self.usable(batch).persist()
        try:
            batch_max = rows.agg(F.max("event_time")).first()[0]
            new_max = max([t for t in (carried, batch_max) if t is not None], default=None)
            kept = in_order(rows, carried).persist()
            try:
                self.step(kept, batch_id, new_max)
            finally:
                kept.unpersist()
        finally:
            rows.unpersist()
        self.state.write(spark.createDataFrame([(new_max,)], MAX_SCHEMA), "max", batch_id)
        self.state.expire(spark, batch_id)

    def step(self, kept: DataFrame, batch_id: int, new_max: int | None) -> None:
        raise NotImplementedError

    def still_open(self, spark: SparkSession, last: int) -> DataFrame | None:
        """What is undecided after batch ``last`` comes to if no more input arrives."""
        return None

    def start(self, spark: SparkSession, source_dir: str, checkpoint: str,
              available_now: bool = True, max_files_per_trigger: int | None = None):
        stream = read_stream_table(spark, source_dir, self.kind, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation",
                                                                      checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="10 seconds")
        return writer.start()

    def run_to_end(self, spark: SparkSession, source_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
        """Process everything present; return all output and what is still open.

        Nothing is emitted for open rows, so a later run over a feed that has grown
        decides them by what has arrived by then.
        """
        self.start(spark, source_dir, checkpoint, True, max_files_per_trigger).awaitTermination()
        last = last_batch_id(spark, f"{self.state_dir}/max")
        rest = None if last is None else self.still_open(spark, last)
        return self.results(spark) if rest is None else self.results(spark).unionByName(rest)

    def results(self, spark: SparkSession) -> DataFrame:
        return read_all(spark, f"{self.state_dir}/emitted", self.schema)


class ConsecutiveFailures(EventStream):
    """Second of two adjacent failures of a user less than ``within`` s apart."""

    def __init__(self, state_dir: str, within: int = 2):
        super().__init__(state_dir)
        self.within = within

    def step(self, kept, batch_id, new_max):
        spark = kept.sparkSession
        last = self.state.read(spark, "last", batch_id - 1, LOGIN_SCHEMA)
        combined = last.withColumn("_new", F.lit(False)).unionByName(
            kept.select(*LOGIN_SCHEMA.fieldNames()).withColumn("_new", F.lit(True)))
        found = adjacent_pairs(combined, "user_id", is_fail(), is_fail(), self.within)
        write_batch(found.where("_new").select(*LOGIN_SCHEMA.fieldNames()),
                    f"{self.state_dir}/emitted", batch_id)
        row = F.struct(*LOGIN_SCHEMA.fieldNames())
        latest = combined.groupBy("user_id").agg(
            F.max_by(row, F.struct("event_time", "event_id")).alias("_r")).select("_r.*")
        # A later row pairs only with a failure less than `within` before it,
        # and later rows are no earlier than the largest time seen.
        horizon = F.lit(new_max - self.within if new_max is not None else None)
        self.state.write(latest.where(is_fail() & (F.col("event_time") > horizon)), "last", batch_id)

    def results(self, spark):
        return read_all(spark, f"{self.state_dir}/emitted", LOGIN_SCHEMA).select(
            "user_id", "ip", "event_time", "event_id")


FAIL_SCHEMA = StructType(LOGIN_SCHEMA.fields + [StructField("_drain", LongType())])
GROUP_SCHEMA = StructType([StructField("user_id", LongType()), StructField("_drain", LongType()),
                           StructField("_n", LongType()),
                           StructField("_first", LOGIN_SCHEMA)])


class FailBursts(EventStream):
    """First failure of every burst of two or more failures of a user.

    A failure at ``t`` drains at ``min{t' : t - gap <= t' <= t} + gap`` over the
    user's failures; failures with one drain time form a burst. The alert is
    emitted as soon as the burst has its second failure.
    """

    def __init__(self, state_dir: str, gap: int = 2):
        super().__init__(state_dir)
        self.gap = gap

    def step(self, kept, batch_id, new_max):
        spark = kept.sparkSession
        cols = LOGIN_SCHEMA.fieldNames()
        recent = self.state.read(spark, "fails", batch_id - 1, FAIL_SCHEMA)
        groups = self.state.read(spark, "groups", batch_id - 1, GROUP_SCHEMA)
        fresh = kept.where(is_fail()).select(*cols)
        combined = recent.withColumnRenamed("_drain", "_kept_drain").withColumn(
            "_new", F.lit(False)).unionByName(
            fresh.withColumn("_kept_drain", F.lit(None).cast("bigint"))
            .withColumn("_new", F.lit(True)))
        # Earlier failures keep the drain they were given; new ones see every
        # failure of the last `gap` seconds, which the carried rows cover.
        drained = with_drain(combined, "user_id", self.gap).withColumn(
            "_drain", F.coalesce("_kept_drain", "_drain")).drop("_kept_drain").persist()
        try:
            row = F.struct(*cols)
            added = drained.where("_new").groupBy("user_id", "_drain").agg(
                F.count(F.lit(1)).alias("_add"),
                F.min_by(row, F.struct("event_time", "event_id")).alias("_first_new"))
            merged = groups.join(added, ["user_id", "_drain"], "full_outer").select(
                "user_id", "_drain", F.coalesce("_n", F.lit(0)).alias("_before"),
                (F.coalesce("_n", F.lit(0)) + F.coalesce("_add", F.lit(0))).alias("_n"),
                # Carried bursts began before anything in this batch.
                F.coalesce("_first", "_first_new").alias("_first")).persist()
            try:
                alerts = merged.where((F.col("_before") < 2) & (F.col("_n") >= 2))
                write_batch(alerts.select("_first.*"), f"{self.state_dir}/emitted", batch_id)
                # A burst can still grow while its drain time is not behind the
                # largest time seen; its count only matters up to two.
                self.state.write(merged.where(F.col("_drain") >= F.lit(new_max)).select(
                    "user_id", "_drain", F.least("_n", F.lit(2)).cast("bigint").alias("_n"),
                    "_first"), "groups", batch_id)
            finally:
                merged.unpersist()
            since = F.lit(new_max - self.gap if new_max is not None else None)
            self.state.write(drained.where(F.col("event_time") >= since).select(*FAIL_SCHEMA.fieldNames()),
                             "fails", batch_id)
        finally:
            drained.unpersist()

    def results(self, spark):
        return read_all(spark, f"{self.state_dir}/emitted", LOGIN_SCHEMA)


class OrderTimeouts(EventStream):
    """Each create paid less than ``within`` s later, or timed out.

    Successes go to the main output and timeouts to a side output; a timeout is
    decided once the largest event time seen reaches its deadline or the first
    later payment comes too late.
    """

    kind = "order_events"
    schema = OUTCOME_SCHEMA

    def __init__(self, state_dir: str, within: int = 900):
        super().__init__(state_dir)
        self.within = within

    def usable(self, batch):
        return typed_events.order_events(batch).drop("ts")

    def step(self, kept, batch_id, new_max):
        spark = kept.sparkSession
        cols = ORDER_SCHEMA.fieldNames()
        pending = self.state.read(spark, "open", batch_id - 1, ORDER_SCHEMA)
        combined = pending.unionByName(
            kept.where(is_create() | is_pay()).select(*cols))
        matched = first_follower(combined, "order_id", is_create(), is_pay(), self.within)
        paid = F.col("next_time").isNotNull() & (
            F.col("next_time") - F.col("event_time") < self.within)
        due = F.col("next_time").isNotNull() | (
            F.lit(new_max) - F.col("event_time") >= self.within)
        decided = matched.withColumn(
            "status", F.when(paid, F.lit(SUCCESS)).when(due, F.lit(TIMEOUT))).persist()
        try:
            outcome = decided.select("order_id", "event_id",
                                     F.col("event_time").alias("create_time"), "status")
            write_batch(outcome.where(F.col("status") == SUCCESS), f"{self.state_dir}/paid",
                        batch_id)
            write_batch(outcome.where(F.col("status") == TIMEOUT), f"{self.state_dir}/timed_out",
                        batch_id)
            self.state.write(decided.where(F.col("status").isNull()).select(*cols), "open", batch_id)
        finally:
            decided.unpersist()

    def still_open(self, spark, last):
        remaining = self.state.read(spark, "open", last, ORDER_SCHEMA)
        return remaining.select("order_id", "event_id", F.col("event_time").alias("create_time"),
                                F.lit(TIMEOUT).alias("status")).select(*OUTCOME_COLUMNS)

    def paid(self, spark):
        """The main output: creates paid in time."""
        return read_all(spark, f"{self.state_dir}/paid", OUTCOME_SCHEMA)

    def timed_out(self, spark):
        """The side output: creates that timed out."""
        return read_all(spark, f"{self.state_dir}/timed_out", OUTCOME_SCHEMA)

    def results(self, spark):
        return self.paid(spark).unionByName(self.timed_out(spark)).select(*OUTCOME_COLUMNS)


def _run(spark: SparkSession, source_dir: str, name: str, make) -> DataFrame:
    out = run_dir(spark, name)
    return make(f"{out}/state").run_to_end(spark, source_dir, f"{out}/checkpoint")


def consecutive_login_failures_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive-failure matches of the login feed read as a stream."""
    return _run(spark, source_dir, "consecutive_login_failures_stream", ConsecutiveFailures)


def login_fail_bursts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure-burst alerts of the login feed read as a stream."""
    return _run(spark, source_dir, "login_fail_bursts_stream", FailBursts)


def order_outcomes_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order outcomes of the order feed read as a stream: successes and timeouts."""
    return _run(spark, source_dir, "order_outcomes_stream", OrderTimeouts)


def _sql():
    from tidemark.plans import logins, orders
    from tidemark.sources.typed_events import LOGIN_VALID_SQL, ORDER_VALID_SQL

    def in_order(valid_cte: str) -> str:
        """The same usable rows, minus those that arrived after a later time."""
        name, body = valid_cte.strip().split(" AS (", 1)
        return f"""
{name}_all AS ({body.rstrip().rstrip(")")}),
{name} AS (
  SELECT * EXCLUDE (m) FROM (
    SELECT *, max(event_time) OVER (ORDER BY event_id
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM {name}_all)
  WHERE m IS NULL OR event_time >= m
)
"""

    def streamed(sql: str, valid_cte: str) -> str:
        assert valid_cte in sql
        return sql.replace(valid_cte, in_order(valid_cte))

    return {
        "consecutive_login_failures_stream": streamed(logins.CONSECUTIVE_LOGIN_FAILURES_SQL,
                                                      LOGIN_VALID_SQL),
        "login_fail_bursts_stream": streamed(logins.LOGIN_FAIL_BURSTS_SQL, LOGIN_VALID_SQL),
        "order_outcomes_stream": streamed(orders.ORDER_OUTCOMES_SQL, ORDER_VALID_SQL),
    }


_REFERENCE = _sql()

# Reference SQL (DuckDB): the batch detectors over the rows that were not late.
CONSECUTIVE_LOGIN_FAILURES_STREAM_SQL = _REFERENCE["consecutive_login_failures_stream"]
LOGIN_FAIL_BURSTS_STREAM_SQL = _REFERENCE["login_fail_bursts_stream"]
ORDER_OUTCOMES_STREAM_SQL = _REFERENCE["order_outcomes_stream"]
