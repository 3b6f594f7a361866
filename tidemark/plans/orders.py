"""Order timeout jobs: each creation paid within a bound, or timed out.

Creates are rows whose ``event_type`` is exactly ``create`` and payments
exactly ``pay``; every other row is skipped. Per order, rows are ordered by
``(event_time, event_id)``. A create succeeds when the first payment after it
comes less than ``within`` seconds later; one payment can serve several
creates, and a create still unpaid at the end of the input times out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import epoch_timestamp
from tidemark.functions.text import order_result_text
from tidemark.operators.sequences import first_follower
from tidemark.plans.ingest import order_rows
from tidemark.session import run_dir
from tidemark.sources.sinks import read_routed, write_routed

def is_create():
    """Order creation: event type exactly ``create``."""
    return F.col("event_type") == "create"


def is_pay():
    """Payment: event type exactly ``pay``."""
    return F.col("event_type") == "pay"


SUCCESS, TIMEOUT = "success", "timeOut"


def outcomes_of(orders: DataFrame, within: int = 900) -> DataFrame:
    """Every create with its first later payment and status.

    Columns: ``order_id, event_id, create_time, status, pay_event_id, pay_time``.
    The payment columns are set for successes only.
    """
    matched = first_follower(orders, "order_id", is_create(), is_pay(), within)
    paid = F.col("next_time").isNotNull() & (F.col("next_time") - F.col("event_time") < within)
    return matched.select(
        "order_id", "event_id", F.col("event_time").alias("create_time"),
        F.when(paid, F.lit(SUCCESS)).otherwise(F.lit(TIMEOUT)).alias("status"),
        F.when(paid, F.col("next_seq")).alias("pay_event_id"),
        F.when(paid, F.col("next_time")).alias("pay_time"))


OUTCOME_COLUMNS = ["order_id", "event_id", "create_time", "status"]


def order_outcomes(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """One outcome per create: ``order_id, event_id, create_time, status``."""
    return outcomes_of(order_rows(spark, source_dir), within).select(*OUTCOME_COLUMNS)


def orders_paid(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """The creates paid within the bound."""
    return order_outcomes(spark, source_dir, within).where(F.col("status") == SUCCESS)


def orders_timed_out(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """The creates not paid within the bound."""
    return order_outcomes(spark, source_dir, within).where(F.col("status") == TIMEOUT)


def order_payment_delay(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """Create-to-payment delay of every paid create."""
    found = outcomes_of(order_rows(spark, source_dir), within).where(F.col("status") == SUCCESS)
    return found.select("order_id", "event_id", "create_time", "pay_event_id", "pay_time",
                        (F.col("pay_time") - F.col("create_time")).alias("delay_seconds"))


def order_outcome_counts_hourly(spark: SparkSession, source_dir: str,
                                within: int = 900) -> DataFrame:
    """Creates, successes and timeouts per UTC hour of creation."""
    found = order_outcomes(spark, source_dir, within)
    hour = epoch_timestamp(F.floor(F.col("create_time") / 3600) * 3600)
    return found.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("creates"),
        F.count(F.when(F.col("status") == SUCCESS, 1)).alias("successes"),
        F.count(F.when(F.col("status") == TIMEOUT, 1)).alias("time_outs"))


def unmatched_payments(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """Payment rows that settle no create within the bound.

    A paying event settles its creates once; its redelivered copies do not.
    Copies of one payment are counted together, and all but the settling one
    are returned.
    """
    orders = order_rows(spark, source_dir)
    settled = (outcomes_of(orders, within).where(F.col("status") == SUCCESS)
               .select("order_id", F.col("pay_event_id").alias("event_id")).distinct()
               .withColumn("_settled", F.lit(1)))
    pays = (orders.where(is_pay()).groupBy("order_id", "event_id", "event_time")
            .agg(F.count(F.lit(1)).alias("_copies")))
    joined = pays.join(settled, ["order_id", "event_id"], "left")
    left_over = F.col("_copies") - F.coalesce(F.col("_settled"), F.lit(0))
    return (joined.where(left_over > 0)
            .select("order_id", "event_id", "event_time",
                    F.explode(F.array_repeat(F.lit(1), left_over.cast("int"))).alias("_k"))
            .drop("_k"))


def pending_orders_at_end(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """Creates with no payment yet whose deadline lies after the input's last event."""
    orders = order_rows(spark, source_dir)
    last = orders.agg(F.max("event_time")).first()[0]
    if last is None:
        return spark.createDataFrame([], "order_id bigint, event_id bigint, create_time bigint, "
                                         "deadline bigint")
    found = first_follower(orders, "order_id", is_create(), is_pay(), within)
    return (found.where(F.col("next_time").isNull() & (F.col("event_time") + within > F.lit(last)))
            .select("order_id", "event_id", F.col("event_time").alias("create_time"),
                    (F.col("event_time") + within).alias("deadline")))


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: when each kind of event first happened, and what happened last.

    Times are epoch seconds, null for kinds that the order doesn't have. Everything
    combines before the shuffle, so an order with very many events is one small row per task.
    """
    kinds = {"create_time": "create", "pay_time": "pay", "cancel_time": "cancel", "refund_time": "refund"}
    rows = order_rows(spark, source_dir).where(F.col("event_type").isin(*kinds.values()))
    last = F.max_by(F.struct(F.col("event_type").alias("last_event"), F.col("event_time").alias("last_time")),
                    F.struct("event_time", "event_id"))
    return rows.groupBy("order_id").agg(
        *[F.min(F.when(F.col("event_type") == kind, F.col("event_time"))).alias(name) for name, kind in kinds.items()],
        last.alias("_last")).select("order_id", *kinds, "_last.*")


def orders_paid_text(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """Paid creates as result texts: ``event_id, result``."""
    return orders_paid(spark, source_dir, within).select(
        "event_id", order_result_text(F.col("order_id"), F.lit(SUCCESS)).alias("result"))


def run_order_outcomes_routed(spark: SparkSession, source_dir: str, main_path: str,
                              side_path: str, within: int = 900) -> None:
    """Write successes to the main output and timeouts to the side output."""
    write_routed(order_outcomes(spark, source_dir, within), "status",
                 {SUCCESS: main_path, TIMEOUT: side_path})


def order_outcomes_routed(spark: SparkSession, source_dir: str, within: int = 900) -> DataFrame:
    """Route outcomes by status into two outputs in the shared folder and read both back."""
    out = run_dir(spark, "order_outcomes_routed")
    run_order_outcomes_routed(spark, source_dir, f"{out}/success", f"{out}/timeout", within)
    return read_routed(spark, [f"{out}/success", f"{out}/timeout"]).select(*OUTCOME_COLUMNS)


def _sql():
    from tidemark.sources.typed_events import ORDER_VALID_SQL
    matched = f"""WITH {ORDER_VALID_SQL},
creates AS (SELECT row_number() OVER () AS cid, * FROM order_valid WHERE event_type = 'create'),
pays AS (SELECT * FROM order_valid WHERE event_type = 'pay'),
firsts AS (
  SELECT c.cid, c.order_id, c.event_id, c.event_time AS create_time,
         min(p.event_time) AS pay_time,
         arg_min(p.event_id, (p.event_time, p.event_id)) AS pay_event_id
  FROM creates c LEFT JOIN pays p
    ON p.order_id = c.order_id
   AND (p.event_time > c.event_time OR (p.event_time = c.event_time AND p.event_id > c.event_id))
  GROUP BY c.cid, c.order_id, c.event_id, c.event_time
),
outcomes AS (
  SELECT *, CASE WHEN pay_time - create_time < 900 THEN 'success' ELSE 'timeOut' END AS status
  FROM firsts
)"""
    outcomes = matched + " SELECT order_id, event_id, create_time, status FROM outcomes"
    return {
        "order_lifecycle": f"""WITH {ORDER_VALID_SQL}
SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS create_time,
  min(event_time) FILTER (WHERE event_type = 'pay') AS pay_time,
  min(event_time) FILTER (WHERE event_type = 'cancel') AS cancel_time,
  min(event_time) FILTER (WHERE event_type = 'refund') AS refund_time,
  arg_max(event_type, (event_time, event_id)) AS last_event, max(event_time) AS last_time
FROM order_valid WHERE event_type IN ('create', 'pay', 'cancel', 'refund') GROUP BY order_id""",
        "order_outcomes": outcomes,
        "orders_paid": outcomes + " WHERE status = 'success'",
        "orders_timed_out": outcomes + " WHERE status = 'timeOut'",
        "order_outcomes_routed": outcomes,
        "order_payment_delay": matched + """ SELECT order_id, event_id, create_time, pay_event_id,
  pay_time, pay_time - create_time AS delay_seconds FROM outcomes WHERE status = 'success'""",
        "order_outcome_counts_hourly": matched + """ SELECT
  make_timestamp(CAST(floor(create_time / 3600) AS BIGINT) * 3600 * 1000000) AS hour_start,
  count(*) AS creates, count(*) FILTER (WHERE status = 'success') AS successes,
  count(*) FILTER (WHERE status = 'timeOut') AS time_outs FROM outcomes GROUP BY 1""",
        "unmatched_payments": matched + """,
settled AS (SELECT DISTINCT order_id, pay_event_id AS event_id FROM outcomes WHERE status = 'success'),
numbered AS (SELECT *, row_number() OVER (PARTITION BY order_id, event_id) AS copy_no FROM pays)
SELECT n.order_id, n.event_id, n.event_time FROM numbered n
LEFT JOIN settled s USING (order_id, event_id)
WHERE s.event_id IS NULL OR n.copy_no > 1""",
        "pending_orders_at_end": matched + """ SELECT order_id, event_id, create_time,
  create_time + 900 AS deadline FROM outcomes
WHERE pay_time IS NULL AND create_time + 900 > (SELECT max(event_time) FROM order_valid)""",
        "orders_paid_text": matched + """ SELECT event_id,
  'OrderResult(' || order_id || ',success)' AS result FROM outcomes WHERE status = 'success'""",
    }


_REFERENCE = _sql()

# Reference SQL (DuckDB), one statement per job of this module.
ORDER_LIFECYCLE_SQL = _REFERENCE["order_lifecycle"]
ORDER_OUTCOMES_SQL = _REFERENCE["order_outcomes"]
ORDERS_PAID_SQL = _REFERENCE["orders_paid"]
ORDERS_TIMED_OUT_SQL = _REFERENCE["orders_timed_out"]
ORDER_OUTCOMES_ROUTED_SQL = _REFERENCE["order_outcomes_routed"]
ORDER_PAYMENT_DELAY_SQL = _REFERENCE["order_payment_delay"]
ORDER_OUTCOME_COUNTS_HOURLY_SQL = _REFERENCE["order_outcome_counts_hourly"]
UNMATCHED_PAYMENTS_SQL = _REFERENCE["unmatched_payments"]
PENDING_ORDERS_AT_END_SQL = _REFERENCE["pending_orders_at_end"]
ORDERS_PAID_TEXT_SQL = _REFERENCE["orders_paid_text"]
