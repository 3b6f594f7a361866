"""What orders are worth: money taken per hour, and each day's new orders by how they end.

An order's value in a currency is the sum of quantity times unit price over its
lines, in hundredths. Redelivered lines count once; lines that lack the order,
the currency, the quantity or the price can't be valued and are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import epoch_timestamp
from tidemark.functions.timecols import utc_date
from tidemark.plans.orders import ORDER_OUTCOMES_SQL, SUCCESS, is_pay, outcomes_of
from tidemark.session import run_dir
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_table
from tidemark.sources.typed_events import ORDER_EVENTS_INGEST_SQL, clean, validate_events

NEEDED = ("order_id", "currency", "quantity", "unit_price")


def lacking() -> Column:
    """Why an order line can't be valued: the first field that it lacks, or null."""
    return F.coalesce(*[F.when(F.col(name).isNull(), F.lit(f"no_{name}")) for name in NEEDED])


def order_values(lines: DataFrame) -> DataFrame:
    """``order_id, currency, value`` of every order with lines that can be valued."""
    return (lines.where(lacking().isNull()).dropDuplicates(["line_id"]).groupBy("order_id", "currency")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("value")))


def accepted_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order events that ingest accepts."""
    return clean(validate_events(read_table(spark, source_dir, "order_events"), "order_id"))


def revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders paid and refunded per UTC hour and currency, with their values.

    An order is paid once, at its first payment, and refunded in full at its first refund.
    """
    first = orders.groupBy("order_id").agg(*[F.min(F.when(F.col("event_type") == kind, F.col("event_time"))).alias(kind)
                                             for kind in ("pay", "refund")])
    times = first.select("order_id", F.expr("stack(2, true, pay, false, refund) as (paid, second)")).where("second is not null")
    hour_end = F.timestamp_seconds((F.floor(F.col("second") / 3600) + 1) * 3600).alias("window_end")
    sums = [c for name, own in (("paid", F.col("paid")), ("refunded", ~F.col("paid")))
            for c in (F.count(F.when(own, 1)).alias(f"{name}_orders"),
                      F.coalesce(F.sum(F.when(own, F.col("value"))), F.lit(0)).alias(f"{name}_value"))]
    return (order_values(lines).join(times, "order_id").groupBy(hour_end, "currency").agg(*sums)
            .withColumn("net_value", F.col("paid_value") - F.col("refunded_value")))


def write_revenue(spark: SparkSession, source_dir: str, output_path: str, quarantine_path: str) -> None:
    """Write the hourly revenue table, and the lines that can't be valued with the reason."""
    lines = read_table(spark, source_dir, "order_lines")
    write_table(lines.withColumn("reason", lacking()).where("reason is not null"), quarantine_path)
    write_table(revenue(accepted_orders(spark, source_dir), lines), output_path)


def revenue_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly revenue, written to the shared folder and read back."""
    out = run_dir(spark, "revenue_hourly")
    write_revenue(spark, source_dir, f"{out}/revenue", f"{out}/set_aside")
    return spark.read.parquet(f"{out}/revenue")


def value_by_outcome(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Values of the orders created on each UTC day: paid in time, paid otherwise, or never.

    An order counts on the day of its first create, and as paid in time if any of its creates is.
    """
    created = outcomes_of(orders).groupBy("order_id").agg(
        F.min("create_time").alias("created"), F.max(F.col("status") == SUCCESS).alias("in_time"))
    paid = orders.where(is_pay()).select("order_id", F.lit(True).alias("paid")).distinct()
    outcome = F.when(F.col("in_time"), "in_time").when(F.col("paid"), "otherwise").otherwise("unpaid")
    ended = created.join(paid, "order_id", "left").select(
        "order_id", utc_date(epoch_timestamp(F.col("created"))).alias("day"), outcome.alias("outcome"))
    return order_values(lines).join(ended, "order_id").groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("value"))), F.lit(0)).alias(f"{name}_value")
          for name in ("in_time", "otherwise", "unpaid")])


def write_value_by_outcome(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Write the daily values by outcome as a table, in place of what was there."""
    write_table(value_by_outcome(accepted_orders(spark, source_dir), read_table(spark, source_dir, "order_lines")), output_path)


def order_value_by_outcome_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily values by outcome, written to the shared folder and read back."""
    out = run_dir(spark, "order_value_by_outcome_daily")
    write_value_by_outcome(spark, source_dir, out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB): accepted order events and the value of each order.
VALUED_ORDERS_SQL = f"""WITH accepted AS ({ORDER_EVENTS_INGEST_SQL}),
order_values AS (
  SELECT order_id, currency, CAST(sum(quantity * unit_price) AS BIGINT) AS value
  FROM (SELECT DISTINCT * FROM order_lines)
  WHERE order_id IS NOT NULL AND currency IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
  GROUP BY ALL
)"""

# Reference SQL (DuckDB): revenue per hour and currency.
REVENUE_HOURLY_SQL = VALUED_ORDERS_SQL + """,
moved AS (
  SELECT order_id, event_type, min(event_time) AS second FROM accepted WHERE event_type IN ('pay', 'refund') GROUP BY ALL
),
summed AS (
  SELECT make_timestamp((second // 3600 + 1) * 3600000000) AS window_end, currency,
    count(*) FILTER (WHERE event_type = 'pay') AS paid_orders,
    CAST(coalesce(sum(value) FILTER (WHERE event_type = 'pay'), 0) AS BIGINT) AS paid_value,
    count(*) FILTER (WHERE event_type = 'refund') AS refunded_orders,
    CAST(coalesce(sum(value) FILTER (WHERE event_type = 'refund'), 0) AS BIGINT) AS refunded_value
  FROM moved JOIN order_values USING (order_id) GROUP BY ALL
)
SELECT *, paid_value - refunded_value AS net_value FROM summed"""

# Reference SQL (DuckDB): values of each day's new orders by outcome.
ORDER_VALUE_BY_OUTCOME_DAILY_SQL = VALUED_ORDERS_SQL + f""",
outcomes AS ({ORDER_OUTCOMES_SQL.replace("AND event_time IS NOT NULL", "AND event_time BETWEEN 0 AND 253402300799")}),
created AS (
  SELECT order_id, make_timestamp(min(create_time) * 1000000)::DATE AS day, bool_or(status = 'success') AS in_time,
    order_id IN (SELECT order_id FROM accepted WHERE event_type = 'pay') AS paid
  FROM outcomes GROUP BY order_id
)
SELECT day, currency, count(*) AS orders,
  CAST(coalesce(sum(value) FILTER (WHERE in_time), 0) AS BIGINT) AS in_time_value,
  CAST(coalesce(sum(value) FILTER (WHERE NOT in_time AND paid), 0) AS BIGINT) AS otherwise_value,
  CAST(coalesce(sum(value) FILTER (WHERE NOT in_time AND NOT paid), 0) AS BIGINT) AS unpaid_value
FROM created JOIN order_values USING (order_id) GROUP BY ALL"""
