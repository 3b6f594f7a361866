"""One line per day over all four feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import epoch_timestamp
from tidemark.functions.timecols import utc_date
from tidemark.plans.ingest import access_events, behavior_events_of
from tidemark.plans.logins import fail_bursts_of, is_fail
from tidemark.plans.orders import SUCCESS, outcomes_of
from tidemark.session import run_dir
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_table
from tidemark.sources.typed_events import clean, validate_events

MEASURES = ["views", "viewers", "purchases", "web_hits", "failed_logins", "login_alerts", "orders_created", "orders_paid"]


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def daily_operations(behavior: DataFrame, requests: DataFrame, logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Measures per UTC day of the accepted rows of the four feeds.

    A day has a row if any feed has rows on it, and 0 where a feed has none. Alerts count
    on the day of their first failure, orders on the day they were created.
    """
    day = utc_date(F.col("ts")).alias("day")
    view, buy = F.col("behavior") == "pv", F.col("behavior") == "buy"
    per_user = behavior.groupBy(day, "user_id").agg(_count(view).alias("views"), _count(buy).alias("purchases"))
    shop = per_user.groupBy("day").agg(F.sum("views").alias("views"), _count(F.col("views") > 0).alias("viewers"),
                                       F.sum("purchases").alias("purchases"))
    web = requests.groupBy(day).agg(_count(F.col("method") == "GET").alias("web_hits"))
    attempts = logins.groupBy(day).agg(_count(is_fail()).alias("failed_logins"))
    alerts = fail_bursts_of(logins).groupBy(day).agg(F.count(F.lit(1)).alias("login_alerts"))
    events = orders.groupBy(day).agg(F.lit(0).alias("orders_created"))
    created = outcomes_of(orders).groupBy(utc_date(epoch_timestamp(F.col("create_time"))).alias("day")).agg(
        F.count(F.lit(1)).alias("orders_created"), _count(F.col("status") == SUCCESS).alias("orders_paid"))
    report = shop
    for part in (web, attempts, alerts, events, created):
        report = report.unionByName(part, allowMissingColumns=True)
    return report.groupBy("day").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES])


def write_daily_operations_report(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Write the report of a source folder as a table, in place of what was there."""
    logins = clean(validate_events(read_table(spark, source_dir, "login_events"), "user_id"))
    orders = clean(validate_events(read_table(spark, source_dir, "order_events"), "order_id"))
    write_table(daily_operations(behavior_events_of(spark, source_dir), access_events(spark, source_dir), logins, orders)
                .coalesce(1), output_path)


def daily_operations_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report, written to the shared folder and read back."""
    out = run_dir(spark, "daily_operations_report")
    write_daily_operations_report(spark, source_dir, out)
    return spark.read.parquet(out)


def _sql() -> str:
    from tidemark.plans.logins import LOGIN_FAIL_BURSTS_SQL
    from tidemark.plans.orders import ORDER_OUTCOMES_SQL
    from tidemark.sources.access_log import ACCESS_PARSED_SQL
    from tidemark.sources.behavior import BEHAVIOR_PARSED_SQL
    from tidemark.sources.typed_events import LOGIN_EVENTS_INGEST_SQL, ORDER_EVENTS_INGEST_SQL

    def on_accepted(sql: str) -> str:
        """The same statement over event times that ingest accepts."""
        return sql.replace("AND event_time IS NOT NULL", "AND event_time BETWEEN 0 AND 253402300799")

    return f"""WITH {BEHAVIOR_PARSED_SQL}, {ACCESS_PARSED_SQL},
logins AS ({LOGIN_EVENTS_INGEST_SQL}), orders AS ({ORDER_EVENTS_INGEST_SQL}),
alerts AS ({on_accepted(LOGIN_FAIL_BURSTS_SQL)}), outcomes AS ({on_accepted(ORDER_OUTCOMES_SQL)}),
days AS (
  SELECT ts::DATE AS day FROM behavior_events UNION SELECT ts::DATE FROM access_events
  UNION SELECT ts::DATE FROM logins UNION SELECT ts::DATE FROM orders
)
SELECT day,
  (SELECT count(*) FROM behavior_events e WHERE e.ts::DATE = day AND behavior = 'pv') AS views,
  (SELECT count(DISTINCT user_id) FROM behavior_events e WHERE e.ts::DATE = day AND behavior = 'pv') AS viewers,
  (SELECT count(*) FROM behavior_events e WHERE e.ts::DATE = day AND behavior = 'buy') AS purchases,
  (SELECT count(*) FROM access_events e WHERE e.ts::DATE = day AND method = 'GET') AS web_hits,
  (SELECT count(*) FROM logins e WHERE e.ts::DATE = day AND event_type = 'fail') AS failed_logins,
  (SELECT count(*) FROM alerts a WHERE make_timestamp(a.event_time * 1000000)::DATE = day) AS login_alerts,
  (SELECT count(*) FROM outcomes o WHERE make_timestamp(o.create_time * 1000000)::DATE = day) AS orders_created,
  (SELECT count(*) FROM outcomes o WHERE make_timestamp(o.create_time * 1000000)::DATE = day AND status = 'success')
    AS orders_paid
FROM days"""


# Reference SQL (DuckDB): the daily report, each measure counted by itself.
DAILY_OPERATIONS_REPORT_SQL = _sql()
