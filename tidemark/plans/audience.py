"""Who comes back, what they leave in the cart, what each account does, and which pages fail them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators.rows import keep_rows
from tidemark.plans.ingest import access_events, behavior_events_of
from tidemark.session import run_dir
from tidemark.sources.access_log import ACCESS_PARSED_SQL, parse_access_log_lines
from tidemark.sources.behavior import BEHAVIOR_PARSED_SQL
from tidemark.sources.sinks import stored, write_table
from tidemark.sources.tables import read_table
from tidemark.sources.typed_events import LOGIN_EVENTS_INGEST_SQL, clean, validate_events


def user_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users first seen on a UTC day, how many are active so many days later.

    Days on which no user of a cohort is active have no row.
    """
    days = behavior_events_of(spark, source_dir).groupBy("user_id").agg(F.collect_set(utc_date(F.col("ts"))).alias("days"))
    active = (days.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
              .groupBy("cohort", F.date_diff("day", "cohort").alias("days_later")).agg(F.count(F.lit(1)).alias("active_users")))
    users = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("cohort_users", users)
            .select("cohort", "days_later", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items put into the cart that their user didn't buy afterwards, and when the user was last seen."""
    events = stored(behavior_events_of(spark, source_dir)
                    .select("user_id", "item_id", "behavior", "ts", "line_no"), "abandoned_carts")
    key, place = ["user_id", "item_id"], F.struct("ts", "line_no")
    bought = events.where(F.col("behavior") == "buy").groupBy(*key).agg(F.max(place).alias("bought"))
    carts = (events.where(F.col("behavior") == "cart").join(bought, key, "left")
             .where(F.col("bought").isNull() | (place > F.col("bought")))
             .groupBy(*key).agg(F.count(F.lit(1)).alias("carts"), F.min("ts").alias("first_carted"), F.max("ts").alias("last_carted")))
    return carts.join(events.groupBy("user_id").agg(F.max("ts").alias("last_seen")), "user_id").select(
        *key, "carts", "first_carted", "last_carted", "last_seen")


def url_errors_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, client errors (4xx) and server errors (5xx) per URL and UTC hour.

    Requests of any method count if their log line has a status of three digits.
    """
    parsed = parse_access_log_lines(read_table(spark, source_dir, "access_log_lines"))
    status = F.get(F.split(F.regexp_replace("line", " +$", ""), " "), F.lit(7)).alias("status")
    requests = keep_rows(parsed, F.col("reason").isNull(), ["ts", "url", "line"]).select("ts", "url", status)
    hour_end = F.timestamp_seconds((F.floor(F.unix_seconds("ts") / 3600) + 1) * 3600).alias("window_end")
    return (requests.where(F.col("status").rlike(r"\A[0-9]{3}\z")).groupBy(hour_end, "url")
            .agg(F.count(F.lit(1)).alias("requests"),
                 *[F.count(F.when(F.col("status").startswith(first), 1)).alias(name)
                   for first, name in (("4", "client_errors"), ("5", "server_errors"))]))


COUNTS = ["views", "purchases", "requests", "logins", "failed_logins"]


def profiles(shop: DataFrame, requests: DataFrame, logins: DataFrame) -> DataFrame:
    """One row per account seen in any of the accepted rows of the three feeds.

    Each feed is first summed by account and day, so that a busy account is little work later.
    """
    def daily(feed: DataFrame, kinds: dict[str, tuple[str, str]], *more: str) -> DataFrame:
        return feed.groupBy("user_id", utc_date(F.col("ts")).alias("day"), *more).agg(
            F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
            *[F.count(F.when(F.col(column) == value, 1)).alias(name) for name, (column, value) in kinds.items()])

    visits = stored(daily(shop, {"views": ("behavior", "pv"), "purchases": ("behavior", "buy")}, "category_id"), "account_profiles")
    web = requests.where(F.col("user_id").rlike(r"\A[0-9]{1,18}\z")).withColumn("user_id", F.col("user_id").cast("long"))
    days = (visits.drop("category_id")
            .unionByName(daily(web.withColumn("any", F.lit("1")), {"requests": ("any", "1")}), allowMissingColumns=True)
            .unionByName(daily(logins, {"logins": ("event_type", "success"), "failed_logins": ("event_type", "fail")}),
                         allowMissingColumns=True))
    seen = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    accounts = (days.groupBy("user_id", "day").agg(*seen, *[F.sum(c).alias(c) for c in COUNTS])
                .groupBy("user_id").agg(*seen, F.count("day").alias("active_days"),
                                        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]))
    top = (visits.where("views > 0").groupBy("user_id", "category_id").agg(F.sum("views").alias("n"))
           .groupBy("user_id").agg(F.min_by("category_id", F.struct(-F.col("n"), "category_id")).alias("top_category")))
    return accounts.join(top, "user_id", "left").select("user_id", "first_seen", "last_seen", "active_days", "views", "purchases",
                                                        "top_category", "requests", "logins", "failed_logins")


def write_account_profiles(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Write the profiles of a source folder as a table, in place of what was there."""
    logins = clean(validate_events(read_table(spark, source_dir, "login_events"), "user_id"))
    write_table(profiles(behavior_events_of(spark, source_dir), access_events(spark, source_dir), logins), output_path)


def account_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profiles, written to the shared folder and read back."""
    out = run_dir(spark, "account_profiles_table")
    write_account_profiles(spark, source_dir, out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB): users of each cohort active on later days.
USER_RETENTION_DAILY_SQL = "WITH " + BEHAVIOR_PARSED_SQL + """,
active AS (SELECT DISTINCT user_id, ts::DATE AS day FROM behavior_events),
first AS (SELECT user_id, min(day) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM first GROUP BY cohort)
SELECT cohort, CAST(day - cohort AS INTEGER) AS days_later, cohort_users, count(*) AS active_users,
  count(*) / cohort_users AS retention
FROM active JOIN first USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, day, cohort_users"""

# Reference SQL (DuckDB): carted items without a later purchase.
ABANDONED_CARTS_SQL = "WITH " + BEHAVIOR_PARSED_SQL + """,
seen AS (SELECT user_id, max(ts) AS last_seen FROM behavior_events GROUP BY user_id)
SELECT user_id, item_id, count(*) AS carts, min(ts) AS first_carted, max(ts) AS last_carted, any_value(last_seen) AS last_seen
FROM behavior_events c JOIN seen USING (user_id)
WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM behavior_events b WHERE b.user_id = c.user_id AND b.item_id = c.item_id AND b.behavior = 'buy'
    AND (b.ts > c.ts OR (b.ts = c.ts AND b.line_no > c.line_no)))
GROUP BY user_id, item_id"""

# Reference SQL (DuckDB): requests and errors per URL and hour.
URL_ERRORS_HOURLY_SQL = "WITH " + ACCESS_PARSED_SQL + r""",
answered AS (
  SELECT ts, url, string_split(regexp_replace(line, ' +$', ''), ' ')[8] AS status FROM access_parsed WHERE reason IS NULL
)
SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, url, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN '400' AND '499') AS client_errors,
  count(*) FILTER (WHERE status BETWEEN '500' AND '599') AS server_errors
FROM answered WHERE regexp_full_match(status, '[0-9]{3}') GROUP BY ALL"""

# Reference SQL (DuckDB): one row per account over three feeds.
ACCOUNT_PROFILES_SQL = f"""WITH {BEHAVIOR_PARSED_SQL}, {ACCESS_PARSED_SQL}, logins AS ({LOGIN_EVENTS_INGEST_SQL}),
entries AS (
  SELECT user_id, ts, 'shop ' || behavior AS kind FROM behavior_events
  UNION ALL SELECT user_id::BIGINT, ts, 'web' FROM access_events WHERE regexp_full_match(user_id, '[0-9]{{1,18}}')
  UNION ALL SELECT user_id, ts, 'login ' || coalesce(event_type, '') FROM logins
),
viewed AS (SELECT user_id, category_id, count(*) AS n FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL),
top AS (SELECT DISTINCT ON (user_id) user_id, category_id AS top_category FROM viewed ORDER BY user_id, n DESC, category_id)
SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT ts::DATE) AS active_days,
  count(*) FILTER (WHERE kind = 'shop pv') AS views, count(*) FILTER (WHERE kind = 'shop buy') AS purchases,
  any_value(top_category) AS top_category, count(*) FILTER (WHERE kind = 'web') AS requests,
  count(*) FILTER (WHERE kind = 'login success') AS logins, count(*) FILTER (WHERE kind = 'login fail') AS failed_logins
FROM entries LEFT JOIN top USING (user_id) GROUP BY user_id"""
