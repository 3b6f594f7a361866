"""What users do in one visit to the shop: sessions, funnels, and which item follows which.

All jobs work on the accepted rows of the behaviour export, repeated and late ones
included. A visit (session) ends when its user does nothing for more than 30 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import micros, utc_date
from tidemark.operators.earlier import with_latest_before
from tidemark.operators.funnels import steps_reached, useful_steps
from tidemark.operators.ranking import top_n
from tidemark.operators.sessions import session_starts, slot
from tidemark.plans.ingest import behavior_events_of
from tidemark.sources.behavior import BEHAVIOR_PARSED_SQL
from tidemark.sources.sinks import stored

GAP = "30 minutes"
#: Behaviours of a purchase, in the order they have to come in.
FUNNEL = ("pv", "cart", "buy")


def user_sessions(spark: SparkSession, source_dir: str, gap: str = GAP) -> DataFrame:
    """One row per visit: when it began and ended, and how much was viewed, put into the cart and bought.

    ``events`` counts rows of any behaviour, ``items`` the different items among them.
    """
    counts = {"events": F.lit(1)} | {name: F.when(F.col("behavior") == kind, 1)
                                     for name, kind in (("views", "pv"), ("carts", "cart"), ("buys", "buy"))}
    parts = stored(behavior_events_of(spark, source_dir)
                   .groupBy("user_id", slot(F.col("ts"), gap).alias("slot"), "item_id")
                   .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                        *[F.count(c).alias(name) for name, c in counts.items()]), "user_sessions")
    sums = [F.sum(name).alias(name) for name in counts]
    per_item = (parts.join(session_starts(parts, ["user_id"], gap), ["user_id", "slot"])
                .groupBy("user_id", "session_start", "item_id").agg(F.max("last_ts").alias("last_ts"), *sums))
    return per_item.groupBy("user_id", "session_start").agg(
        F.max("last_ts").alias("session_end"), *sums, F.count(F.lit(1)).alias("items"))


def category_funnel_daily(spark: SparkSession, source_dir: str, gap: str = GAP) -> DataFrame:
    """Visits per day and category that view it, then put it into the cart, then buy it.

    Items may differ within the category. The day is that of the visit's first row.
    """
    step = F.coalesce(*[F.when(F.col("behavior") == kind, i) for i, kind in enumerate(FUNNEL, 1)], F.lit(0))
    events = behavior_events_of(spark, source_dir).withColumn("slot", slot(F.col("ts"), gap))
    rows = stored(useful_steps(events, ["user_id", "slot", "category_id"], step, ["ts", "line_no"], len(FUNNEL)),
                  "category_funnel_daily")
    times = rows.select("user_id", "slot", F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts"))
    visits = steps_reached(rows.join(session_starts(times, ["user_id"], gap), ["user_id", "slot"]),
                           ["user_id", "session_start", "category_id"], len(FUNNEL))
    return visits.groupBy(utc_date(F.col("session_start")).alias("day"), "category_id").agg(
        *[F.count(F.when(F.col("reached") >= i, 1)).alias(name) for i, name in enumerate(("viewed", "carted", "bought"), 1)])


def next_viewed_items(spark: SparkSession, source_dir: str, n: int = 3, gap: str = GAP) -> DataFrame:
    """The ``n`` items that users most often view next after each item, at most ``gap`` later.

    A repeated view of the same item is no transition, but the next one starts from it.
    """
    views = stored(behavior_events_of(spark, source_dir).where(F.col("behavior") == "pv")
                   .select("user_id", F.unix_seconds("ts").alias("second"), "line_no", "item_id"), "next_viewed_items")
    seconds = micros(gap) // 1_000_000
    pairs = with_latest_before(views.withColumnRenamed("item_id", "next_item_id"), ["user_id"], ["second", "line_no"],
                               F.col("next_item_id"), seconds, seconds, "item_id")
    counts = (pairs.where(F.col("item_id") != F.col("next_item_id"))
              .groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("cnt")))
    return top_n(counts, "item_id", "next_item_id", n)


# Reference SQL (DuckDB): every accepted row with the start of its user's session.
SESSIONS_SQL = BEHAVIOR_PARSED_SQL + """,
spaced AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS begins
  FROM behavior_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, line_no)
),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY ts, line_no) AS session FROM spaced
),
in_session AS (
  SELECT *, min(ts) OVER (PARTITION BY user_id, session) AS session_start FROM numbered
)
"""

# Reference SQL (DuckDB): visits and what was done in each.
USER_SESSIONS_SQL = "WITH " + SESSIONS_SQL + """
SELECT user_id, session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'buy') AS buys, count(DISTINCT item_id) AS items
FROM in_session GROUP BY user_id, session_start
"""

# Reference SQL (DuckDB): visits per day and category by how far they get.
CATEGORY_FUNNEL_DAILY_SQL = "WITH " + SESSIONS_SQL + """,
placed AS (SELECT user_id, session_start, category_id, behavior, (ts, line_no) AS place FROM in_session),
viewed AS (SELECT user_id, session_start, category_id, min(place) AS place FROM placed WHERE behavior = 'pv' GROUP BY ALL),
carted AS (
  SELECT p.user_id, p.session_start, p.category_id, min(p.place) AS place FROM placed p
  JOIN viewed v USING (user_id, session_start, category_id) WHERE behavior = 'cart' AND p.place > v.place GROUP BY ALL
),
bought AS (
  SELECT DISTINCT p.user_id, p.session_start, p.category_id, 1 AS done FROM placed p
  JOIN carted c USING (user_id, session_start, category_id) WHERE behavior = 'buy' AND p.place > c.place
)
SELECT CAST(session_start AS DATE) AS day, category_id, count(*) AS viewed, count(c.place) AS carted, count(done) AS bought
FROM viewed v LEFT JOIN carted c USING (user_id, session_start, category_id)
LEFT JOIN bought b USING (user_id, session_start, category_id) GROUP BY 1, 2
"""

# Reference SQL (DuckDB): the three most frequent next items of each item.
NEXT_VIEWED_ITEMS_SQL = "WITH " + BEHAVIOR_PARSED_SQL + """,
followed AS (
  SELECT item_id, ts, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w AS next_ts
  FROM behavior_events WHERE behavior = 'pv' WINDOW w AS (PARTITION BY user_id ORDER BY ts, line_no)
),
pairs AS (
  SELECT item_id, next_item_id, count(*) AS cnt FROM followed
  WHERE item_id <> next_item_id AND next_ts - ts <= INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT * FROM (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS INTEGER) AS rank,
         next_item_id, cnt FROM pairs
) WHERE rank <= 3
"""
