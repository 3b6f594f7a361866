"""Windowed counts, leaderboards and reports over behaviour and access-log events.

Views are behaviour rows whose behaviour is exactly ``pv``; hits are access
log rows whose method is exactly ``GET``. Both feeds are counted whole, with
repeated and late lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import ITEM_LABEL, URL_LABEL, leaderboard_reports
from tidemark.functions.timecols import from_micros, micros
from tidemark.operators.heavy_hitters import approx_top_n
from tidemark.operators.ranking import full_rank, top_n
from tidemark.operators.windows import tumbling_counts, window_counts, window_distinct_counts
from tidemark.plans.ingest import access_events, behavior_events_of, login_rows

ITEM_WINDOW = ("1 hour", "5 minutes")
URL_WINDOW = ("60 seconds", "5 seconds")


def item_view_counts(spark: SparkSession, source_dir: str, size="1 hour", slide="5 minutes",
                     behavior: str = "pv") -> DataFrame:
    """Views per item and sliding window: ``window_end, item_id, cnt``."""
    events = behavior_events_of(spark, source_dir)
    return window_counts(events, "item_id", size=size, slide=slide,
                         where=F.col("behavior") == behavior)


def hot_items(spark: SparkSession, source_dir: str, size="1 hour", slide="5 minutes",
              n: int = 3, behavior: str = "pv") -> DataFrame:
    """The ``n`` most viewed items per window: ``window_end, rank, item_id, cnt``."""
    counts = item_view_counts(spark, source_dir, size, slide, behavior)
    return top_n(counts, "window_end", "item_id", n)


def hot_items_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three most bought items per hour-long window, every five minutes."""
    return hot_items(spark, source_dir, behavior="buy")


def item_view_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every viewed item of every window with its rank: ``window_end, rank, item_id, cnt``."""
    return full_rank(item_view_counts(spark, source_dir), "window_end", "item_id")


def hot_items_report(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """One printable leaderboard per window: ``window_end, report``."""
    return leaderboard_reports(hot_items(spark, source_dir, n=n), "item_id", ITEM_LABEL)


def hot_categories(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed categories per window: ``window_end, rank, category_id, cnt``."""
    events = behavior_events_of(spark, source_dir)
    counts = window_counts(events, "category_id", size=ITEM_WINDOW[0], slide=ITEM_WINDOW[1],
                           where=F.col("behavior") == "pv")
    return top_n(counts, "window_end", "category_id", n)


def hot_items_per_category(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of each category per window."""
    events = behavior_events_of(spark, source_dir)
    counts = window_counts(events, ["category_id", "item_id"], size=ITEM_WINDOW[0],
                           slide=ITEM_WINDOW[1], where=F.col("behavior") == "pv")
    ranked = top_n(counts, ["window_end", "category_id"], "item_id", n)
    return ranked.select("window_end", "category_id", "rank", "item_id", "cnt")


def heavy_viewers(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` users with most views per window: ``window_end, rank, user_id, cnt``."""
    events = behavior_events_of(spark, source_dir)
    counts = window_counts(events, "user_id", size=ITEM_WINDOW[0], slide=ITEM_WINDOW[1],
                           where=F.col("behavior") == "pv")
    return top_n(counts, "window_end", "user_id", n)


def behavior_counts_per_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users per behaviour kind and window."""
    events = behavior_events_of(spark, source_dir)
    return window_distinct_counts(events, "behavior", "user_id", size=ITEM_WINDOW[0],
                                  slide=ITEM_WINDOW[1])


def item_view_counts_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views per item and fixed UTC hour: ``window_end, item_id, cnt``."""
    events = behavior_events_of(spark, source_dir)
    return tumbling_counts(events, "item_id", size="1 hour", where=F.col("behavior") == "pv")


def unique_visitors_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views and distinct viewing users per fixed UTC hour: ``window_end, views, visitors``.

    Views are first reduced to one row per hour and user, so an hour holding
    a large share of the feed is still spread over many tasks by user.
    """
    events = behavior_events_of(spark, source_dir).where(F.col("behavior") == "pv")
    return window_distinct_counts(events, [], "user_id", size="1 hour", slide="1 hour",
                                  count_name="views", distinct_name="visitors")


def item_conversion_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, carts and buys per item and fixed UTC hour, with buys per view.

    Columns ``window_end, item_id, views, carts, buys, buys_per_view``; the
    ratio is null for an hour in which the item was carted or bought but not
    viewed. Items with none of the three in an hour give no row. All three
    counts come from one partial-then-final aggregate, so a hot item costs one
    row per task before the shuffle.
    """
    events = behavior_events_of(spark, source_dir)
    kind = F.col("behavior")
    hour_us = micros("1 hour")
    end = (F.floor(F.unix_micros(F.col("ts")) / F.lit(hour_us)) + 1) * F.lit(hour_us)
    counted = (events.where(kind.isin("pv", "cart", "buy"))
               .groupBy(end.alias("_end"), "item_id")
               .agg(F.count_if(kind == "pv").alias("views"),
                    F.count_if(kind == "cart").alias("carts"),
                    F.count_if(kind == "buy").alias("buys")))
    return counted.select(
        from_micros(F.col("_end")).alias("window_end"), "item_id", "views", "carts", "buys",
        F.when(F.col("views") > 0, F.col("buys") / F.col("views")).alias("buys_per_view"))


def url_view_counts(spark: SparkSession, source_dir: str, size="60 seconds", slide="5 seconds",
                    method: str = "GET") -> DataFrame:
    """Hits per URL and sliding window: ``window_end, url, cnt``."""
    events = access_events(spark, source_dir)
    return window_counts(events, "url", size=size, slide=slide, where=F.col("method") == method)


def hot_urls(spark: SparkSession, source_dir: str, size="60 seconds", slide="5 seconds",
             n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs per window: ``window_end, rank, url, cnt``."""
    return top_n(url_view_counts(spark, source_dir, size, slide), "window_end", "url", n)


def hot_urls_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most requested URLs per six-hour window, every thirty minutes."""
    return hot_urls(spark, source_dir, size="6 hours", slide="30 minutes", n=5)


def url_view_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every requested URL of every window with its rank."""
    return full_rank(url_view_counts(spark, source_dir), "window_end", "url")


def hot_urls_report(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """One printable URL leaderboard per window: ``window_end, report``."""
    return leaderboard_reports(hot_urls(spark, source_dir, n=n), "url", URL_LABEL)


def approx_hot_items(spark: SparkSession, source_dir: str, n: int = 3,
                     error: float = 0.001) -> DataFrame:
    """Approximate top ``n`` viewed items per hour-long window, every five minutes.

    Counts never fall short and exceed the truth by at most ``error`` times
    the window's views; each window works on a bounded number of counters.
    """
    events = behavior_events_of(spark, source_dir)
    return approx_top_n(events, "item_id", n, size=ITEM_WINDOW[0], slide=ITEM_WINDOW[1],
                        where=F.col("behavior") == "pv", error=error)


def approx_hot_urls(spark: SparkSession, source_dir: str, n: int = 5,
                    error: float = 0.001) -> DataFrame:
    """Approximate top ``n`` GET URLs per 60-second window, every five seconds."""
    events = access_events(spark, source_dir)
    return approx_top_n(events, "url", n, size=URL_WINDOW[0], slide=URL_WINDOW[1],
                        where=F.col("method") == "GET", error=error)


def hot_ips(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` addresses with most requests of any method per window."""
    events = access_events(spark, source_dir)
    counts = window_counts(events, "ip", size=URL_WINDOW[0], slide=URL_WINDOW[1])
    return top_n(counts, "window_end", "ip", n)


def url_hits_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per method, URL and window: ``window_end, method, url, cnt``."""
    events = access_events(spark, source_dir)
    return window_counts(events, ["method", "url"], size=URL_WINDOW[0], slide=URL_WINDOW[1])


def url_hits_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits per URL and fixed UTC hour: ``window_end, url, cnt``."""
    events = access_events(spark, source_dir)
    return tumbling_counts(events, "url", size="1 hour", where=F.col("method") == "GET")


def login_fail_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failed logins per user and 60 s window every 5 s: ``window_end, user_id, fails``."""
    logins = login_rows(spark, source_dir, "user_id")
    return window_counts(logins, "user_id", size=URL_WINDOW[0], slide=URL_WINDOW[1],
                         where=F.col("event_type") == "fail", count_name="fails")


def hot_failing_users(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` accounts with most failed logins per window."""
    return top_n(login_fail_counts(spark, source_dir), "window_end", "user_id", n,
                 count_col="fails")


def _sql():
    from tidemark.plans.reference_sql import ranked_sql, report_sql, window_counts_sql
    from tidemark.sources.access_log import ACCESS_PARSED_SQL
    from tidemark.sources.behavior import BEHAVIOR_PARSED_SQL
    from tidemark.sources.typed_events import LOGIN_VALID_SQL
    hour, five_min, minute, five_s = 3_600_000_000, 300_000_000, 60_000_000, 5_000_000
    views = window_counts_sql(BEHAVIOR_PARSED_SQL, "behavior_events", ["item_id"],
                              "behavior = 'pv'", hour, five_min)
    buys = window_counts_sql(BEHAVIOR_PARSED_SQL, "behavior_events", ["item_id"],
                             "behavior = 'buy'", hour, five_min)
    cats = window_counts_sql(BEHAVIOR_PARSED_SQL, "behavior_events", ["category_id"],
                             "behavior = 'pv'", hour, five_min)
    cat_items = window_counts_sql(BEHAVIOR_PARSED_SQL, "behavior_events",
                                  ["category_id", "item_id"], "behavior = 'pv'", hour, five_min)
    users = window_counts_sql(BEHAVIOR_PARSED_SQL, "behavior_events", ["user_id"],
                              "behavior = 'pv'", hour, five_min)
    hits = window_counts_sql(ACCESS_PARSED_SQL, "access_events", ["url"], "method = 'GET'",
                             minute, five_s)
    wide = window_counts_sql(ACCESS_PARSED_SQL, "access_events", ["url"], "method = 'GET'",
                             6 * hour, 6 * five_min)
    ips = window_counts_sql(ACCESS_PARSED_SQL, "access_events", ["ip"], "true", minute, five_s)
    by_method = window_counts_sql(ACCESS_PARSED_SQL, "access_events", ["method", "url"], "true",
                                  minute, five_s)
    fails = window_counts_sql(LOGIN_VALID_SQL, "login_valid", ["user_id"],
                              "event_type = 'fail'", minute, five_s, "fails",
                              "event_time * 1000000")
    hot_items_sql = ranked_sql(views, ["window_end"], ["item_id"], 3)
    hot_urls_sql = ranked_sql(hits, ["window_end"], ["url"], 5)
    return {
        "item_view_counts": views,
        "hot_items": hot_items_sql,
        "hot_items_bought": ranked_sql(buys, ["window_end"], ["item_id"], 3),
        "item_view_ranks": ranked_sql(views, ["window_end"], ["item_id"], None),
        "hot_items_report": report_sql(hot_items_sql, "item_id", "商品ID="),
        "hot_categories": ranked_sql(cats, ["window_end"], ["category_id"], 3),
        "hot_items_per_category": ranked_sql(
            cat_items, ["window_end", "category_id"], ["item_id"], 3,
            out_cols=["window_end", "category_id", "rank", "item_id", "cnt"]),
        "heavy_viewers": ranked_sql(users, ["window_end"], ["user_id"], 5),
        "behavior_counts_per_window": f"""WITH {BEHAVIOR_PARSED_SQL},
fanned AS (SELECT behavior, user_id,
  (CAST(floor(epoch_us(ts) / {five_min}) AS BIGINT) + i) * {five_min} AS end_us
  FROM behavior_events, range(1, 13) r(i))
SELECT make_timestamp(end_us) AS window_end, behavior, count(*) AS events,
       count(DISTINCT user_id) AS users FROM fanned GROUP BY end_us, behavior""",
        "item_view_counts_hourly": f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT make_timestamp((CAST(floor(epoch_us(ts) / {hour}) AS BIGINT) + 1) * {hour}) AS window_end,
       item_id, count(*) AS cnt
FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL""",
        "unique_visitors_hourly": f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT make_timestamp((CAST(floor(epoch_us(ts) / {hour}) AS BIGINT) + 1) * {hour}) AS window_end,
       count(*) AS views, count(DISTINCT user_id) AS visitors
FROM behavior_events WHERE behavior = 'pv' GROUP BY ALL""",
        "item_conversion_hourly": f"""WITH {BEHAVIOR_PARSED_SQL}
SELECT make_timestamp((CAST(floor(epoch_us(ts) / {hour}) AS BIGINT) + 1) * {hour}) AS window_end,
       item_id, count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       CASE WHEN views > 0 THEN buys / views END AS buys_per_view
FROM behavior_events WHERE behavior IN ('pv', 'cart', 'buy') GROUP BY 1, 2""",
        "url_view_counts": hits,
        "hot_urls": hot_urls_sql,
        "hot_urls_wide": ranked_sql(wide, ["window_end"], ["url"], 5),
        "url_view_ranks": ranked_sql(hits, ["window_end"], ["url"], None),
        "hot_urls_report": report_sql(hot_urls_sql, "url", "访问的="),
        "hot_ips": ranked_sql(ips, ["window_end"], ["ip"], 5),
        "url_hits_by_method": by_method,
        "url_hits_hourly": f"""WITH {ACCESS_PARSED_SQL}
SELECT make_timestamp((CAST(floor(epoch_us(ts) / {hour}) AS BIGINT) + 1) * {hour}) AS window_end,
       url, count(*) AS cnt
FROM access_events WHERE method = 'GET' GROUP BY ALL""",
        "login_fail_counts": fails,
        "hot_failing_users": ranked_sql(fails, ["window_end"], ["user_id"], 5, "fails"),
    }


_REFERENCE = _sql()

# Reference SQL (DuckDB), one statement per job of this module.
ITEM_VIEW_COUNTS_SQL = _REFERENCE["item_view_counts"]
HOT_ITEMS_SQL = _REFERENCE["hot_items"]
HOT_ITEMS_BOUGHT_SQL = _REFERENCE["hot_items_bought"]
ITEM_VIEW_RANKS_SQL = _REFERENCE["item_view_ranks"]
HOT_ITEMS_REPORT_SQL = _REFERENCE["hot_items_report"]
HOT_CATEGORIES_SQL = _REFERENCE["hot_categories"]
HOT_ITEMS_PER_CATEGORY_SQL = _REFERENCE["hot_items_per_category"]
HEAVY_VIEWERS_SQL = _REFERENCE["heavy_viewers"]
BEHAVIOR_COUNTS_PER_WINDOW_SQL = _REFERENCE["behavior_counts_per_window"]
ITEM_VIEW_COUNTS_HOURLY_SQL = _REFERENCE["item_view_counts_hourly"]
UNIQUE_VISITORS_HOURLY_SQL = _REFERENCE["unique_visitors_hourly"]
ITEM_CONVERSION_HOURLY_SQL = _REFERENCE["item_conversion_hourly"]
URL_VIEW_COUNTS_SQL = _REFERENCE["url_view_counts"]
HOT_URLS_SQL = _REFERENCE["hot_urls"]
HOT_URLS_WIDE_SQL = _REFERENCE["hot_urls_wide"]
URL_VIEW_RANKS_SQL = _REFERENCE["url_view_ranks"]
HOT_URLS_REPORT_SQL = _REFERENCE["hot_urls_report"]
HOT_IPS_SQL = _REFERENCE["hot_ips"]
URL_HITS_BY_METHOD_SQL = _REFERENCE["url_hits_by_method"]
URL_HITS_HOURLY_SQL = _REFERENCE["url_hits_hourly"]
LOGIN_FAIL_COUNTS_SQL = _REFERENCE["login_fail_counts"]
HOT_FAILING_USERS_SQL = _REFERENCE["hot_failing_users"]
