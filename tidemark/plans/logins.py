"""Failed-login detectors.

Failures are rows whose ``event_type`` is exactly ``fail`` and successes
exactly ``success``; other spellings and nulls are neither. Rows without a key
or event time are ignored, and redelivered copies count as separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import epoch_timestamp
from tidemark.functions.text import login_event_text, match_tuple_text
from tidemark.functions.timecols import utc_date
from tidemark.operators.live_timers import live_bursts
from tidemark.operators.sequences import adjacent_pairs, bursts, first_per_key
from tidemark.plans.ingest import login_rows

def is_fail():
    """Failed login: event type exactly ``fail``."""
    return F.col("event_type") == "fail"


def is_success():
    """Successful login: event type exactly ``success``."""
    return F.col("event_type") == "success"


def consecutive_failures_of(logins: DataFrame, key: str = "user_id", within: int = 2) -> DataFrame:
    """Second failures directly after a failure of the same key less than ``within`` s before."""
    return adjacent_pairs(logins, key, is_fail(), is_fail(), within)


def consecutive_login_failures(spark: SparkSession, source_dir: str, within: int = 2) -> DataFrame:
    """Two adjacent failures of one user less than ``within`` s apart: the second one."""
    found = consecutive_failures_of(login_rows(spark, source_dir), "user_id", within)
    return found.select("user_id", "ip", "event_time", "event_id")


def consecutive_login_failures_by_ip(spark: SparkSession, source_dir: str,
                                     within: int = 2) -> DataFrame:
    """Two adjacent failures from one address less than ``within`` s apart: the second one."""
    found = consecutive_failures_of(login_rows(spark, source_dir, "ip"), "ip", within)
    return found.select("ip", "user_id", "event_time", "event_id")


def fail_then_success_logins(spark: SparkSession, source_dir: str, within: int = 2) -> DataFrame:
    """A success directly after a failure of the same user less than ``within`` s before."""
    found = adjacent_pairs(login_rows(spark, source_dir), "user_id", is_fail(), is_success(), within,
                           carry=["ip"])
    return found.select("user_id", "event_id", "ip", F.col("prev_ip").alias("fail_ip"),
                        "event_time")


def fail_bursts_of(logins: DataFrame, key: str = "user_id", gap: int = 2) -> DataFrame:
    """First failure of every burst of two or more failures of one key."""
    return bursts(logins, key, is_fail(), gap)


def login_fail_bursts(spark: SparkSession, source_dir: str, gap: int = 2) -> DataFrame:
    """Burst alerts per user, each failure opening a ``gap``-second timer."""
    found = fail_bursts_of(login_rows(spark, source_dir), "user_id", gap)
    return found.select("event_id", "user_id", "ip", "event_type", "event_time")


def login_fail_bursts_by_ip(spark: SparkSession, source_dir: str, gap: int = 2) -> DataFrame:
    """Burst alerts per client address."""
    found = fail_bursts_of(login_rows(spark, source_dir, "ip"), "ip", gap)
    return found.select("event_id", "ip", "user_id", "event_type", "event_time")


def login_fail_bursts_bounded(spark: SparkSession, source_dir: str) -> DataFrame:
    """First failure of every user with two or more failures, however far apart.

    This is what the timer job prints when every event of a bounded input is
    buffered before the first timer fires.
    """
    found = first_per_key(login_rows(spark, source_dir), "user_id", is_fail())
    return found.select("user_id", "event_id", "ip", "event_type", "event_time")


def login_fail_bursts_live(spark: SparkSession, source_dir: str, gap: int = 2) -> DataFrame:
    """Burst alerts per user with the timing of a live feed.

    Rows arrive in ``event_id`` order and every usable row, failed or not and
    of any user, moves the watermark after it is buffered; a failure's timer
    ``gap`` seconds on fires once a row later than that has arrived.
    """
    found = live_bursts(login_rows(spark, source_dir), "user_id", is_fail(), gap)
    return found.select("event_id", "user_id", "ip", "event_type", "event_time")


def login_fail_bursts_text(spark: SparkSession, source_dir: str, gap: int = 2) -> DataFrame:
    """Burst alerts as record texts: ``event_id, alert``."""
    found = login_fail_bursts(spark, source_dir, gap)
    return found.select("event_id", login_event_text(
        F.col("user_id"), F.col("ip"), F.col("event_type"), F.col("event_time")).alias("alert"))


def consecutive_login_failures_text(spark: SparkSession, source_dir: str,
                                    within: int = 2) -> DataFrame:
    """Consecutive-failure matches as tuple texts: ``event_id, match``."""
    found = consecutive_login_failures(spark, source_dir, within)
    return found.select("event_id", match_tuple_text(
        F.col("user_id"), F.col("ip"), F.col("event_time")).alias("match"))


def login_alerts_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Burst and consecutive-failure alerts per account and UTC day."""
    logins = login_rows(spark, source_dir)
    burst = fail_bursts_of(logins).select("user_id", "event_time", F.lit(1).alias("_b"),
                                          F.lit(0).alias("_c"))
    consecutive = consecutive_failures_of(logins).select(
        "user_id", "event_time", F.lit(0).alias("_b"), F.lit(1).alias("_c"))
    alerts = burst.unionByName(consecutive)
    day = utc_date(epoch_timestamp(F.col("event_time")))
    return alerts.groupBy("user_id", day.alias("day")).agg(
        F.sum("_b").cast("bigint").alias("bursts"),
        F.sum("_c").cast("bigint").alias("consecutive"))


def _sql():
    from tidemark.sources.typed_events import LOGIN_VALID_SQL
    ip_valid = LOGIN_VALID_SQL.replace("login_valid", "ip_valid").replace(
        "user_id IS NOT NULL", "ip IS NOT NULL")

    def consecutive(cte, name, key, cols):
        return f"""WITH {cte},
ordered AS (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(event_time) OVER w AS prev_time,
         lag(ip) OVER w AS prev_ip
  FROM {name} WINDOW w AS (PARTITION BY {key} ORDER BY event_time, event_id)
)
SELECT {cols} FROM ordered
WHERE event_type = 'fail' AND prev_type = 'fail' AND event_time - prev_time < 2"""

    def burst(cte, name, key, cols):
        return f"""WITH {cte},
fails AS (SELECT * FROM {name} WHERE event_type = 'fail'),
drained AS (
  SELECT *, min(event_time) OVER (PARTITION BY {key} ORDER BY event_time
                                  RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) + 2 AS drain
  FROM fails
),
firsts AS (
  SELECT {key}, drain, count(*) AS n,
         arg_min(event_id, (event_time, event_id)) AS event_id
  FROM drained GROUP BY {key}, drain
)
SELECT DISTINCT {cols} FROM firsts JOIN fails USING ({key}, event_id) WHERE n >= 2"""

    login_cons = consecutive(LOGIN_VALID_SQL, "login_valid", "user_id",
                             "user_id, ip, event_time, event_id")
    login_burst = burst(LOGIN_VALID_SQL, "login_valid", "user_id",
                        "event_id, user_id, ip, event_type, event_time")
    return {
        "consecutive_login_failures": login_cons,
        "consecutive_login_failures_by_ip": consecutive(
            ip_valid, "ip_valid", "ip", "ip, user_id, event_time, event_id"),
        "fail_then_success_logins": f"""WITH {LOGIN_VALID_SQL},
ordered AS (
  SELECT *, lag(event_type) OVER w AS prev_type, lag(event_time) OVER w AS prev_time,
         lag(ip) OVER w AS prev_ip
  FROM login_valid WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
)
SELECT user_id, event_id, ip, prev_ip AS fail_ip, event_time FROM ordered
WHERE event_type = 'success' AND prev_type = 'fail' AND event_time - prev_time < 2""",
        "login_fail_bursts": login_burst,
        "login_fail_bursts_by_ip": burst(ip_valid, "ip_valid", "ip",
                                         "event_id, ip, user_id, event_type, event_time"),
        "login_fail_bursts_bounded": f"""WITH {LOGIN_VALID_SQL},
fails AS (SELECT * FROM login_valid WHERE event_type = 'fail'),
firsts AS (SELECT user_id, count(*) AS n, arg_min(event_id, (event_time, event_id)) AS event_id
           FROM fails GROUP BY user_id)
SELECT DISTINCT user_id, event_id, ip, event_type, event_time
FROM firsts JOIN fails USING (user_id, event_id) WHERE n >= 2""",
        "login_fail_bursts_text": f"""SELECT event_id, 'LoginEvent(' || user_id || ',' || coalesce(ip, 'null')
  || ',' || event_type || ',' || event_time || ')' AS alert FROM ({login_burst}) b""",
        "consecutive_login_failures_text": f"""SELECT event_id, '(' || user_id || ','
  || coalesce(ip, 'null') || ',' || event_time || ')' AS match FROM ({login_cons}) c""",
        "login_alerts_per_day": f"""WITH alerts AS (
  SELECT user_id, event_time, 1 AS b, 0 AS c FROM ({login_burst}) x
  UNION ALL SELECT user_id, event_time, 0, 1 FROM ({login_cons}) y
)
SELECT user_id, CAST(make_timestamp(event_time * 1000000) AS DATE) AS day,
       sum(b) AS bursts, sum(c) AS consecutive FROM alerts GROUP BY ALL""",
    }


_REFERENCE = _sql()

# Reference SQL (DuckDB), one statement per job of this module.
CONSECUTIVE_LOGIN_FAILURES_SQL = _REFERENCE["consecutive_login_failures"]
CONSECUTIVE_LOGIN_FAILURES_BY_IP_SQL = _REFERENCE["consecutive_login_failures_by_ip"]
FAIL_THEN_SUCCESS_LOGINS_SQL = _REFERENCE["fail_then_success_logins"]
LOGIN_FAIL_BURSTS_SQL = _REFERENCE["login_fail_bursts"]
LOGIN_FAIL_BURSTS_BY_IP_SQL = _REFERENCE["login_fail_bursts_by_ip"]
LOGIN_FAIL_BURSTS_BOUNDED_SQL = _REFERENCE["login_fail_bursts_bounded"]
LOGIN_FAIL_BURSTS_TEXT_SQL = _REFERENCE["login_fail_bursts_text"]
CONSECUTIVE_LOGIN_FAILURES_TEXT_SQL = _REFERENCE["consecutive_login_failures_text"]
LOGIN_ALERTS_PER_DAY_SQL = _REFERENCE["login_alerts_per_day"]
