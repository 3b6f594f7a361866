"""Fraud review across the login and behaviour feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.earlier import with_latest_before
from tidemark.plans.ingest import behavior_events_of
from tidemark.plans.logins import FAIL_THEN_SUCCESS_LOGINS_SQL, fail_then_success_logins
from tidemark.sources.behavior import BEHAVIOR_PARSED_SQL

#: Seconds after a suspicious login in which purchases are suspicious too.
REACH = 86_400


def purchases_after_guessed_login(spark: SparkSession, source_dir: str, within: int = REACH,
                                  bucket: int = 3600) -> DataFrame:
    """Purchases less than ``within`` seconds after a login that looks like a guessed password.

    Such a login succeeds right after a failure of the same account. Each purchase comes
    once, with its account's latest such login at the same second or earlier.
    ``bucket`` is the stretch of time, in seconds, that one task takes of an account.
    """
    guessed = fail_then_success_logins(spark, source_dir).select(
        "user_id", F.col("event_time").alias("second"), F.lit(0).alias("side"), F.col("event_id").alias("number"),
        F.struct(F.col("event_id").alias("login_event_id"), F.col("event_time").alias("login_time"),
                 F.col("ip").alias("login_ip"), "fail_ip").alias("login"))
    bought = behavior_events_of(spark, source_dir).where(F.col("behavior") == "buy").select(
        "user_id", F.unix_seconds("ts").alias("second"), F.lit(1).alias("side"), F.col("line_no").alias("number"),
        F.struct("line_no", "item_id", "ts").alias("purchase"))
    both = guessed.unionByName(bought, allowMissingColumns=True)
    found = with_latest_before(both, ["user_id"], ["second", "side", "number"], F.col("login"), within - 1, bucket, "before")
    return (found.where(F.col("purchase").isNotNull() & F.col("before").isNotNull())
            .select("purchase.line_no", "user_id", "purchase.item_id", "purchase.ts", "before.*"))


# Reference SQL (DuckDB): suspicious purchases with the latest login before each.
PURCHASES_AFTER_GUESSED_LOGIN_SQL = f"""WITH {BEHAVIOR_PARSED_SQL},
guessed AS ({FAIL_THEN_SUCCESS_LOGINS_SQL}),
pairs AS (
  SELECT e.line_no, e.user_id, e.item_id, e.ts, g.event_id AS login_event_id, g.event_time AS login_time,
         g.ip AS login_ip, g.fail_ip,
         row_number() OVER (PARTITION BY e.line_no ORDER BY g.event_time DESC, g.event_id DESC) AS n
  FROM behavior_events e JOIN guessed g
    ON e.user_id = g.user_id AND epoch(e.ts) - g.event_time >= 0 AND epoch(e.ts) - g.event_time < {REACH}
  WHERE e.behavior = 'buy'
)
SELECT * EXCLUDE (n) FROM pairs WHERE n = 1
"""
