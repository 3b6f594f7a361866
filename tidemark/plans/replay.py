"""Batch replays of the feeds in arrival order, as the streaming jobs would count them.

The behaviour job allows no disorder (a window closes once any later-arriving
row passes its end); the access-log job allows one second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.lateness import late_events, replay_window_counts
from tidemark.plans.ingest import access_events, behavior_events_of
from tidemark.sources.sinks import stored

def is_view():
    """Item view: behaviour exactly ``pv``."""
    return F.col("behavior") == "pv"


def is_hit():
    """Page hit: method exactly ``GET``."""
    return F.col("method") == "GET"


def _behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted behaviour rows, parsed once."""
    return stored(behavior_events_of(spark, source_dir).select("line_no", "item_id", "behavior", "ts"), "replay")


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted requests, parsed once."""
    return stored(access_events(spark, source_dir).select("line_no", "url", "method", "ts"), "replay")


def item_counts_late_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item views per hour-long window every 5 minutes, dropping views late for a window."""
    return replay_window_counts(_behavior(spark, source_dir), ["item_id"], "line_no",
                                size="1 hour", slide="5 minutes", delay=0, where=is_view())


def url_counts_late_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """GET hits per 60 s window every 5 s with 1 s of allowed disorder, dropping late hits."""
    return replay_window_counts(_requests(spark, source_dir), ["url"], "line_no",
                                size="60 seconds", slide="5 seconds", delay="1 second", where=is_hit())


def late_behavior_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views that missed some of their windows, with how many."""
    found = late_events(_behavior(spark, source_dir), "line_no", size="1 hour",
                        slide="5 minutes", delay=0, where=is_view())
    return found.select("line_no", "item_id", "ts", "max_seen", "missed_windows")


def late_access_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """GET hits that missed some of their windows beyond 1 s of disorder, with how many."""
    found = late_events(_requests(spark, source_dir), "line_no", size="60 seconds",
                        slide="5 seconds", delay="1 second", where=is_hit())
    return found.select("line_no", "url", "ts", "max_seen", "missed_windows")


def _sql():
    from tidemark.sources.access_log import ACCESS_PARSED_SQL
    from tidemark.sources.behavior import BEHAVIOR_PARSED_SQL

    def seen(cte, events):
        return f"""WITH {cte},
seen AS (
  SELECT *, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM {events}
)"""

    def counts(cte, events, key, where, size_us, slide_us, delay_us):
        return seen(cte, events) + f""",
fanned AS (
  SELECT {key}, (CAST(floor(t / {slide_us}) AS BIGINT) + i) * {slide_us} AS end_us, m
  FROM seen, range(1, {size_us // slide_us + 1}) r(i) WHERE {where}
)
SELECT make_timestamp(end_us) AS window_end, {key}, count(*) AS cnt FROM fanned
WHERE m IS NULL OR end_us + {delay_us} > m GROUP BY end_us, {key}"""

    def late(cte, events, key, where, size_us, slide_us, delay_us):
        return seen(cte, events) + f""",
fanned AS (
  SELECT line_no, {key}, ts, m, (CAST(floor(t / {slide_us}) AS BIGINT) + i) * {slide_us} AS end_us
  FROM seen, range(1, {size_us // slide_us + 1}) r(i) WHERE {where}
)
SELECT line_no, {key}, ts, make_timestamp(m) AS max_seen,
       CAST(count(*) AS INTEGER) AS missed_windows
FROM fanned WHERE end_us + {delay_us} <= m GROUP BY line_no, {key}, ts, m"""

    hour, five_min, minute, five_s, sec = 3_600_000_000, 300_000_000, 60_000_000, 5_000_000, 1_000_000
    return {
        "item_counts_late_replay": counts(BEHAVIOR_PARSED_SQL, "behavior_events", "item_id",
                                          "behavior = 'pv'", hour, five_min, 0),
        "url_counts_late_replay": counts(ACCESS_PARSED_SQL, "access_events", "url",
                                         "method = 'GET'", minute, five_s, sec),
        "late_behavior_events": late(BEHAVIOR_PARSED_SQL, "behavior_events", "item_id",
                                     "behavior = 'pv'", hour, five_min, 0),
        "late_access_events": late(ACCESS_PARSED_SQL, "access_events", "url",
                                   "method = 'GET'", minute, five_s, sec),
    }


_REFERENCE = _sql()

# Reference SQL (DuckDB), one statement per job of this module.
ITEM_COUNTS_LATE_REPLAY_SQL = _REFERENCE["item_counts_late_replay"]
URL_COUNTS_LATE_REPLAY_SQL = _REFERENCE["url_counts_late_replay"]
LATE_BEHAVIOR_EVENTS_SQL = _REFERENCE["late_behavior_events"]
LATE_ACCESS_EVENTS_SQL = _REFERENCE["late_access_events"]
