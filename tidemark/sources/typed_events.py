"""Typed login and order events: validation for ingest, and the rows detectors work on.

Rows keep every input column verbatim (event types are judged later by the
jobs, case variants included) and gain ``ts``, the event time as a timestamp.
Redelivered copies are all kept, because the detectors count every record.

Ingest accepts event times from 1970 to the year 9999 and quarantines the rest.
Detectors compare event times as numbers, so they take every row that has its
key and any event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parsing import epoch_in_range, epoch_timestamp

LOGIN_COLUMNS = ["event_id", "user_id", "ip", "event_type", "event_time"]
ORDER_COLUMNS = ["event_id", "order_id", "event_type", "event_time"]


def _reason(key: str) -> F.Column:
    return (F.when(F.col(key).isNull(), F.lit(f"null_{key}"))
            .when(F.col("event_time").isNull(), F.lit("null_event_time"))
            .when(~epoch_in_range(F.col("event_time")), F.lit("event_time_out_of_range")))


def validate_events(events: DataFrame, key: str) -> DataFrame:
    """All rows with ``ts`` (null when invalid) and ``reason`` (null when valid)."""
    reason = _reason(key)
    return events.select(
        *events.columns,
        F.when(reason.isNull(), F.timestamp_seconds("event_time")).alias("ts"),
        reason.alias("reason"))


def clean(validated: DataFrame) -> DataFrame:
    """The usable rows, with ``ts``."""
    return validated.where(F.col("reason").isNull()).drop("reason")


def quarantine(validated: DataFrame) -> DataFrame:
    """The unusable rows with their ``reason``."""
    return validated.where(F.col("reason").isNotNull()).drop("ts")


def keyed_events(events: DataFrame, key: str) -> DataFrame:
    """Rows with a non-null ``key`` and event time; ``ts`` is null outside the years 1 to 9999."""
    return (events.where(F.col(key).isNotNull() & F.col("event_time").isNotNull())
            .withColumn("ts", epoch_timestamp(F.col("event_time"))))


def login_events(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Login events that detectors keyed by ``key`` work on, with ``ts``."""
    return keyed_events(events, key).select(*LOGIN_COLUMNS, "ts")


def order_events(events: DataFrame) -> DataFrame:
    """Order events that the order jobs work on, with ``ts``."""
    return keyed_events(events, "order_id").select(*ORDER_COLUMNS, "ts")


# Reference SQL (DuckDB) fragments: login and order rows of the detectors, as common
# table expressions named ``login_valid`` and ``order_valid``.
LOGIN_VALID_SQL = """
login_valid AS (
  SELECT event_id, user_id, ip, event_type, event_time, CASE WHEN event_time BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(event_time * 1000000) END AS ts
  FROM login_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
"""

ORDER_VALID_SQL = """
order_valid AS (
  SELECT event_id, order_id, event_type, event_time, CASE WHEN event_time BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(event_time * 1000000) END AS ts
  FROM order_events
  WHERE order_id IS NOT NULL AND event_time IS NOT NULL
)
"""

# Reference SQL (DuckDB): the clean tables of login and order validation.
LOGIN_EVENTS_INGEST_SQL = "WITH " + LOGIN_VALID_SQL + " SELECT * FROM login_valid WHERE event_time BETWEEN 0 AND 253402300799"
ORDER_EVENTS_INGEST_SQL = "WITH " + ORDER_VALID_SQL + " SELECT * FROM order_valid WHERE event_time BETWEEN 0 AND 253402300799"
