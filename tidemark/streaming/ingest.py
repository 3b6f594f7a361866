"""Continuous ingest: raw feeds into typed tables and quarantines, exactly once.

Each output is a Parquet file sink with its own checkpoint. The file sink
records every committed micro-batch in its log, so after a stop the query
resumes from the saved source offsets and a batch repeated after a failure
replaces, rather than duplicates, its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir
from tidemark.sources import access_log, behavior, typed_events
from tidemark.sources.tables import read_stream_table


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(path)


def start_ingest_stream(spark: SparkSession, source_dir: str, kind: str, output_path: str,
                        quarantine_path: str, checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list:
    """Start the accepted-rows and quarantine queries of one feed; returns both queries.

    ``kind`` is ``behavior_lines``, ``access_log_lines``, ``login_events`` or
    ``order_events``. With ``available_now`` the queries stop once everything
    present has been processed; otherwise they keep polling for new files.
    """
    stream = read_stream_table(spark, source_dir, kind, max_files_per_trigger)
    if kind == "behavior_lines":
        parsed = behavior.parse_behavior_lines(stream)
        good, bad = behavior.accepted(parsed), behavior.rejected(parsed)
    elif kind == "access_log_lines":
        parsed = access_log.parse_access_log_lines(stream)
        good, bad = access_log.accepted(parsed), access_log.rejected(parsed)
    else:
        key = {"login_events": "user_id", "order_events": "order_id"}[kind]
        validated = typed_events.validate_events(stream, key)
        good, bad = typed_events.clean(validated), typed_events.quarantine(validated)
    return [_sink(good, output_path, f"{checkpoint_dir}/accepted", available_now),
            _sink(bad, quarantine_path, f"{checkpoint_dir}/quarantine", available_now)]


def run_ingest_stream(spark: SparkSession, source_dir: str, kind: str, out: str) -> DataFrame:
    """Run one feed's ingest stream until caught up; read the typed table back."""
    for query in start_ingest_stream(spark, source_dir, kind, f"{out}/events",
                                     f"{out}/quarantine", f"{out}/checkpoints"):
        query.awaitTermination()
    return spark.read.parquet(f"{out}/events")


def behavior_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour lines ingested as a stream into the shared folder, read back."""
    out = run_dir(spark, "behavior_ingest_stream")
    return run_ingest_stream(spark, source_dir, "behavior_lines", out).select(
        *behavior.BEHAVIOR_COLUMNS)


def access_log_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Access-log lines ingested as a stream into the shared folder, read back."""
    out = run_dir(spark, "access_log_ingest_stream")
    return run_ingest_stream(spark, source_dir, "access_log_lines", out).select(
        *access_log.ACCESS_COLUMNS)


def login_events_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Login events validated as a stream into the shared folder, read back."""
    out = run_dir(spark, "login_events_ingest_stream")
    return run_ingest_stream(spark, source_dir, "login_events", out).select(
        *typed_events.LOGIN_COLUMNS, "ts")


def order_events_ingest_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order events validated as a stream into the shared folder, read back."""
    out = run_dir(spark, "order_events_ingest_stream")
    return run_ingest_stream(spark, source_dir, "order_events", out).select(
        *typed_events.ORDER_COLUMNS, "ts")
