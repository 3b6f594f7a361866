"""Ingest jobs: raw lines and typed events into clean tables and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir
from tidemark.sources import access_log, behavior, typed_events
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_lines, read_table


def behavior_events_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted, typed behaviour events of a source folder."""
    return behavior.accepted(behavior.parse_behavior_lines(
        read_table(spark, source_dir, "behavior_lines")))


def access_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted, typed request events of a source folder."""
    return access_log.accepted(access_log.parse_access_log_lines(
        read_table(spark, source_dir, "access_log_lines")))


def login_rows(spark: SparkSession, source_dir: str, key: str = "user_id") -> DataFrame:
    """Login events with a non-null ``key`` and event time, with ``ts``."""
    return typed_events.login_events(read_table(spark, source_dir, "login_events"), key)


def order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order events with an order id and an event time, with ``ts``."""
    return typed_events.order_events(read_table(spark, source_dir, "order_events"))


def run_behavior_ingest(spark: SparkSession, input_path: str, output_path: str,
                        quarantine_path: str, on_error: str = "keep",
                        input_format: str = "parquet") -> None:
    """Parse a behaviour export into a typed table and a quarantine.

    With ``on_error="fail"`` the job stops at the first bad line; ``drop``
    writes no quarantine; ``keep`` writes rejected lines with their reason.
    ``input_format="text"`` reads plain text files instead of a lines table.
    """
    lines = read_lines(spark, input_path, input_format)
    if on_error == "fail":
        write_table(behavior.behavior_events(lines, "fail"), output_path)
        return
    parsed = behavior.parse_behavior_lines(lines)
    write_table(behavior.accepted(parsed), output_path)
    if on_error == "keep":
        write_table(behavior.rejected(parsed), quarantine_path)


def run_access_log_ingest(spark: SparkSession, input_path: str, output_path: str,
                          quarantine_path: str, on_error: str = "keep",
                        input_format: str = "parquet") -> None:
    """Parse an access log into a typed table and a quarantine."""
    lines = read_lines(spark, input_path, input_format)
    if on_error == "fail":
        write_table(access_log.access_log_events(lines, "fail"), output_path)
        return
    parsed = access_log.parse_access_log_lines(lines)
    write_table(access_log.accepted(parsed), output_path)
    if on_error == "keep":
        write_table(access_log.rejected(parsed), quarantine_path)


def run_events_ingest(spark: SparkSession, input_path: str, output_path: str,
                      quarantine_path: str, kind: str) -> None:
    """Validate login or order events into a clean table and a quarantine."""
    from tidemark.sources.tables import SCHEMAS
    key = {"login_events": "user_id", "order_events": "order_id"}[kind]
    events = spark.read.schema(SCHEMAS[kind]).parquet(input_path)
    validated = typed_events.validate_events(events, key)
    write_table(typed_events.clean(validated), output_path)
    write_table(typed_events.quarantine(validated), quarantine_path)


def behavior_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run behaviour ingest into the shared folder and read the typed table back."""
    out = run_dir(spark, "behavior_ingest")
    run_behavior_ingest(spark, f"{source_dir}/behavior_lines.parquet", f"{out}/events",
                        f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events")


def access_log_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run access-log ingest into the shared folder and read the typed table back."""
    out = run_dir(spark, "access_log_ingest")
    run_access_log_ingest(spark, f"{source_dir}/access_log_lines.parquet", f"{out}/events",
                          f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events")


def login_events_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run login validation into the shared folder and read the clean table back."""
    out = run_dir(spark, "login_events_ingest")
    run_events_ingest(spark, f"{source_dir}/login_events.parquet", f"{out}/events",
                      f"{out}/quarantine", "login_events")
    return spark.read.parquet(f"{out}/events")


def order_events_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run order validation into the shared folder and read the clean table back."""
    out = run_dir(spark, "order_events_ingest")
    run_events_ingest(spark, f"{source_dir}/order_events.parquet", f"{out}/events",
                      f"{out}/quarantine", "order_events")
    return spark.read.parquet(f"{out}/events")


def behavior_rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected behaviour lines per class: ``reason, lines, first_line_no``."""
    return behavior.reject_summary(behavior.parse_behavior_lines(
        read_table(spark, source_dir, "behavior_lines")))


def access_log_rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected access-log lines per class: ``reason, lines, first_line_no``."""
    return access_log.reject_summary(access_log.parse_access_log_lines(
        read_table(spark, source_dir, "access_log_lines")))
