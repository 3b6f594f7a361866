"""Jobs that write leaderboards, alerts and order outcomes to a results table or text files.

Each replaces what ``output_path`` held. Text outputs have one record per row;
leaderboard records span several lines.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tidemark.plans import leaderboards, logins, orders
from tidemark.sources.sinks import write_table, write_text


def write_hot_items(spark: SparkSession, source_dir: str, output_path: str, n: int = 3) -> None:
    """The ``n`` most viewed items of each window, as a table."""
    write_table(leaderboards.hot_items(spark, source_dir, n=n), output_path)


def write_hot_urls(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """The most requested URLs of each window, as a table."""
    write_table(leaderboards.hot_urls(spark, source_dir), output_path)


def write_login_fail_bursts(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Alerts on bursts of failed logins, as a table."""
    write_table(logins.login_fail_bursts(spark, source_dir), output_path)


def write_consecutive_login_failures(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Alerts on adjacent failed logins, as a table."""
    write_table(logins.consecutive_login_failures(spark, source_dir), output_path)


def write_order_outcomes(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Whether each order was paid in time, as a table."""
    write_table(orders.order_outcomes(spark, source_dir), output_path)


def write_hot_items_report(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Printable leaderboards of items, as text."""
    write_text(leaderboards.hot_items_report(spark, source_dir), "report", output_path)


def write_hot_urls_report(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Printable leaderboards of URLs, as text."""
    write_text(leaderboards.hot_urls_report(spark, source_dir), "report", output_path)


def write_login_fail_bursts_text(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Printable alerts on bursts of failed logins, as text."""
    write_text(logins.login_fail_bursts_text(spark, source_dir), "alert", output_path)


def write_consecutive_login_failures_text(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Printable alerts on adjacent failed logins, as text."""
    write_text(logins.consecutive_login_failures_text(spark, source_dir), "match", output_path)


def write_orders_paid_text(spark: SparkSession, source_dir: str, output_path: str) -> None:
    """Printable results of orders paid in time, as text."""
    write_text(orders.orders_paid_text(spark, source_dir), "result", output_path)
