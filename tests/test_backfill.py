"""Day-range backfill of the hot items table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows_of_duckdb, rows_of_spark, write_source
from tidemark.functions.timecols import window_day
from tidemark.plans import backfill
from tidemark.plans.ingest import behavior_events_of


def test_backfill_of_all_days_matches_reference_sql(spark, data_root):
    source = os.path.join(data_root, "odd")
    if not os.path.isdir(source):
        pytest.skip("no odd tables")
    assert_matches_sql(backfill.hot_items_backfill(spark, source), source,
                       backfill.HOT_ITEMS_BACKFILL_SQL)


def test_backfill_replaces_only_given_days(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(source):
        pytest.skip("no sf0.001 tables")
    events = behavior_events_of(spark, source)
    days = sorted(r[0] for r in events.select(window_day(F.col("ts")).alias("d")).distinct()
                  .collect())
    table = str(tmp_path / "table")
    backfill.backfill_hot_items(spark, source, table, days[0], days[-1] + dt.timedelta(days=1))
    files = {}
    for folder, _, names in os.walk(table):
        for name in names:
            files[os.path.join(folder, name)] = os.stat(os.path.join(folder, name)).st_mtime_ns
    middle = days[len(days) // 2]
    got = backfill.backfill_hot_items(spark, source, table, middle, middle)
    columns, expected = rows_of_duckdb(
        source, backfill.HOT_ITEMS_BACKFILL_SQL + f" WHERE day = DATE '{middle.isoformat()}'")
    assert expected and rows_of_spark(got, columns) == expected
    for path, mtime in files.items():
        if f"day={middle.isoformat()}" not in path and "_SUCCESS" not in path:
            assert os.stat(path).st_mtime_ns == mtime, path
    whole = spark.read.parquet(table)
    _, everything = rows_of_duckdb(source, backfill.HOT_ITEMS_BACKFILL_SQL)
    assert rows_of_spark(whole, columns) == everything


def test_day_without_rows_ends_empty_in_any_time_zone(spark, tmp_path):
    seen = "1,10,5,{},1772488800"  # 2 March 2026, 22:00 UTC
    before = write_source(tmp_path / "before", behavior_lines=[seen.format("pv")])
    after = write_source(tmp_path / "after", behavior_lines=[seen.format("buy")])
    day, table = dt.date(2026, 3, 2), str(tmp_path / "table")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert {r.day for r in backfill.backfill_hot_items(spark, before, table, day, day).collect()} == {day}
        assert backfill.backfill_hot_items(spark, after, table, day, day).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
