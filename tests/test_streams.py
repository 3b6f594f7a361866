"""Streaming jobs: whole tables against reference SQL, and feeds cut into increments and restarts."""

import os

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, rows_of_duckdb, rows_of_spark
from tidemark.sources import access_log, behavior, typed_events
from tidemark.streaming import detectors, windows
from tidemark.streaming import ingest as stream_ingest

CASES = {
    "item_view_counts_stream": (windows.item_view_counts_stream,
                                windows.ITEM_VIEW_COUNTS_STREAM_SQL),
    "url_view_counts_stream": (windows.url_view_counts_stream, windows.URL_VIEW_COUNTS_STREAM_SQL),
    "hot_items_stream": (windows.hot_items_stream, windows.HOT_ITEMS_STREAM_SQL),
    "hot_urls_stream": (windows.hot_urls_stream, windows.HOT_URLS_STREAM_SQL),
    "consecutive_login_failures_stream": (detectors.consecutive_login_failures_stream,
                                          detectors.CONSECUTIVE_LOGIN_FAILURES_STREAM_SQL),
    "login_fail_bursts_stream": (detectors.login_fail_bursts_stream,
                                 detectors.LOGIN_FAIL_BURSTS_STREAM_SQL),
    "order_outcomes_stream": (detectors.order_outcomes_stream,
                              detectors.ORDER_OUTCOMES_STREAM_SQL),
    "behavior_ingest_stream": (stream_ingest.behavior_ingest_stream,
                               behavior.BEHAVIOR_INGEST_SQL),
    "access_log_ingest_stream": (stream_ingest.access_log_ingest_stream,
                                 access_log.ACCESS_LOG_INGEST_SQL),
    "login_events_ingest_stream": (stream_ingest.login_events_ingest_stream,
                                   typed_events.LOGIN_EVENTS_INGEST_SQL),
    "order_events_ingest_stream": (stream_ingest.order_events_ingest_stream,
                                   typed_events.ORDER_EVENTS_INGEST_SQL),
}


def source_of(data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        source = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    return source


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_stream_matches_reference_sql(spark, data_root, folder, job):
    source = source_of(data_root, folder)
    fn, sql = CASES[job]
    assert_matches_sql(fn(spark, source), source, sql)


def split_feed(src, dest, table, seq_col, parts):
    """Copy one table as a folder of ``parts`` files cut by ``seq_col``, in arrival order."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by(seq_col)
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    # File streams pick files up by modification time.
    for i, path in enumerate(paths):
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return paths


FEEDS = {
    "item_view_counts_stream": ("behavior_lines", "line_no",
                                lambda d: windows.item_view_job(d), windows.ITEM_VIEW_COUNTS_STREAM_SQL),
    "hot_urls_stream": ("access_log_lines", "line_no", lambda d: windows.url_hit_job(d, 5),
                        windows.HOT_URLS_STREAM_SQL),
    "consecutive_login_failures_stream": ("login_events", "event_id", detectors.ConsecutiveFailures,
                                          detectors.CONSECUTIVE_LOGIN_FAILURES_STREAM_SQL),
    "login_fail_bursts_stream": ("login_events", "event_id", detectors.FailBursts,
                                 detectors.LOGIN_FAIL_BURSTS_STREAM_SQL),
    "order_outcomes_stream": ("order_events", "event_id", detectors.OrderTimeouts,
                              detectors.ORDER_OUTCOMES_STREAM_SQL),
}


def run_feed(spark, job, source, state, checkpoint):
    if isinstance(job, windows.WindowStream):
        kind = "behavior_lines" if job.keys == ["item_id"] else "access_log_lines"
        return windows.run_to_end(spark, source, kind, job, checkpoint, max_files_per_trigger=1)
    return job.run_to_end(spark, source, checkpoint, max_files_per_trigger=1)


@pytest.mark.parametrize("name", sorted(FEEDS))
def test_stream_cut_into_increments_and_restarted(spark, data_root, tmp_path, name):
    """The feed arrives in six files, one per micro-batch, with a stop after the first half."""
    table, seq_col, make, sql = FEEDS[name]
    source = source_of(data_root, "odd")
    feed = tmp_path / "feed"
    paths = split_feed(source, str(feed), table, seq_col, 6)
    held = tmp_path / "held"
    held.mkdir()
    for path in paths[3:]:
        os.rename(path, held / os.path.basename(path))
    state, checkpoint = str(tmp_path / "state"), str(tmp_path / "checkpoint")
    job = make(state)
    # First run: half the feed to its present end, where windows and orders are still open.
    run_feed(spark, job, str(feed), state, checkpoint)
    for i, name_ in enumerate(sorted(os.listdir(held))):
        target = feed / f"{table}.parquet" / name_
        os.rename(held / name_, target)
        os.utime(target, (2_000_000 + i, 2_000_000 + i))
    # Second run: a new job object over the same state and checkpoint resumes.
    got = run_feed(spark, make(state), str(feed), state, checkpoint)
    columns, expected = rows_of_duckdb(source, sql)
    assert rows_of_spark(got, columns) == expected
    # Batches 0 and 3 have no reader left; each run keeps the state of its last two.
    for kept in {"max", "open", "last", "fails", "groups"} & set(os.listdir(state)):
        assert sorted(os.listdir(os.path.join(state, kept))) == [f"batch_id={i}" for i in (1, 2, 4, 5)]


def test_rows_of_a_batch_are_parsed_once(spark, tmp_path):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def item(number):
        parsed.add(1)
        return number % 7

    events = spark.range(100).select(item("id").alias("item_id"), F.col("id").alias("line_no"), F.lit("pv").alias("behavior"),
                                     F.timestamp_seconds("id").alias("ts"))
    windows.item_view_job(str(tmp_path / "state")).process(events, 0)
    assert parsed.value == 100


def test_ingest_stream_restarted_keeps_each_line_once(spark, data_root, tmp_path):
    source = source_of(data_root, "odd")
    feed = tmp_path / "feed"
    paths = split_feed(source, str(feed), "behavior_lines", "line_no", 4)
    held = tmp_path / "held"
    held.mkdir()
    for path in paths[2:]:
        os.rename(path, held / os.path.basename(path))
    out = tmp_path / "out"
    args = (spark, str(feed), "behavior_lines", str(out / "events"), str(out / "quarantine"),
            str(out / "checkpoints"), True, 1)
    for query in stream_ingest.start_ingest_stream(*args):
        query.awaitTermination()
    for name_ in sorted(os.listdir(held)):
        os.rename(held / name_, feed / "behavior_lines.parquet" / name_)
    for query in stream_ingest.start_ingest_stream(*args):
        query.awaitTermination()
    good = spark.read.parquet(str(out / "events"))
    bad = spark.read.parquet(str(out / "quarantine"))
    columns, expected = rows_of_duckdb(source, behavior.BEHAVIOR_INGEST_SQL)
    assert rows_of_spark(good, columns) == expected
    total = pq.read_table(os.path.join(source, "behavior_lines.parquet")).num_rows
    ids = [r[0] for r in good.select("line_no").union(bad.select("line_no")).collect()]
    assert len(ids) == len(set(ids)) == total
