"""Upserted result tables: after every run they equal the batch job over the rows read so far."""

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of_duckdb, rows_of_spark
from tidemark.plans import leaderboards, merges, orders

JOBS = {
    "item_view_counts_merge": ("behavior_lines", "line_no", merges.item_view_counts_merge_run,
                               leaderboards.ITEM_VIEW_COUNTS_SQL),
    "url_view_counts_merge": ("access_log_lines", "line_no", merges.url_view_counts_merge_run,
                              leaderboards.URL_VIEW_COUNTS_SQL),
    "order_outcomes_merge": ("order_events", "event_id", merges.merge_order_outcomes,
                             orders.ORDER_OUTCOMES_SQL),
}


def odd_source(data_root):
    source = os.path.join(data_root, "odd")
    if not os.path.isdir(source):
        pytest.skip("no odd tables")
    return source


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_run_matches_batch_job_over_rows_so_far(spark, data_root, tmp_path, name):
    table, seq_col, run, sql = JOBS[name]
    data = pq.read_table(os.path.join(odd_source(data_root), f"{table}.parquet")).sort_by(seq_col)
    growing = tmp_path / "feed" / f"{table}.parquet"
    growing.mkdir(parents=True)
    results = str(tmp_path / "results")
    step = -(-data.num_rows // 3)
    for i in range(3):
        pq.write_table(data.slice(i * step, step), growing / f"part-{i}.parquet")
        so_far = tmp_path / f"so_far_{i}"
        so_far.mkdir()
        pq.write_table(data.slice(0, (i + 1) * step), so_far / f"{table}.parquet")
        got = run(spark, str(growing), results).rows(spark)
        columns, expected = rows_of_duckdb(str(so_far), sql)
        assert rows_of_spark(got, columns) == expected, f"after run {i}"
    # Nothing new: the table's files stay as they are.
    before = sorted(p for p, _, _ in os.walk(results + "/data"))
    again = run(spark, str(growing), results).rows(spark)
    assert rows_of_spark(again, columns) == expected
    assert sorted(p for p, _, _ in os.walk(results + "/data")) == before


@pytest.mark.parametrize("name", sorted(JOBS))
def test_interrupted_run_repeated_equals_clean_run(spark, data_root, tmp_path, monkeypatch, name):
    table, seq_col, run, sql = JOBS[name]
    source = odd_source(data_root)
    data = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by(seq_col)
    growing = tmp_path / "feed" / f"{table}.parquet"
    growing.mkdir(parents=True)
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), growing / "part-0.parquet")
    results = str(tmp_path / "results")
    run(spark, str(growing), results)
    pq.write_table(data.slice(half), growing / "part-1.parquet")
    real_apply = merges.UpsertedTable._apply

    def stop_after_staging(self, spark_, run_id, high_water):
        raise RuntimeError("stopped")

    monkeypatch.setattr(merges.UpsertedTable, "_apply", stop_after_staging)
    with pytest.raises(RuntimeError):
        run(spark, str(growing), results)
    monkeypatch.setattr(merges.UpsertedTable, "_apply", real_apply)
    got = run(spark, str(growing), results).rows(spark)
    columns, expected = rows_of_duckdb(source, sql)
    assert rows_of_spark(got, columns) == expected


def test_orders_of_a_new_day_leave_older_days_alone(spark, tmp_path):
    # Invented orders: one creation a day, and at last a payment soon after midnight.
    feed, results = tmp_path / "order_events.parquet", str(tmp_path / "results")
    day = 86_400

    def append(rows):
        spark.createDataFrame(rows, "order_id long, event_type string, event_time long, event_id long").write.mode("append").parquet(str(feed))
        found = merges.merge_order_outcomes(spark, str(feed), results).rows(spark).collect()
        files = {d: sorted(os.listdir(f"{results}/data/{d}")) for d in os.listdir(f"{results}/data") if d[:4] == "day="}
        return {r["event_id"]: r["status"] for r in found}, files

    _, first = append([(7, "create", day - 10, 1), (7, "create", 2 * day - 10, 2)])
    status, second = append([(8, "create", 3 * day - 10, 3)])
    assert status == {1: "timeOut", 2: "timeOut", 3: "timeOut"}
    assert {d: second[d] for d in first} == first
    status, third = append([(7, "pay", 2 * day + 10, 4)])
    assert status == {1: "timeOut", 2: "success", 3: "timeOut"}
    assert third["day=0"] == first["day=0"] and third["day=1"] != first["day=1"]
