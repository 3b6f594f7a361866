"""Outputs that jobs write, read back, and inputs as plain text."""

import pytest

from tests.conftest import write_source
from tidemark.plans import ingest, results

GOOD = "1,10,5,pv,1772452800"
BAD = "1,10,5,pv"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("source") / "feed",
        behavior_lines=[GOOD, "2,10,5,pv,1772452801", "2,11,5,pv,1772452802", BAD],
        access_log_lines=['203.0.113.9 - - 02/03/2026:12:00:00 +0000 GET /a 200 5 "-" "made up"'],
        login_events=[(i, 7, "203.0.113.9", "fail", t) for i, t in enumerate((0, 1, 3, 4))],
        order_events=[(1, 1, "create", 100), (2, 1, "pay", 200), (3, 2, "create", 100), (4, 3, "create", 2000)])


def test_tables_hold_the_results(spark, source, tmp_path):
    def table(write, name):
        write(spark, source, str(tmp_path / name))
        write(spark, source, str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    items = table(results.write_hot_items, "items")
    assert items.count() == 2 * 12
    assert {(r["rank"], r.item_id, r.cnt) for r in items.collect()} == {(1, 10, 2), (2, 11, 1)}
    assert table(results.write_hot_urls, "urls").count() == 12
    # Failures at 0, 1, 3 and 4 s: each opens a two-second timer, and one burst comes of them.
    assert table(results.write_login_fail_bursts, "bursts").count() == 1
    assert table(results.write_consecutive_login_failures, "pairs").count() == 2
    outcomes = {r.order_id: r.status for r in table(results.write_order_outcomes, "orders").collect()}
    assert outcomes == {1: "success", 2: "timeOut", 3: "timeOut"}


@pytest.mark.parametrize("write", [
    results.write_hot_items_report, results.write_hot_urls_report, results.write_login_fail_bursts_text,
    results.write_consecutive_login_failures_text, results.write_orders_paid_text])
def test_text_outputs_have_records(spark, source, tmp_path, write):
    write(spark, source, str(tmp_path / "text"))
    assert spark.read.text(str(tmp_path / "text")).where("value != ''").count() > 0


def test_plain_text_goes_to_events_and_quarantine(spark, tmp_path):
    feed = tmp_path / "lines"
    feed.mkdir()
    (feed / "a.txt").write_text(f"{GOOD}\n{BAD}\n")
    (feed / "b.txt").write_text(f"{GOOD}\n")
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    ingest.run_behavior_ingest(spark, str(feed), good, bad, input_format="text")
    assert (spark.read.parquet(good).count(), spark.read.parquet(bad).count()) == (2, 1)
    with pytest.raises(Exception):
        ingest.run_behavior_ingest(spark, str(feed), str(tmp_path / "none"), bad, "fail", "text")
