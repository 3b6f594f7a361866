"""Values of orders on rows with answers worked out by hand."""

from datetime import date, datetime

from tests.conftest import write_source
from tidemark.plans.order_values import order_value_by_outcome_daily, revenue_hourly, write_revenue

T = 1_772_409_600  # 2026-03-02 00:00:00 UTC
EVENTS = [(1, 10, "create", T), (2, 10, "pay", T + 899), (3, 10, "pay", T + 4000), (4, 10, "refund", T + 3600),
          (5, 20, "create", T + 5), (6, 20, "pay", T + 905), (7, 30, "create", T + 86_400), (7, 30, "create", T + 86_400),
          (8, 40, "pay", T), (9, None, "pay", T), (10, 50, "create", T), (11, 60, "PAY", T)]
LINES = [(1, 10, 1, 7, 2, 150, "EUR"), (1, 10, 1, 7, 2, 150, "EUR"), (2, 10, 1, 8, 1, 0, "EUR"), (3, 10, 1, 8, 3, 10, "USD"),
         (4, 20, 2, 7, 1, 99, "EUR"), (5, 30, None, None, 4, 25, "EUR"), (6, 40, 4, 7, 1, 5, "EUR"),
         (7, 20, 2, 7, None, 99, "EUR"), (8, 20, 2, 7, 1, 99, None), (9, None, 2, 7, 1, 99, "EUR"), (10, 60, 2, 7, 1, 99, "EUR")]


def test_orders_are_paid_and_refunded_once(spark, tmp_path):
    rows = revenue_hourly(spark, write_source(tmp_path / "in", order_events=EVENTS, order_lines=LINES)).collect()
    assert {tuple(r) for r in rows} == {
        (datetime(2026, 3, 2, 1), "EUR", 3, 300 + 99 + 5, 0, 0, 404), (datetime(2026, 3, 2, 1), "USD", 1, 30, 0, 0, 30),
        (datetime(2026, 3, 2, 2), "EUR", 0, 0, 1, 300, -300), (datetime(2026, 3, 2, 2), "USD", 0, 0, 1, 30, -30)}


def test_lines_without_a_value_are_set_aside_with_a_reason(spark, tmp_path):
    source = write_source(tmp_path / "in", order_events=EVENTS, order_lines=LINES)
    write_revenue(spark, source, str(tmp_path / "revenue"), str(tmp_path / "aside"))
    aside = spark.read.parquet(str(tmp_path / "aside")).collect()
    assert {(r.line_id, r.reason) for r in aside} == {(7, "no_quantity"), (8, "no_currency"), (9, "no_order_id")}


def test_new_orders_by_outcome(spark, tmp_path):
    source = write_source(tmp_path / "in", order_events=EVENTS, order_lines=LINES)
    assert {tuple(r) for r in order_value_by_outcome_daily(spark, source).collect()} == {
        (date(2026, 3, 2), "EUR", 2, 300, 99, 0), (date(2026, 3, 2), "USD", 1, 30, 0, 0), (date(2026, 3, 3), "EUR", 1, 0, 0, 100)}


def test_empty_tables_give_no_rows(spark, tmp_path):
    source = write_source(tmp_path / "in")
    assert revenue_hourly(spark, source).count() == order_value_by_outcome_daily(spark, source).count() == 0
