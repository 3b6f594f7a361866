"""Login and order jobs count events of any time, and the daily report those that ingest accepts."""

from datetime import date

from tests.conftest import write_source
from tidemark.plans import logins, orders
from tidemark.plans.daily_report import daily_operations_report
from tidemark.plans.leaderboards import login_fail_counts

FAR = 1_772_409_600_000  # milliseconds taken for seconds


def test_failures_before_1970_and_far_ahead(spark, tmp_path):
    rows = [(1, 1, "a", "fail", -10), (2, 1, "a", "fail", -9), (3, 2, "a", "fail", FAR), (4, 2, "b", "fail", FAR + 1),
            (5, None, "a", "fail", 0), (6, 1, "a", "fail", None)]
    source = write_source(tmp_path / "in", login_events=rows)
    assert {r.event_id for r in logins.consecutive_login_failures(spark, source).collect()} == {2, 4}
    assert {r.event_id for r in logins.login_fail_bursts(spark, source).collect()} == {1, 3}
    assert {(r.user_id, r.day, r.bursts, r.consecutive) for r in logins.login_alerts_per_day(spark, source).collect()} == {
        (1, date(1969, 12, 31), 1, 1), (2, None, 1, 1)}
    assert {r.user_id for r in login_fail_counts(spark, source).collect()} == {1}


def test_orders_before_1970_and_far_ahead(spark, tmp_path):
    rows = [(1, 1, "create", -10), (2, 1, "pay", 5), (3, 2, "create", FAR), (4, 2, "pay", FAR + 900), (5, 3, "PAY", 1)]
    source = write_source(tmp_path / "in", order_events=rows)
    assert {(r.order_id, r.status) for r in orders.order_outcomes(spark, source).collect()} == {(1, "success"), (2, "timeOut")}
    assert [tuple(r) for r in orders.order_lifecycle(spark, source).orderBy("order_id").collect()] == [
        (1, -10, 5, None, None, "pay", 5), (2, FAR, FAR + 900, None, None, "pay", FAR + 900)]


def test_lifecycle_breaks_ties_by_arrival(spark, tmp_path):
    rows = [(3, 1, "refund", 7), (2, 1, "cancel", 7), (1, 1, "create", 9), (1, 1, "create", 9), (4, 1, None, 10), (5, 1, "pay", None)]
    source = write_source(tmp_path / "in", order_events=rows)
    assert [tuple(r) for r in orders.order_lifecycle(spark, source).collect()] == [(1, 9, None, 7, 7, "create", 9)]


def test_report_has_days_that_some_feeds_lack(spark, tmp_path):
    day = 86_400
    source = write_source(
        tmp_path / "in", behavior_lines=["1,2,3,pv,10", "1,2,3,pv,11", "2,2,3,fav,12", f"2,2,3,buy,{day}"],
        access_log_lines=['1.1.1.1 user - 03/01/1970:00:00:00 +0000 GET /a 200 1 "-" "b"'],
        login_events=[(1, 1, "a", "fail", day - 1), (2, 1, "a", "fail", day), (3, 1, "a", "fail", -1)],
        order_events=[(1, 1, "create", day - 1), (2, 1, "pay", day + 1), (3, 2, "cancel", 3 * day), (4, 2, "create", -5)])
    got = {r.day: tuple(r)[1:] for r in daily_operations_report(spark, source).collect()}
    assert got == {date(1970, 1, 1): (2, 1, 0, 0, 1, 1, 1, 1), date(1970, 1, 2): (0, 0, 1, 0, 1, 0, 0, 0),
                   date(1970, 1, 3): (0, 0, 0, 1, 0, 0, 0, 0), date(1970, 1, 4): (0, 0, 0, 0, 0, 0, 0, 0)}
