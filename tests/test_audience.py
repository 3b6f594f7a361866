"""Retention, abandoned carts, failing pages and account profiles on rows with answers worked out by hand."""

from datetime import date, datetime

from tests.conftest import write_source
from tidemark.plans.audience import abandoned_carts, account_profiles, url_errors_hourly, user_retention_daily

T = 1_772_409_600  # 2026-03-02 00:00:00 UTC
DAY = 86_400


def line(user, item, category, behavior, second):
    return f"{user},{item},{category},{behavior},{T + second}"


def hit(user, time, url, rest):
    return f"10.0.0.1 {user} - 02/03/2026:{time} +0000 GET {url}{rest}"


def test_users_come_back_on_later_days(spark, tmp_path):
    lines = [line(1, 5, 1, "pv", 0), line(1, 5, 1, "fav", 2 * DAY), line(1, 5, 1, "pv", 2 * DAY), line(2, 5, 1, "buy", DAY - 1),
             line(3, 5, 1, "pv", DAY), "broken"]
    rows = user_retention_daily(spark, write_source(tmp_path / "in", behavior_lines=lines)).collect()
    assert {tuple(r) for r in rows} == {(date(2026, 3, 2), 0, 2, 2, 1.0), (date(2026, 3, 2), 2, 2, 1, 0.5), (date(2026, 3, 3), 0, 1, 1, 1.0)}


def test_carts_end_with_a_later_purchase_of_the_item(spark, tmp_path):
    lines = [line(1, 5, 1, "cart", 0), line(1, 5, 1, "buy", 10), line(1, 5, 1, "cart", 10), line(1, 5, 1, "cart", 30),
             line(1, 6, 1, "buy", 5), line(1, 6, 1, "cart", 5), line(1, 7, 1, "cart", 1), line(1, 7, 1, "buy", 1),
             line(2, 5, 1, "cart", 4), line(2, 5, 1, "BUY", 9)]
    rows = abandoned_carts(spark, write_source(tmp_path / "in", behavior_lines=lines)).collect()
    at = lambda s: datetime(2026, 3, 2, 0, 0, s)
    assert {tuple(r) for r in rows} == {(1, 5, 2, at(10), at(30), at(30)), (1, 6, 1, at(5), at(5), at(30)), (2, 5, 1, at(4), at(4), at(9))}


def test_errors_by_url_and_hour(spark, tmp_path):
    lines = [hit("-", "00:59:59", "/a", ' 404 10 "-" "x"'), hit("-", "01:00:00", "/a", ' 500 10 "-" "x"'),
             hit("-", "01:30:00", "/a", " 200 "), hit("-", "01:30:00", "/a", ""), hit("-", "01:30:00", "/b?x=1", " 20x"), hit("-", "01:30:00", "/b", " 599")]
    rows = url_errors_hourly(spark, write_source(tmp_path / "in", access_log_lines=lines)).collect()
    one, two = datetime(2026, 3, 2, 1), datetime(2026, 3, 2, 2)
    assert {tuple(r) for r in rows} == {(one, "/a", 1, 1, 0), (two, "/a", 2, 0, 1), (two, "/b", 1, 0, 1)}


def test_profiles_join_three_feeds(spark, tmp_path):
    source = write_source(
        tmp_path / "in", behavior_lines=[line(1, 5, 9, "pv", DAY), line(1, 6, 4, "pv", DAY), line(1, 6, 4, "buy", DAY + 3)],
        access_log_lines=[hit("1", "00:00:07", "/", " 200"), hit("003", "00:00:08", "/", " 200"), hit("-", "00:00:09", "/", " 200")],
        login_events=[(1, 1, None, "fail", T + DAY + 9), (2, 2, "a", "success", T), (3, 2, "a", None, T), (4, None, "a", "fail", T)])
    at = lambda day, s: datetime(2026, 3, day, 0, 0, s)
    assert {tuple(r) for r in account_profiles(spark, source).collect()} == {
        (1, at(2, 7), at(3, 9), 2, 2, 1, 4, 1, 0, 1), (2, at(2, 0), at(2, 0), 1, 0, 0, None, 0, 1, 0),
        (3, at(2, 8), at(2, 8), 1, 0, 0, None, 1, 0, 0)}
