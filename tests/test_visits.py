"""Visits, funnels, transitions and suspicious purchases on rows with answers worked out by hand."""

import random
from collections import Counter
from datetime import date, timezone

from pyspark.sql import functions as F

from tests.conftest import write_source
from tidemark.operators.earlier import with_latest_before
from tidemark.operators.funnels import steps_reached, useful_steps
from tidemark.plans.fraud import purchases_after_guessed_login
from tidemark.plans.visits import category_funnel_daily, next_viewed_items, user_sessions

T = 1_772_409_600  # 2026-03-02 00:00:00 UTC
HALF = 1800


def line(user, item, category, behavior, second):
    return f"{user},{item},{category},{behavior},{T + second}"


def seconds(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp()) - T


def test_sessions_split_only_after_the_gap(spark, tmp_path):
    lines = [line(1, 5, 1, "pv", 0), line(1, 5, 1, "PV", HALF), line(1, 6, 1, "cart", HALF + HALF + 1),
             line(1, 7, 1, "buy", HALF * 2 + 1), line(2, 5, 1, "pv", 86_400 - 10), line(2, 5, 1, "pv", 86_400 + 10),
             "not a line", line(1, 5, 1, "pv", -60)]
    rows = user_sessions(spark, write_source(tmp_path / "in", behavior_lines=lines)).collect()
    got = {(r.user_id, seconds(r.session_start)): (seconds(r.session_end), r.events, r.views, r.carts, r.buys, r["items"])
           for r in rows}
    assert got == {(1, -60): (HALF, 3, 2, 0, 0, 1), (1, 2 * HALF + 1): (2 * HALF + 1, 2, 0, 1, 1, 2),
                   (2, 86_390): (86_410, 2, 2, 0, 0, 1)}


def test_user_without_a_pause_has_one_session(spark, tmp_path):
    lines = [line(1, k % 3, 1, "pv", k * 1700) for k in range(200)]
    random.Random(1).shuffle(lines)
    rows = user_sessions(spark, write_source(tmp_path / "in", behavior_lines=lines)).collect()
    assert [(seconds(r.session_start), seconds(r.session_end), r.events, r["items"]) for r in rows] == [(0, 199 * 1700, 200, 3)]


def test_funnel_counts_steps_in_order(spark, tmp_path):
    lines = [line(1, 1, 10, "fav", -5),  # the visit begins the day before
             line(1, 1, 10, "pv", 0), line(1, 2, 10, "cart", 1700), line(1, 3, 10, "buy", 3400),
             line(1, 9, 20, "cart", 10), line(1, 9, 20, "pv", 20), line(1, 9, 20, "buy", 30),
             line(2, 1, 10, "buy", 0), line(2, 1, 10, "cart", 1), line(2, 1, 10, "pv", 1), line(2, 1, 10, "cart", 1),
             line(3, 1, 30, "cart", 0)]
    rows = category_funnel_daily(spark, write_source(tmp_path / "in", behavior_lines=lines)).collect()
    assert {(r.day, r.category_id): (r.viewed, r.carted, r.bought) for r in rows} == {
        (date(2026, 3, 1), 10): (1, 1, 1), (date(2026, 3, 1), 20): (1, 0, 0), (date(2026, 3, 2), 10): (1, 1, 0)}


def test_steps_in_any_slots_match_one_pass(spark):
    draw = random.Random(7)
    rows = [(unit, draw.randrange(12), draw.randrange(5)) for unit in range(300) for _ in range(draw.randrange(9))]
    events = spark.createDataFrame([(u, t // 3, t, n, s) for n, (u, t, s) in enumerate(rows)],
                                   "unit int, slot int, t int, n int, s int")
    got = steps_reached(useful_steps(events, ["unit", "slot"], F.col("s"), ["t", "n"], 4), ["unit"], 4)
    expected = Counter()
    for u, t, s in sorted(rows, key=lambda r: r[1]):
        if s and s == expected[u] + 1:
            expected[u] = s
    assert {r.unit: r.reached for r in got.collect()} == {u: s for u, s in expected.items() if s}


def test_next_items_keep_repeated_views_as_places_only(spark, tmp_path):
    lines = [line(1, 1, 1, "pv", 0), line(1, 1, 1, "pv", 5), line(1, 9, 1, "cart", 6), line(1, 2, 1, "pv", 5 + HALF),
             line(1, 3, 1, "pv", 6 + 2 * HALF), line(2, 1, 1, "pv", 0), line(2, 4, 1, "pv", 0), line(2, 1, 1, "pv", 1),
             line(2, 4, 1, "pv", 2), line(2, 5, 1, "pv", 3)]
    rows = next_viewed_items(spark, write_source(tmp_path / "in", behavior_lines=lines)).collect()
    assert {(r.item_id, r["rank"]): (r.next_item_id, r.cnt) for r in rows} == {
        (1, 1): (4, 2), (1, 2): (2, 1), (4, 1): (1, 1), (4, 2): (5, 1)}


def test_latest_earlier_row_in_any_bucket(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(3), draw.randrange(-300, 300), n, draw.random() < 0.2) for n in range(400)]
    frame = spark.createDataFrame(rows, "k int, t long, n int, counts boolean")
    expected = {}
    for k, t, n, _ in rows:
        before = [(u, m) for j, u, m, counts in rows if counts and j == k and (u, m) < (t, n)]
        expected[n] = max(before)[1] if before and t - max(before)[0] <= 25 else None
    for bucket in (7, 25, 1000):
        got = with_latest_before(frame, ["k"], ["t", "n"], F.when(F.col("counts"), F.col("n")), 25, bucket, "m")
        assert {r.n: r.m for r in got.collect()} == expected


def test_purchases_after_guessed_login(spark, tmp_path):
    day = 86_400
    logins = [(1, 1, "a", "fail", T), (2, 1, "b", "success", T + 1), (3, 1, None, "fail", T + 50), (4, 1, "d", "success", T + 51),
              (5, 2, "a", "fail", T), (6, 2, "b", "success", T + 2), (7, 3, "a", "fail", T), (8, 3, "a", "other", T), (9, 3, "b", "success", T)]
    bought = [line(1, 7, 1, "buy", 0), line(1, 7, 1, "buy", 1), line(1, 7, 1, "buy", 1), line(1, 8, 1, "buy", 51 + day - 1),
              line(1, 8, 1, "buy", 51 + day), line(1, 8, 1, "pv", 60), line(2, 7, 1, "buy", 3), line(3, 7, 1, "buy", 3)]
    source = write_source(tmp_path / "in", behavior_lines=bought, login_events=logins)
    got = {r.line_no: (r.item_id, r.login_event_id, r.login_time - T, r.login_ip, r.fail_ip)
           for r in purchases_after_guessed_login(spark, source).collect()}
    assert got == {2: (7, 2, 1, "b", "a"), 3: (7, 2, 1, "b", "a"), 4: (8, 4, 51, "d", None)}


def test_empty_feeds(spark, tmp_path):
    source = write_source(tmp_path / "in")
    for job in (user_sessions, category_funnel_daily, next_viewed_items, purchases_after_guessed_login):
        assert job(spark, source).count() == 0
