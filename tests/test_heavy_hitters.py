"""Approximate leaderboards: every answer checked against exact counts and the error bound."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.operators.heavy_hitters import approx_top_n, counters_for
from tidemark.plans import leaderboards


def check_against_exact(rows, exact, key, n, slack_of):
    """``rows``: approximate (window_end, rank, key, cnt); ``exact``: window -> Counter."""
    got = defaultdict(list)
    for r in rows:
        got[r["window_end"]].append((r["rank"], r[key], r["cnt"]))
    assert set(got) == set(exact)
    for window, counts in exact.items():
        total = sum(counts.values())
        slack = slack_of(total)
        ranked = sorted(got[window])
        assert [r for r, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert len(ranked) == min(n, len(counts))
        assert [(-c, k) for _, k, c in ranked] == sorted((-c, k) for _, k, c in ranked)
        for _, k, cnt in ranked:
            assert counts[k] <= cnt <= counts[k] + slack, (window, k, cnt, counts[k])
        if len(counts) <= n:
            assert {k: c for _, k, c in ranked} == dict(counts)
            continue
        nth = sorted(counts.values(), reverse=True)[n - 1]
        must = {k for k, c in counts.items() if c > nth + slack}
        assert must <= {k for _, k, _ in ranked}, (window, must)


def exact_windows(counts_df, key):
    exact = defaultdict(Counter)
    for r in counts_df.collect():
        exact[r["window_end"]][r[key]] += r["cnt"]
    return exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_hot_items_within_bound(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    rows = leaderboards.approx_hot_items(spark, source).collect()
    exact = exact_windows(leaderboards.item_view_counts(spark, source), "item_id")
    check_against_exact(rows, exact, "item_id", 3, lambda total: 0.001 * total)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_hot_urls_within_bound(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    rows = leaderboards.approx_hot_urls(spark, source).collect()
    exact = exact_windows(leaderboards.url_view_counts(spark, source), "url")
    check_against_exact(rows, exact, "url", 5, lambda total: 0.001 * total)


def test_small_summaries_stay_within_bound(spark):
    """Three counters per pane over many keys: the summaries really drop keys here."""
    rng = random.Random(7)
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = []
    for _ in range(4000):
        key = rng.randrange(12) if rng.random() < 0.5 else rng.randrange(60)
        rows.append((key, start + timedelta(seconds=rng.randrange(3 * 3600))))
    # Odd rows: a null key, a null time and exact repeats.
    rows += [(None, start), (5, None), rows[0], rows[0]]
    events = spark.createDataFrame(rows, "k bigint, ts timestamp")
    capacity = 3
    got = approx_top_n(events, "k", 3, size="1 hour", slide="5 minutes",
                       capacity=capacity).collect()
    exact = defaultdict(Counter)
    for k, t in rows:
        if k is None or t is None:
            continue
        first = int(t.timestamp()) // 300 + 1
        for i in range(12):
            end = datetime.fromtimestamp((first + i) * 300, timezone.utc).replace(tzinfo=None)
            exact[end][k] += 1
    check_against_exact(got, exact, "k", 3, lambda total: total / (capacity + 1))
    overcounted = sum(1 for r in got if r["cnt"] > exact[r["window_end"]][r["k"]])
    assert overcounted > 0


def test_window_of_equally_rare_keys_has_a_leaderboard(spark):
    start = datetime(2026, 3, 2, tzinfo=timezone.utc)
    events = spark.createDataFrame([(k, start) for k in range(50)], "k bigint, ts timestamp")
    got = approx_top_n(events, "k", 3, size="10 minutes", slide="5 minutes", capacity=9).collect()
    assert len(got) == 6
    assert all(1 <= r["cnt"] <= 1 + 50 / 10 for r in got)


def test_counters_for_error():
    assert counters_for(0.001) == 999
    assert counters_for(0.5) == 1
    with pytest.raises(ValueError):
        counters_for(0)
