"""Live-feed burst alerts checked against a direct model of buffers, timers and watermark."""

import heapq
import os
import random
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tidemark.operators.live_timers import live_bursts
from tidemark.plans import logins

COLUMNS = ["event_id", "user_id", "ip", "event_type", "event_time"]
SCHEMA = "event_id bigint, user_id bigint, ip string, event_type string, event_time bigint"


def simulate(rows, gap=2):
    """Play the feed in arrival order: buffer, move the watermark, fire passed timers."""
    usable = sorted((r for r in rows if r[1] is not None and r[4] is not None),
                    key=lambda r: r[0])
    buffers = defaultdict(list)
    timers = []
    alerts = []

    def fire(user):
        if len(buffers[user]) > 1:
            alerts.append(buffers[user][0])
        buffers[user] = []

    top = None
    for _, arrived in groupby(usable, key=lambda r: r[0]):
        arrived = list(arrived)
        for r in arrived:
            if r[3] == "fail":
                buffers[r[1]].append(r)
                heapq.heappush(timers, (r[4] + gap, r[1]))
        latest = max(r[4] for r in arrived)
        if top is None or latest > top:
            top = latest
            # Watermark in milliseconds is top * 1000 - 1; a timer at T s fires once it reaches T * 1000.
            while timers and timers[0][0] * 1000 <= top * 1000 - 1:
                fire(heapq.heappop(timers)[1])
    while timers:
        fire(heapq.heappop(timers)[1])
    return sorted(alerts, key=lambda r: (r[0], r[1]))


def run(spark, rows, gap=2):
    df = spark.createDataFrame(rows, SCHEMA)
    found = live_bursts(df, "user_id", df["event_type"] == "fail", gap)
    return sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()),
                  key=lambda r: (r[0], r[1]))


def random_feed(seed, n=600, users=6, disorder=4):
    rng = random.Random(seed)
    rows, clock, eid = [], 1_000, 0
    for _ in range(n):
        eid += rng.randrange(1, 3)
        clock += rng.choice([0, 0, 1, 1, 2, 3, 5])
        user = 1 if rng.random() < 0.35 else rng.randrange(2, users + 2)
        kind = rng.choice(["fail", "fail", "fail", "success", "FAIL", None])
        t = clock - rng.randrange(disorder + 1)
        row = (eid, user, f"10.0.0.{rng.randrange(4)}", kind, t)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)  # a redelivered copy
    return rows


@pytest.mark.parametrize("seed", range(5))
def test_matches_model_on_random_feeds(spark, seed):
    rows = random_feed(seed)
    assert run(spark, rows) == simulate(rows)


def test_odd_rows(spark):
    rows = [
        (1, 5, "a", "fail", 100),
        (2, None, "a", "fail", 100),   # no user: ignored
        (3, 5, "a", "fail", None),     # no time: ignored
        (4, 5, "b", "fail", 101),
        (5, 6, "c", "success", 103),   # another user's success moves the watermark
        (6, 5, "d", "fail", 104),
        (6, 5, "d", "fail", 104),      # redelivered copy
        (7, 5, "e", "Fail ", 104),
        (9, 5, "f", "fail", 90),       # late: its timer waits for the watermark's next move
        (10, 7, "g", "fail", 110),
    ]
    got = run(spark, rows)
    assert got == simulate(rows)
    assert [r[0] for r in got] == [1, 6]


def test_other_traffic_changes_the_result(spark):
    """Far-apart failures alert alone, but not once another user's row moves time in between."""
    alone = [(1, 1, "a", "fail", 0), (3, 1, "a", "fail", 30)]
    assert [r[0] for r in run(spark, alone)] == [1]
    busy = alone + [(2, 2, "b", "success", 5)]
    assert run(spark, busy) == simulate(busy) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_model_on_tables(spark, data_root, folder):
    table = pq.read_table(os.path.join(data_root, folder, "login_events.parquet")).to_pylist()
    rows = [tuple(r[c] for c in COLUMNS) for r in table]
    found = logins.login_fail_bursts_live(spark, os.path.join(data_root, folder))
    assert found.columns == COLUMNS
    got = sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == simulate(rows)


@pytest.mark.parametrize("seed", range(3))
def test_tiny_buckets_give_the_same_alerts(spark, seed):
    """Buckets of a few seconds and arrivals: the carried minima across buckets are used."""
    rows = random_feed(100 + seed, n=400, users=3)
    df = spark.createDataFrame(rows, SCHEMA)
    found = live_bursts(df, "user_id", df["event_type"] == "fail", 2,
                        time_bucket=7, seq_bucket=5)
    got = sorted((tuple(r[c] for c in COLUMNS) for r in found.collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == simulate(rows)
