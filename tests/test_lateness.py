"""Running maxima over a feed that is cut into ranges of arrival numbers."""

import random

from tidemark.operators.lateness import in_ranges, with_max_seen


def feed(spark):
    draw = random.Random(5)
    rows = [(n // 2, draw.randrange(10_000)) for n in range(2000)] + [(10**15, 3), (-10**15, 12)]  # far-off numbers
    return rows, spark.createDataFrame(rows, "n long, t long").repartition(5)


def test_far_off_numbers_leave_ranges_even(spark):
    _, events = feed(spark)
    sizes = [r["count"] for r in in_ranges(events, "n", 8).groupBy("_r").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 2002 / 8


def test_largest_time_among_earlier_numbers(spark):
    rows, events = feed(spark)
    got = {(r.n, r.t, r.max_seen) for r in with_max_seen(events, "n", "t", 8).collect()}
    best, expected = None, set()
    for n in sorted({n for n, _ in rows}):
        times = [t for m, t in rows if m == n] if abs(n) == 10**15 else [t for _, t in rows[2 * n:2 * n + 2]]
        expected |= {(n, t, best) for t in times}
        best = max(times) if best is None else max(best, *times)
    assert got == expected
    carried = with_max_seen(events.limit(0), "n", "t", carried=4)
    assert carried.count() == 0 and carried.columns == ["n", "t", "max_seen"]
