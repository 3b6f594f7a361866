"""Login detectors on small invented histories with answers worked out by hand."""

import pytest

from tidemark.operators.sequences import adjacent_pairs, bursts
from tidemark.plans.logins import is_fail


def events(spark, rows):
    return spark.createDataFrame(rows, "user bigint, event_type string, event_time bigint, event_id bigint")


def ids(found):
    return sorted(r["event_id"] for r in found.collect())


@pytest.mark.parametrize("times, alerts", [((0, 2), [0]), ((0, 3), []), ((0, 1, 3, 4), [0]), ((0, 1, 10, 11), [0, 10])])
def test_bursts_start_with_their_first_failure(spark, times, alerts):
    assert ids(bursts(events(spark, [(1, "fail", t, t) for t in times]), "user", is_fail(), 2)) == alerts


def test_one_second_with_many_failures_is_one_burst(spark):
    rows = events(spark, [(1, "fail", 59, i) for i in range(5, 0, -1)] + [(2, "fail", 59, 9), (1, None, 59, 0)])
    assert ids(bursts(rows, "user", is_fail(), 2)) == [1]


def test_pairs_reach_over_bucket_edges_and_end_at_other_events(spark):
    rows = events(spark, [(1, "fail", 59, 1), (1, "fail", 60, 2), (1, "fail", 62, 3), (1, "fail", 119, 4),
                          (1, "success", 119, 5), (1, "fail", 120, 6), (1, None, 120, 7), (1, "fail", 121, 8),
                          (None, "fail", 121, 9), (1, "fail", None, 10), (2, "fail", 60, 11), (1, "fail", 121, 12)])
    for bucket in (1, 60, 3600):
        assert ids(adjacent_pairs(rows, "user", is_fail(), is_fail(), 2, bucket=bucket)) == [2, 12]
