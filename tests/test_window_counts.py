"""Window counts are made where they are used, from shuffled pane counts."""

import pytest

from tidemark.plans import leaderboards, replay

#: Jobs, and how often they shuffle rows of single windows.
SHUFFLES = [
    (leaderboards.behavior_counts_per_window, 1),
    (replay.item_counts_late_replay, 0),
    (leaderboards.hot_items_per_category, 1),
    (leaderboards.heavy_viewers, 1),
    (leaderboards.item_view_counts, 0),
]


@pytest.mark.parametrize("job, times", SHUFFLES)
def test_only_what_is_left_of_windows_is_shuffled(spark, data_root, capsys, job, times):
    job(spark, f"{data_root}/sf0.001").explain()
    above = capsys.readouterr().out.split("explode(sequence(")[0]
    assert above.count("Exchange") == times


def test_pane_counts_are_sorted_in_small_shares(spark, data_root):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = leaderboards.item_view_counts(spark, f"{data_root}/sf0.001")
    assert counts.rdd.getNumPartitions() == 4 * usual
