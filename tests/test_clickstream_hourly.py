"""Hourly clickstream figures on small hand-built feeds with odd lines."""

from pyspark.sql import functions as F

from tests.conftest import write_source
from tidemark.plans import leaderboards

# Made-up behaviour lines: user,item,category,behaviour,epoch seconds.
LINES = [
    "1,10,5,pv,3600",
    "1,10,5,pv,3601",       # same user twice in the hour: one visitor
    "2,10,5,buy,3700",
    "3,11,5,cart,3650",     # carted, never viewed: no ratio
    "3,11,5,fav,3650",      # neither viewed, carted nor bought
    "2,10,5,pv,7200",       # first second of the next hour
    "x,10,5,pv,3600",       # rejected line
    "4,10,5,PV,3600",       # behaviour is case-sensitive
    "",
]


def test_unique_visitors_hourly(spark, tmp_path):
    source = write_source(tmp_path / "feed", behavior_lines=LINES)
    rows = leaderboards.unique_visitors_hourly(spark, source).select(
        F.unix_seconds("window_end").alias("end"), "views", "visitors").orderBy("end")
    assert [tuple(r) for r in rows.collect()] == [(7200, 2, 1), (10800, 1, 1)]


def test_item_conversion_hourly(spark, tmp_path):
    source = write_source(tmp_path / "feed", behavior_lines=LINES)
    rows = leaderboards.item_conversion_hourly(spark, source).select(
        F.unix_seconds("window_end").alias("end"), "item_id", "views", "carts", "buys",
        "buys_per_view").orderBy("end", "item_id")
    assert [tuple(r) for r in rows.collect()] == [
        (7200, 10, 2, 0, 1, 0.5), (7200, 11, 0, 1, 0, None), (10800, 10, 1, 0, 0, 0.0)]
