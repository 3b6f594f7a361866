"""Full ranking when one group spans several partitions."""

import contextlib
import io

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import full_rank


def test_full_rank_matches_plain_numbering_across_partitions(spark):
    # A big group "a" where most keys share count 1, and a small group "b".
    counts = spark.range(0, 6000).select(
        F.when(F.col("id") < 5000, F.lit("a")).otherwise(F.lit("b")).alias("g"),
        (F.col("id") * 7919 % 6000).alias("k"),
        F.when(F.col("id") % 50 == 0, (F.col("id") % 7) + 2).otherwise(F.lit(1)).alias("cnt"))
    # Without coalescing, the range split over the session's shuffle partitions
    # leaves well under 5000 rows per partition, so group "a" spans several.
    conf = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = full_rank(counts, "g", "k")
        got = {tuple(r) for r in ranked.select("g", "rank", "k", "cnt").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", conf)
    w = Window.partitionBy("g").orderBy(F.col("cnt").desc(), F.col("k").asc())
    expected = {tuple(r) for r in counts.select(
        "g", F.row_number().over(w).alias("rank"), "k", "cnt").collect()}
    assert got == expected


def test_written_places_are_not_sorted_again(spark):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        full_rank(spark.range(9).selectExpr("1 AS g", "id AS k", "1 AS cnt"), "g", "k").explain()
    assert "row_number" not in text.getvalue()
