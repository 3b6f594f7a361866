"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tables


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for each node with an edge to another; component is its smallest node.

    ``edges`` has two long columns. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest node it knows, which
    takes a number of rounds that grows with the logarithm of the longest
    chain. Only sums of hashes reach the driver. A node with very many edges is
    reduced to its minimum before the shuffle, and its join partition is split
    by adaptive execution.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = tables.written(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                         .where("node > to").distinct(), "components")
    before = None
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.union(now.select("to", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = (larger.join(least, "node")
                   .select(F.explode(F.array(F.struct("node", F.col("least").alias("to")),
                                             F.struct(F.col("to").alias("node"), F.col("least").alias("to")))))
                   .select("col.*").where("node > to").distinct())
        now = tables.written(smaller, "components")
    return now.select("node", F.col("to").alias("component"))
