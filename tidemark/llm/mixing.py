"""Mixtures of sources by target weight, drawn with the cube method.

Every document of a source is taken at the source's rate: the whole part for
sure, and the fraction as the inclusion probability of one more copy. The cube
method settles those fractions. It moves them along directions that change
neither the expected number of documents nor of words until they are 0 or 1.
Blocks of a source are settled in parallel; each leaves two open fractions at
most, which meet again in fewer blocks, until one small landing problem for
each source remains. Large documents go first, so that small ones are left to land.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import tables

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 4096


def targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """(source, source_size, n, target) from ``sizes`` (source, size).

    Sources in code point order, null last, take the weights in turn and share
    ``total`` times all sizes. No target exceeds ``most`` times its source's
    size; what is cut goes to the others by weight. The windows run over one
    row per source.
    """
    all_rows = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    until, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    frame = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
             .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                (F.row_number().over(by_name) - 1) % len(weights) + 1))
             .withColumn("most", F.col("source_size") * float(most))
             .withColumn("left", total * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(until), F.lit(0.0)))
             .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
             .withColumn("place", F.row_number().over(by_room)))
    settled = F.min_by("level", F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("place"))).over(all_rows)
    target = F.least("most", F.coalesce(settled * F.col("weight"), F.col("most")))
    return frame.select("source", "source_size", "n", target.alias("target"))


def flight(sizes: Sequence[int], chances: Sequence[float], rng: random.Random) -> list[float]:
    """Moves the chances to 0 or 1, but for two at most, and keeps their sum and their sum by size."""
    chances = list(chances)
    open_: list[int] = []
    for i in range(len(chances)):
        if 0 < chances[i] < 1:
            open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[k] for k in open_)
        way = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        up = min(((1 - chances[k]) if w > 0 else chances[k]) / abs(w) for k, w in zip(open_, way) if w)
        down = min((chances[k] if w > 0 else (1 - chances[k])) / abs(w) for k, w in zip(open_, way) if w)
        step = up if rng.random() * (up + down) < down else -down
        for k, w in zip(open_, way):
            moved = chances[k] + step * w
            chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_ = [k for k in open_ if 0 < chances[k] < 1]
    return chances


def landing(sizes: Sequence[int], chances: Sequence[float]) -> list[float]:
    """Rounds the few open chances so that the words taken come nearest to what was expected."""
    chances = list(chances)
    open_ = [k for k, p in enumerate(chances) if 0 < p < 1]
    ways = ([i >> k & 1 for k in range(len(open_))] for i in range(1 << len(open_)))
    best = min(ways, key=lambda way: abs(sum((w - chances[k]) * sizes[k] for k, w in zip(open_, way))))
    for k, w in zip(open_, best):
        chances[k] = float(w)
    return chances


def copies(units: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5, most: float = 2) -> DataFrame:
    """How often the mix takes each unit: ``units`` (row, doc_id, source, size), source_size, target, copies.

    The draw depends on ids, sizes and sources only, so that reruns agree. Units
    without words are never taken. Equal units may get different numbers.
    """
    goals = targets(units, weights, total, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = units.join(goals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    now = tables.written(joined.withColumns({
        "whole": F.floor(rate).cast("int"), "chance": F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0),
        "draw": F.xxhash64("doc_id", "size"), "blocks": F.ceil(F.col("n") / BLOCK)}), "mixing")
    blocks = now.agg(F.coalesce(F.max("blocks"), F.lit(0))).first()[0]
    done = now.where("chance <= 0 or chance >= 1")
    schema = now.schema
    while blocks:
        last = blocks == 1

        def settle(group: pa.Table) -> pa.Table:
            group = group.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending"), ("row", "ascending")])
            seed = int(pc.sum(pc.bit_wise_and(group.column("draw"), 0xFFFFFFFF)).as_py())
            sizes, chances = group.column("size").to_pylist(), group.column("chance").to_pylist()
            chances = flight(sizes, chances, random.Random(seed))
            chances = landing(sizes, chances) if last else chances
            return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64())).select(schema.names)

        block = F.pmod(F.shiftrightunsigned("draw", 8), F.greatest("blocks", F.lit(1))).alias("block")
        settled = now.where("chance > 0 and chance < 1").groupBy("source", block).applyInArrow(settle, schema)
        now = tables.written(settled.withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK)), "mixing")
        done = done.union(now.where("chance <= 0 or chance >= 1"))
        blocks = 0 if last else -(-blocks * 2 // BLOCK)
    return done.select("row", "doc_id", "source", "size", "source_size", "target",
                       (F.when(F.col("size") > 0, F.col("whole")).otherwise(0) + F.round("chance")).cast("int").alias("copies"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document, with repeats."""
    docs = tables.read(spark, source_dir, "documents")
    units = docs.select(F.lit(0).cast("long").alias("row"), "doc_id", "source",
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return copies(units).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; ``stored`` as in :func:`tables.numbered`."""
    kept = tables.numbered(docs, "mixing-rows", stored)
    size = F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    taken = copies(kept.select("row", "doc.doc_id", "doc.source", size.alias("size"))).where("copies > 0")
    return tables.picked(kept, taken.select("row", F.col("copies").alias("times"))).select("doc.*")
