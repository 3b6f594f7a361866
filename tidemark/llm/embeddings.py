"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine is at least c are at most sqrt(2 - 2c) apart. A grid
of that cell size on the leading principal directions orders the vectors of a
label. Linked vectors are then in the same or neighbouring cells of every grid
direction, so pairs of sequence intervals whose cells are further apart are
skipped, first as whole blocks, then within a pair of blocks by halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import components, tables

GRID = 4
BLOCK = 1024
LEAF = 128


def usable() -> F.Column:
    """Whether a vector can be compared: a label, and finite components that aren't all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))


def units(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as unit rows in double precision, filled up with zeros to ``width``."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.sqrt(np.square(out).sum(1, keepdims=True))


def principal(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading directions of the unit vectors, from a sum of products per partition."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                own = units(batch.column("embedding"), width)
                total += own.T @ own
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    total = (vectors.select("embedding").mapInArrow(products, "total binary").rdd.map(lambda r: np.frombuffer(r.total))
             .treeAggregate(np.zeros(width * width), np.add, np.add, depth=3))
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1][:, :GRID]


def apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the cells of two intervals are two or more apart in some direction."""
    return bool((np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)) > 1).any())


def joined(a: np.ndarray, b: np.ndarray, cells_a: np.ndarray, cells_b: np.ndarray, least: float,
           at: tuple[int, int] = (0, 0)) -> Iterator[tuple[int, int, np.ndarray]]:
    """(offset in a, offset in b, which are linked) for the pairs of short intervals that may be linked."""
    if apart(cells_a, cells_b):
        return
    if len(a) <= LEAF and len(b) <= LEAF:
        yield *at, a @ b.T >= least
        return
    halves_a = (slice(0, len(a) // 2), slice(len(a) // 2, None)) if len(a) > LEAF else (slice(None),)
    halves_b = (slice(0, len(b) // 2), slice(len(b) // 2, None)) if len(b) > LEAF else (slice(None),)
    for x in halves_a:
        for y in halves_b:
            yield from joined(a[x], b[y], cells_a[x], cells_b[y], least, (at[0] + (x.start or 0), at[1] + (y.start or 0)))


def forest(edges: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The edges without those that close a circle."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    kept = []
    for a, b in edges:
        if top(a) != top(b):
            root[top(a)] = top(b)
            kept.append((a, b))
    return kept


def stars(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs (row, column) that connect what the links of two intervals connect, a few for each vector."""
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    first = linked.argmax(1)
    yield from zip(rows.tolist(), first[rows].tolist())
    name = np.where(linked.any(1), first, linked.shape[1])
    for column in columns.tolist():
        own = np.flatnonzero(linked[:, column])
        _, different = np.unique(name[own], return_index=True)
        yield from ((int(own[i]), column) for i in different)


def links(vectors: DataFrame, least: float) -> DataFrame:
    """(id, n, to): weights of linked vectors per id, and edges that connect what links connect.

    ``vectors`` has id, key, weight and embedding. Only equal keys are compared.
    """
    width = vectors.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0] or 1
    axes = principal(vectors, width)
    side = (2 - 2 * least) ** 0.5 * (1 + 1e-9)
    grid = [f"c{i}" for i in range(GRID)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = units(batch.column("embedding"), width)
                cell = np.zeros((len(own), GRID), np.int32)
                cell[:, :axes.shape[1]] = np.floor(own @ axes / side)
                rows = pa.array([x.tobytes() for x in own], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "key", "weight")), *map(pa.array, cell.T.copy()), rows],
                                                 names=["id", "key", "weight", *grid, "unit"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def block() -> pa.RecordBatch:
            cell = np.array([[r[c] for c in grid] for r in held], np.int32)
            return pa.record_batch({
                "block": pa.array([held[0]["id"]]), "key": pa.array([held[0]["key"]]),
                "low": pa.array([cell.min(0).tolist()], pa.list_(pa.int32())), "high": pa.array([cell.max(0).tolist()], pa.list_(pa.int32())),
                "rows": pa.array([np.array([[r["id"], r["weight"]] for r in held]).tobytes()], pa.binary()),
                "cells": pa.array([cell.tobytes()], pa.binary()), "units": pa.array([b"".join(r["unit"] for r in held)], pa.binary())})

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == BLOCK or held[0]["key"] != row["key"]):
                    yield block()
                    held = []
                held.append(row)
        if held:
            yield block()

    ordered = (vectors.mapInArrow(cells, f"id long, key long, weight long, {', '.join(f'{c} int' for c in grid)}, unit binary")
               .repartitionByRange("key", *grid, "id").sortWithinPartitions("key", *grid, "id"))
    made = tables.written(ordered.mapInArrow(blocks, "block long, key long, low array<int>, high array<int>, rows binary, cells binary, units binary"), "vector-blocks")

    spans = made.select("block", "key", "low", "high")
    near = spans.select("key", "block", "low", "high", F.explode(F.sequence(F.col("low")[0] - 1, F.col("high")[0] + 1)).alias("cell"))
    far = spans.select("key", F.col("block").alias("other"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                       F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("cell"))
    close = " and ".join(f"low[{i}] <= high2[{i}] + 1 and low2[{i}] <= high[{i}] + 1" for i in range(GRID))
    pairs = near.join(far, ["key", "cell"]).where("block <= other").where(close).select("block", "other").distinct()
    first = made.select("block", "rows", "cells", "units")
    second = made.select(*(F.col(c).alias(f"{c}2") for c in first.columns))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                (rows_a, rows_b), (cells_a, cells_b), (a, b) = (
                    [np.frombuffer(pair[c + end], kind).reshape(-1, n) for end in ("", "2")]
                    for c, kind, n in (("rows", np.int64, 2), ("cells", np.int32, GRID), ("units", np.float64, width)))
                same = pair["block"] == pair["block2"]
                count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                edges = []
                for i, j, linked in joined(a, b, cells_a, cells_b, least):
                    if same and i == j:
                        np.fill_diagonal(linked, False)
                    count_a[i:i + linked.shape[0]] += linked @ rows_b[j:j + linked.shape[1], 1]
                    if not same:
                        count_b[j:j + linked.shape[1]] += rows_a[i:i + linked.shape[0], 1] @ linked
                    if linked.any():
                        edges += ((int(rows_a[i + x, 0]), int(rows_b[j + y, 0])) for x, y in stars(linked))
                tree = forest(edges)
                some_a, some_b = count_a > 0, count_b > 0
                ids = np.concatenate([rows_a[some_a, 0], rows_b[some_b, 0], np.array([e[0] for e in tree], np.int64)])
                n = np.concatenate([count_a[some_a], count_b[some_b], np.zeros(len(tree), np.int64)])
                to = np.concatenate([ids[:len(ids) - len(tree)], np.array([e[1] for e in tree], np.int64)])
                yield pa.record_batch({"id": ids, "n": n, "to": to})

    met = pairs.join(first, "block").join(second, F.col("other") == F.col("block2")).drop("other")
    return tables.written(met.mapInArrow(compare, "id long, n long, to long"), "vector-links")


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Rows with equal labels and lengths are linked when their cosine is at least
    ``least``. Equal vectors are compared once, with their number. Vectors
    that are null or zero, or have null or non-finite components, and those
    without a label, are linked with nothing. Every row counts as a vector of its
    own, also where a vec_id repeats.
    """
    rows = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("embedding"))
    good, rest = rows.where(usable()), rows.where(~usable())
    one = tables.written(good.groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("least"))
                         .withColumn("id", F.monotonically_increasing_id()), "vectors")
    found = links(one.select("id", F.xxhash64("label", F.size("embedding")).alias("key"), "weight", "embedding"), least)
    counts = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    groups = components.connected(found.where("n = 0").select("id", "to")).toDF("id", "root")
    named = one.join(counts, "id", "left").join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    least_of = named.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = named.join(least_of, "root").select("label", "embedding", "component_id",
                                                  (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    linked = good.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings with the number of others of their label at a cosine of 0.98 or more."""
    return near_duplicates(tables.read(spark, source_dir, "embeddings"))
