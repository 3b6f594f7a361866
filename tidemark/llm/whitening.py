"""Whitening of embeddings: uncorrelated components of unit variance.

Tasks sum their vectors and then their centred products, so that what is left to
solve has one row for each dimension, however many vectors there are. That
covariance matrix becomes a triangular factor by Cholesky with pivots, which
stops at the matrix's rank. Rotations of the factor's columns then make them
orthogonal: their squared lengths are the eigenvalues, and the columns of unit length are the
components. The products of the matrix aren't rotated themselves, so that small eigenvalues keep
their digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tables

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
#: Scaled entries from here on can't be summed exactly and count as not finite.
LARGEST = float(1 << 40)
#: Rows that are worked on at a time.
ROWS = 4096


def vectors(frame: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has finite entries only, with each entry as the whole number x."""
    def entry(c: Column) -> Column:
        scaled = c.cast("double") * SCALE
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled) + SHIFT)

    return (frame.select("vec_id", F.transform(vector, entry).alias("x"))
            .where((F.size("x") > 0) & F.forall("x", lambda x: x.isNotNull())))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows and their vectors as a matrix, a few thousand at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            yield part, pc.list_flatten(part.column("x")).to_numpy().reshape(part.num_rows, -1)


def summed(frame: DataFrame, of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of the matrices that ``of`` makes of blocks of vectors.

    Tasks add up their own blocks, and each row of the matrix is added up over
    all tasks by itself. Only the total reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, x in blocks(batches):
            total += of(x)
        if total.any():
            yield pa.record_batch({"row": np.arange(shape[0]), "values": pa.array(list(total), pa.list_(pa.float64()))})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch.column("row").to_pylist(), batch.column("values")):
                rows[row] = rows.get(row, 0) + values.values.to_numpy()
        if rows:
            yield pa.record_batch({"row": np.array([*rows]), "values": pa.array([*rows.values()], pa.list_(pa.float64()))})

    total = np.zeros(shape)
    for row in frame.select("x").mapInArrow(add, "row long, values array<double>").repartition("row").mapInArrow(
            merge, "row long, values array<double>").collect():
        total[row.row] = row["values"]
    return total


def triangular(matrix: np.ndarray) -> np.ndarray:
    """L of full column rank with L L' = ``matrix``, by Cholesky with the largest pivot first."""
    left = np.diag(matrix).copy()
    enough = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    columns: list[np.ndarray] = []
    while len(columns) < len(matrix) and left.max() > enough:
        pivot = int(left.argmax())
        column = matrix[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(matrix)))
        column /= np.sqrt(left[pivot])
        column[left == 0] = 0
        columns.append(column)
        left = np.maximum(left - column * column, 0)
        left[pivot] = 0
    return np.array(columns).T.reshape(len(matrix), len(columns))


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns; zero ones are left out.

    One-sided Jacobi: in each step, pairs of columns that have nothing in common
    are turned until they're orthogonal. The pairs are those of a round-robin
    tournament, so that every two columns meet once in a sweep.
    """
    factor = triangular(matrix)
    n = factor.shape[1]
    if n % 2:
        factor = np.column_stack([factor, np.zeros(len(factor))])
    seats = np.arange(factor.shape[1])
    turned = n > 1
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            left, right = seats[:len(seats) // 2], seats[::-1][:len(seats) // 2]
            a, b = factor[:, left], factor[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            todo = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if todo.any():
                turned |= bool((np.abs(ab) > 1e-14 * np.sqrt(aa * bb)).any())
                slope = np.where(todo, bb - aa, 1) / np.where(todo, 2 * ab, 1)
                tangent = np.where(todo, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
                cosine = 1 / np.hypot(1, tangent)
                factor[:, left], factor[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    length = np.sqrt((factor * factor).sum(0))
    order = np.argsort(-length, kind="stable")[:n]
    return length[order] ** 2, factor[:, order] / length[order]


def whitened(frame: DataFrame, vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each usable row and component.

    Each entry c counts as the whole number x = floor(64 c) + 1000000. Rows whose
    vector is null, empty, or has null or non-finite entries (or some beyond
    2^34) are left out; the others need one common length. ``whitened`` is x
    without its mean, projected on the component and divided by its standard deviation.
    ``deviation`` is the sum of (n x - S)^2 over all dimensions, where S sums x over
    all n rows; null if it's too large for a long. ``explained`` is the component's
    share of the variance, and ``identity_error`` how far the covariance of the results is from the
    identity at most. Components without variance are left out, so equal vectors
    alone give no rows. Rows that share a vec_id each get their own rows.
    """
    rows = vectors(frame, vector)
    lengths = (rows.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy("length").limit(2).collect())
    if len(lengths) > 1:
        raise ValueError(f"vectors have {lengths[0].length} and {lengths[1].length} entries")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if not lengths:
        return frame.sparkSession.createDataFrame([], schema)
    dims, n = lengths[0]
    sums = [int(s) for s in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("s"))
            .orderBy("pos").toPandas()["s"]]
    middle = np.array([s // n for s in sums])  # the mean's whole part, and the rest of n times the mean
    rest = np.array([s % n for s in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - middle) - rest / n

    values, ways = components(summed(rows, lambda x: centred(x).T @ centred(x), (dims, dims)) / n)
    kept = min(most, len(values))
    if not kept:
        return frame.sparkSession.createDataFrame([], schema)
    explained = values[:kept] / values.sum()
    turn = ways[:, :kept] / np.sqrt(values[:kept])
    mean = summed(rows, lambda x: (centred(x) @ turn).sum(0)[None], (1, kept))[0] / n

    def spread(x: np.ndarray) -> np.ndarray:
        white = centred(x) @ turn - mean
        return white.T @ white

    error = float(np.abs(summed(rows, spread, (kept, kept)) / n - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches):
            off = n * (x - middle).astype(object) - rest if n * float(np.abs(x - middle).max() + 1) >= 1 << 62 else n * (x - middle) - rest
            exact = (off.astype(float) ** 2).sum(1) < float(1 << 62)
            deviation = np.where(exact, (np.where(exact[:, None], off, 0) ** 2).sum(1), 0).astype(np.int64)
            deviation = pa.array(np.repeat(deviation, kept), mask=np.repeat(~exact, kept))
            count = len(x) * kept
            yield pa.record_batch({
                "vec_id": part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), kept))),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)), "n": np.full(count, n),
                "deviation": deviation, "whitened": (centred(x) @ turn).reshape(-1), "explained": np.tile(explained, len(x)),
                "identity_error": np.full(count, error)})

    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their 32 strongest components."""
    return whitened(tables.read(spark, source_dir, "embeddings"))
