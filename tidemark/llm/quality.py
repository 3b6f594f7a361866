"""Quality classifier over document statistics.

Random Fourier features approximate a Gaussian kernel over some twenty
statistics of a text. Each partition sums its part of the normal equations, a
ridge regression is solved from their total, and an isotonic map fitted on
other labelled rows turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm import calibration, tables, words

#: Byte classes whose shares of a text are statistics.
CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"?-()",
           b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b"\n", b" \t\r", bytes(range(128, 256)))
STATISTICS = len(CLASSES) + 9
FEATURES = 256
WIDTH = 0.35
RIDGE = 1e-3
SEED = 8
#: One labelled row in this many calibrates and doesn't train.
CALIBRATE = 4


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics for each text of a block; an empty text has zeros."""
    hashes, start, end, of = words.words(data, offsets, words.SPACED)
    length = end - start
    bytes_in = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets, offsets[1:])])
    classes = np.stack([np.isin(np.arange(256), list(c)) for c in CLASSES], 1)
    out = np.zeros((len(offsets) - 1, STATISTICS))
    size = np.maximum(bytes_in.sum(1, keepdims=True), 1)
    share = bytes_in / size
    out[:, :len(CLASSES)] = np.sqrt(share @ classes)
    out[:, -1] = -(share * np.log2(np.maximum(share, 1e-12))).sum(1)
    for i, (a, b) in enumerate(zip(of, of[1:])):
        if a == b:
            continue
        own, n = hashes[a:b], b - a
        ordered = np.sort(own)
        edges = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
        counts = np.diff(edges, append=n)
        out[i, len(CLASSES):-1] = (
            np.log1p(n), np.log1p(len(edges)) / np.log1p(n), counts.max() / n,
            np.square(counts / n).sum() ** 0.5, np.mean(own[1:] == own[:-1]) if n > 1 else 0,
            np.mean(own[2:] == own[:-2]) if n > 2 else 0,
            length[a:b].mean(), np.log1p(length[a:b].max()))
    return out


@dataclass(frozen=True)
class Model:
    """What turns statistics into a probability of good quality."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibrate: calibration.Isotonic | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        frequencies = rng.normal(0, WIDTH, (stats.shape[1], FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ frequencies + phases) * (2 / FEATURES) ** 0.5
        return np.hstack([waves, np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights


def summed(frame: DataFrame, size: int, part) -> np.ndarray:
    """The sum over all batches of ``part(statistics, labels)``, a vector of ``size`` numbers."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                stats = np.frombuffer(b"".join(batch.column("stats").to_pylist())).reshape(-1, STATISTICS)
                total += part(stats, batch.column("label").to_numpy(zero_copy_only=False))
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    return (frame.select("stats", "label").mapInArrow(partial, "total binary").rdd
            .map(lambda row: np.frombuffer(row.total))
            .treeAggregate(np.zeros(size), np.add, np.add, depth=3))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    Every labelled row is used: three in four to train, the others to
    calibrate. A document with several labels has their rounded mean. Without
    labels every text scores 0.5.
    """
    def stats_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.blocks(batches):
            rows = [row.tobytes() for row in statistics(data, offsets)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "stats": pa.array(rows, pa.binary())})

    one = (labels.where("doc_id is not null and label is not null").groupBy("doc_id")
           .agg(F.round(F.avg("label")).cast("double").alias("label")))
    all_stats = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(stats_of, "doc_id long, stats binary")
    labelled = tables.written(all_stats.join(one, "doc_id"), "quality-statistics")
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATE)) == 0
    train = labelled.where(~apart)

    moments = summed(train, 2 * STATISTICS + 1,
                     lambda x, y: np.concatenate([[len(x)], x.sum(0), np.square(x).sum(0)]))
    n = max(moments[0], 1)
    mean = moments[1:STATISTICS + 1] / n
    spread = np.sqrt(np.maximum(moments[STATISTICS + 1:] / n - mean ** 2, 0))
    model = Model(mean, np.where(spread > 1e-9, spread, 1), np.zeros(FEATURES + 1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y])

    total = summed(train, (FEATURES + 1) * (FEATURES + 2), equations)
    left, right = total[:-FEATURES - 1].reshape(FEATURES + 1, -1), total[-FEATURES - 1:]
    weights = np.linalg.solve(left + RIDGE * n ** 0.5 * np.eye(FEATURES + 1), right)
    model = Model(model.mean, model.scale, weights)

    def raw_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = np.frombuffer(b"".join(batch.column("stats").to_pylist())).reshape(-1, STATISTICS)
                yield pa.record_batch({"raw": model.raw(stats), "label": batch.column("label")})

    scored = labelled.where(apart).select("stats", "label").mapInArrow(raw_of, "raw double, label double")
    return Model(mean, model.scale, weights,
                 calibration.fit(scored, F.col("raw"), F.col("label"), -0.5, 1.5))


def with_scores(docs: DataFrame, model: Model, name: str) -> DataFrame:
    """All rows and columns of ``docs`` and their probability of good quality, from ``text`` alone."""
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.blocks(batches):
            score = model.calibrate(model.raw(statistics(data, offsets)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(scores, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labels that aren't held out.

    Null and empty texts are scored as texts without words.
    """
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    labels = tables.read(spark, source_dir, "labels")
    model = fit(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    return (with_scores(docs, model, "score")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with their columns."""
    labels = tables.read(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = tables.free_name(docs, "score")
    return with_scores(docs, fit(docs, labels), score).where(F.col(score) >= 0.5).select(*docs.columns)
