"""Toxicity by class-conditional Kneser-Ney models of how words begin, go on and end.

Toxic and ordinary labelled texts each have a model of a word's next byte after
all that precedes it in the word. Both back off to shared counts over the whole
corpus, so a rare word gets its evidence from the longest beginning that it has
in common with others. A text's score is the mean likelihood ratio of its words,
toxic to ordinary: every word counts, and long texts gain nothing by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import calibration, tables, words

#: Labelled rows that train and calibrate; of more, an even sample by hash of doc_id.
FIT_ROWS = 50_000
#: One labelled row in this many calibrates and doesn't train.
CALIBRATE = 4
#: Bytes of a word that the models tell apart; what follows in longer words counts as equally likely for both.
DEPTH = 20
#: Taken off every class count, so that what one word of one text shows is left to the shared counts.
DISCOUNT = 1
LOW, HIGH = -4.0, 8.0


def looked_up(names: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted name among the sorted names, and whether it is there."""
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    return at, names[at] == wanted


def beginnings(data: np.ndarray, start: np.ndarray, end: np.ndarray,
               among: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 0, 1, 2, ... symbols: which words have so many, the name of what they begin with, and its place ``among`` sorted names.

    A word's end is its last symbol. Every word begins with the empty beginning, named 0.
    With ``among``, a word is left out from its first beginning on that isn't there.
    """
    low = words.LETTERS[data]
    total = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(low * words.powers(words.BASE, len(low)), out=total[1:])
    shift = words.powers(words.INVERSE, len(low) + 1)[start]
    which = place = np.arange(len(start))
    for depth in range(DEPTH + 1):
        which = which[end[which] - start[which] + 1 >= depth]
        first, last = start[which], end[which]
        name = words.mixed((total[np.minimum(first + depth, last)] - total[first]) * shift[which])
        name = np.where(first + depth > last, words.mixed(name + np.uint64(1)), name)
        if among is not None:
            place, there = looked_up(among, name)
            which, name, place = which[there], name[there], place[there]
        yield which, name, place


def kinds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash, first byte and end byte of the different words of each text."""
    names, start, end, of = words.words(data, offsets, words.LETTERS)
    text = np.repeat(np.arange(len(of) - 1), np.diff(of))
    _, one = np.unique(words.mixed(names + text.astype(np.uint64) * words.BASE), return_index=True)
    return text[one], names[one], start[one], end[one]


def class_counts(labelled: DataFrame) -> DataFrame:
    """(name, depth, parent, toxic, ordinary): different words of each text by beginning, for rows (text, label)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.blocks(batches):
            text, _, start, end = kinds(data, offsets)
            toxic = batch.column("label").to_numpy(zero_copy_only=False)[text] == 1
            parent = np.zeros(len(text), np.uint64)
            for depth, (which, name, _) in enumerate(beginnings(data, start, end)):
                found, first, at = np.unique(name, return_index=True, return_inverse=True)
                n = np.bincount(at, toxic[which], len(found)).astype(np.int64)
                yield pa.record_batch({"name": found.view(np.int64), "depth": np.full(len(found), depth, np.int32),
                                       "parent": parent[which[first]].view(np.int64),
                                       "toxic": n, "ordinary": np.bincount(at, minlength=len(found)) - n})
                parent[which] = name

    found = labelled.select("text", "label").mapInArrow(run, "name long, depth int, parent long, toxic long, ordinary long")
    return found.groupBy("name", "depth", "parent").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def shared_counts(docs: DataFrame, names: np.ndarray) -> np.ndarray:
    """Different words of each text by beginning, over all documents, for the sorted ``names``."""
    sent = docs.sparkSession.sparkContext.broadcast(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(sent.value), np.int64)
        for _, data, offsets in words.blocks(batches):
            _, hashes, start, end = kinds(data, offsets)
            _, one, texts = np.unique(hashes, return_index=True, return_counts=True)
            for which, _, place in beginnings(data, start[one], end[one], sent.value):
                np.add.at(n, place, texts[which])
        found = np.flatnonzero(n)
        yield pa.record_batch({"place": found.astype(np.int32), "n": n[found]})

    summed = docs.select("text").mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(names), np.int64)
    out[summed["place"].to_numpy()] = summed["n"].to_numpy()
    return out


def evidence(names: np.ndarray, depth: np.ndarray, parent: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray,
             everywhere: np.ndarray) -> np.ndarray:
    """Log of toxic over ordinary likelihood of a word whose longest known beginning is each of the sorted ``names``."""
    up, _ = looked_up(names, parent)
    below = depth > 0
    step, leave = np.zeros(len(names)), np.zeros(len(names))
    for sign, n in ((1, toxic), (-1, ordinary)):
        own = np.where(below, np.maximum(n - DISCOUNT, 0), 0)
        left = 1 - np.bincount(up, own, len(names)) / np.maximum(n, 1)
        chance = own / np.maximum(n[up], 1) + left[up] * everywhere / everywhere[up]
        step += sign * np.where(below, np.log(chance), 0)
        leave += sign * np.log(left)
    for d in range(1, DEPTH + 1):
        here = np.flatnonzero(depth == d)
        step[here] += step[up[here]]
    return step + leave


def raw_scores(data: np.ndarray, offsets: np.ndarray, names: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each text, the log of its words' mean likelihood ratio; without words the lowest score."""
    hashes, start, end, of = words.words(data, offsets, words.LETTERS)
    _, one, at = np.unique(hashes, return_index=True, return_inverse=True)
    ratio = np.zeros(len(one))
    for which, _, place in beginnings(data, start[one], end[one], names):
        ratio[which] = value[place]
    n = np.diff(of)
    total = np.bincount(np.repeat(np.arange(len(n)), n), np.exp(ratio)[at], len(n))
    return np.where(n > 0, np.log(np.maximum(total, 1e-9) / np.maximum(n, 1)), LOW)


def fit(docs: DataFrame, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Beginnings of words by name in ascending order, and their evidence, from ``labelled`` (text, label) and all ``docs``."""
    seen = class_counts(labelled).where(
        (F.col("toxic") > DISCOUNT) | (F.col("ordinary") > DISCOUNT) | (F.col("depth") == 0)).toArrow()
    if not seen.num_rows:
        return np.zeros(1, np.uint64), np.zeros(1)
    names, depth, parent, toxic, ordinary = (column.to_numpy() for column in seen.columns)
    order = np.argsort(names.view(np.uint64))
    names = names.view(np.uint64)[order]
    return names, evidence(names, depth[order], parent.view(np.uint64)[order], toxic[order], ordinary[order],
                           shared_counts(docs, names))


def with_scores(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text), learnt from ``labelled`` (doc_id, label 0 or 1).

    About ``fit_rows`` labelled documents are used at most, three in four for the
    models and the others to calibrate; that bounds what each task holds of the models. The shared
    counts cover all documents. Null and empty texts have the lowest evidence; without
    labels every text scores 0.5.
    """
    one = (labelled.where("doc_id is not null and label is not null").groupBy("doc_id")
           .agg(F.round(F.avg("label")).cast("int").alias("label")))
    share = min(1.0, fit_rows / max(one.count(), 1))
    one = F.broadcast(one.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) < int(share * (1 << 30))))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATE)) == 0
    names, value = fit(docs, docs.join(one, "doc_id").where(~apart))
    model = docs.sparkSession.sparkContext.broadcast((names, value.astype(np.float32)))

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.blocks(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "raw": raw_scores(data, offsets, *model.value)})

    scored = tables.written(docs.mapInArrow(raw, "doc_id long, raw double"), "toxicity")
    curve = calibration.fit(scored.join(one, "doc_id").where(apart), F.col("raw"), F.col("label"), LOW, HIGH)

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": curve(batch.column("raw").to_numpy())})

    return scored.mapInArrow(calibrated, "doc_id long, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels that aren't held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    labels = tables.read(spark, source_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return with_scores(docs, labels).select("doc_id", held_out.alias("held_out"), "score",
                                            (F.col("score") >= 0.5).cast("int").alias("predicted"))
