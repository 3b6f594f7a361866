"""Benchmark passages in training texts, found through an FM-index for each shard.

A shard is a block of documents of about a megabyte. Its words become codes of
the benchmark's vocabulary; runs that are shorter than every window can't hold
one and are left out of the index. All windows are searched backwards at once,
and the word spans of their occurrences are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemark.llm import tables, words
from tidemark.llm.fm_index import FMIndex

#: Benchmark text that one pass over the documents searches for; more takes more passes.
PART_BYTES = 8 << 20
#: Passes that one stage makes. Each has a Python worker of its own in every task, so more go to further stages.
STAGE_PARTS = 4
HITS = "struct<n_words:bigint,spans:array<struct<first:int,end:int>>,items:array<string>>"
ARROW_HITS = pa.struct([("n_words", pa.int64()),
                        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
                        ("items", pa.list_(pa.string()))])


@dataclass(frozen=True)
class Windows:
    """Distinct windows of benchmark items as rows of vocabulary codes, aligned at their ends."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def windows_of(items: pa.RecordBatch, size: int) -> Windows:
    """Every run of ``size`` words of each item; an item of fewer words, but not none, is one window."""
    owners: dict[tuple[int, ...], set[str]] = {}
    for batch, data, offsets in words.blocks(iter([items])):
        hashes, _, _, of = words.words(data, offsets, words.LETTERS)
        for item, a, b in zip(batch.column("item_id").to_pylist(), of, of[1:]):
            own = hashes[a:b].tolist()
            for i in range(max(len(own) - size, 0) + 1 if own else 0):
                owners.setdefault(tuple(own[i:i + size]), set()).add(item)
    vocabulary = np.array(sorted({w for window in owners for w in window}), np.uint64)
    codes = np.zeros((len(owners), size), np.int64)
    for row, window in zip(codes, owners):
        row[size - len(window):] = np.searchsorted(vocabulary, np.array(window, np.uint64)) + 1
    return Windows(vocabulary, codes, np.array([len(w) for w in owners], np.int64), [sorted(x) for x in owners.values()])


def occurrences(hashes: np.ndarray, of: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(window, word position) of all occurrences within the texts of a shard."""
    at = np.searchsorted(windows.vocabulary, hashes)
    at[at == len(windows.vocabulary)] = 0
    known = windows.vocabulary[at] == hashes
    begins, ends = known.copy(), np.append(known[1:], False)
    begins[1:] &= ~known[:-1]
    ends = known & ~ends
    cut = of[1:-1][(of[1:-1] > 0) & (of[1:-1] < len(hashes))]
    begins[cut] = known[cut]
    ends[cut - 1] = known[cut - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long = last - first >= windows.lengths.min()
    first, length = first[long], (last - first)[long]
    if not len(first):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    start = np.cumsum(length + 1) - length - 1
    word = np.arange(start[-1] + length[-1] + 1) + np.repeat(first - start, length + 1)
    codes = at[np.minimum(word, len(at) - 1)] + 1
    codes[start + length] = 0
    which, place = FMIndex(codes, len(windows.vocabulary)).search(windows.codes, windows.lengths)
    return which, word[place]


def with_hits(docs: DataFrame, windows: Windows, name: str) -> DataFrame:
    """``docs`` with the windows' occurrences added to column ``name``."""
    again = name in docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch, data, offsets in words.blocks(batches):
            hashes, _, _, of = words.words(data, offsets, words.LETTERS)
            old = batch.column(name).to_pylist() if again else [None] * batch.num_rows
            rows = [{"n_words": b - a, "spans": (o or {}).get("spans", []), "items": (o or {}).get("items", [])}
                    for a, b, o in zip(of.tolist(), of[1:].tolist(), old)]
            which, place = occurrences(hashes, of, windows) if len(windows.items) else ([], np.empty(0, np.int64))
            text = np.searchsorted(of, place, "right") - 1
            order = np.lexsort((place, text))
            for i, group in zip(*grouped(text[order], order)):
                row, a = rows[i], int(of[i])
                spans = [(s["first"], s["end"]) for s in row["spans"]]
                spans += [(int(place[k]) - a, int(place[k] + windows.lengths[which[k]]) - a) for k in group]
                row["spans"] = [{"first": s, "end": e} for s, e in merged(spans)]
                row["items"] = sorted({*row["items"], *(x for w in {int(which[k]) for k in group} for x in windows.items[w])})
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(rows, ARROW_HITS)],
                                             names=[*kept, name])

    schema = StructType([*docs.select(*kept).schema.fields, StructField(name, StructType.fromDDL(f"x {HITS}")[0].dataType)])
    return docs.mapInArrow(run, schema)


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """The distinct values of sorted ``keys`` and the values of each."""
    names, starts = np.unique(keys, return_index=True)
    return names.tolist(), np.split(values, starts[1:])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def scan(docs: DataFrame, benchmark: DataFrame, name: str, size: int = 10) -> DataFrame:
    """``docs`` and a column ``name`` with the benchmark's traces in each text.

    Words are runs of letters, digits and characters from U+0080 on; A-Z count
    as a-z. A window is ``size`` successive words of an item, or a shorter item
    whole. The column has the text's number of words, the merged word spans
    that windows cover, and the sorted ids of the items whose windows occur. Null
    and empty texts have no words; such items, and an empty benchmark, match
    nothing. The benchmark reaches the executors in parts of bounded size, and
    what is found so far is written after every few parts, so that neither memory nor workers
    of a task grow with the benchmark.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + total // PART_BYTES
    for part in range(parts):
        if part and part % STAGE_PARTS == 0:
            docs = tables.written(docs, "benchmark_hits")
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        batch = own.combine_chunks().to_batches() or [pa.RecordBatch.from_pylist([], own.schema)]
        docs = with_hits(docs, windows_of(batch[0], size), name)
    return docs


def clean(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the words that benchmark windows cover.

    What stands between the words of a span goes with them. A column ``n_chars``
    follows the text. Other texts, rows and columns stay as they are.
    """
    name = tables.free_name(docs, "hits")
    found = scan(docs, benchmark, name, size)
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.blocks(batches):
            spans = batch.column(name).field("spans").to_pylist()
            texts = batch.column("text").to_pylist()
            for i, own in enumerate(spans):
                if own:
                    raw = data[offsets[i]:offsets[i + 1]]
                    _, start, end, _ = words.words(raw, np.array([0, len(raw)]), words.LETTERS)
                    edges = [0, *(x for s in own for x in (start[s["first"]], end[s["end"] - 1])), len(raw)]
                    texts[i] = b"".join(raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns], names=columns)

    out = found.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else out


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words that ten-word windows of the benchmark cover, and the items they come from."""
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    found = scan(docs, tables.read(spark, source_dir, "benchmark"), "hits")
    covered = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return (found.select("doc_id", "hits.n_words", covered.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))
