"""Removal of long byte strings that occur more than once in a corpus.

A window is a string of a given length. Each window has an anchor, its short
string with the least hash, so equal windows have equal anchors at equal places.
Successive windows with one anchor make a run. That settles most of the corpus
from a few numbers per run: an anchor that occurs once has no repeated window,
and runs with equal texts are repeated as a whole. Only runs that share
an anchor but not their text have their windows compared one by one, by two
independent hashes of 95 bits together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packed, tables, words

ANCHOR = 64
#: The second hash is a polynomial over the field of this prime. Strings can have equal
#: sums modulo 2**64 by their pattern alone, whatever the base; those differ here.
PRIME = np.uint64(2**31 - 1)
RADIX = 1_284_865_837


def sums(data: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any string of the block."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * words.powers(words.BASE, len(data)), out=out[1:])
    return out


def hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return words.mixed((total[end] - total[start]) * words.powers(words.INVERSE, len(total))[start] + (end - start).astype(np.uint64))


_field_powers: dict[int, np.ndarray] = {}


def field_powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo PRIME, kept for the next block."""
    have = _field_powers.get(base, np.ones(1, np.uint64))
    while len(have) < n:
        have = np.append(have, have * np.uint64(pow(base, len(have), int(PRIME))) % PRIME)
    _field_powers[base] = have
    return have[:n]


def field_sums(data: np.ndarray) -> np.ndarray:
    """Running sums that give the second hash of any string of the block."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * field_powers(RADIX, len(data)) % PRIME, out=out[1:])
    return out


def field_hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """31-bit hashes that don't depend on those of ``hashes``."""
    return (total[end] - total[start]) % PRIME * field_powers(pow(RADIX, -1, int(PRIME)), len(total))[start] % PRIME


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    n = len(values) - width + 1
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[:len(values)] = values
    parts = filled.reshape(-1, width)
    before = np.minimum.accumulate(parts, 1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], before[width - 1:width - 1 + n])


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first window, number of windows, anchor, name of the text) of each run in a block."""
    short = min(ANCHOR, length)
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    total = sums(data)
    place = np.arange(len(data) - short + 1)
    own = hashes(total, place, place + short)
    anchor = least(own >> np.uint64(32) << np.uint64(32) | place.astype(np.uint64), length - short + 1) & np.uint64(0xFFFFFFFF)
    text = np.searchsorted(offsets, np.arange(len(anchor)), "right") - 1
    inside = np.arange(len(anchor)) + length <= offsets[text + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1]) & inside
    first = np.flatnonzero(new)
    n = np.add.reduceat(inside, first) if len(first) else np.empty(0, np.int64)
    end = first + n - 1 + length
    name = words.mixed(hashes(total, first, end) ^ field_hashes(field_sums(data), first, end) << np.uint64(32))
    return text[first], first - offsets[text[first]], n, own[anchor[first].astype(np.int64)].view(np.int64), name.view(np.int64)


def joined_spans(first: np.ndarray, n: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Byte spans that windows cover, with those that touch or overlap made one."""
    order = np.argsort(first, kind="stable")
    start, end = first[order], np.maximum.accumulate((first + n - 1 + length)[order])
    cut = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return list(zip(start[cut].tolist(), end[np.append(cut[1:], len(start)) - 1].tolist()))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(row, first, n): repeated windows of ``docs`` (row, doc_id, text), as starts ``first`` .. ``first + n - 1``.

    ``row`` is the same for equal texts, which have equal repeats.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in words.blocks(batches):
            text, first, n, anchor, name = runs_of(data, offsets, length)
            yield pa.record_batch({"row": batch.column("row").to_numpy()[text], "first": first.astype(np.int32),
                                   "n": n.astype(np.int32), "anchor": anchor, "name": name})

    all_runs = tables.written(docs.select("row", "text").mapInArrow(runs, "row long, first int, n int, anchor long, name long"), "repeat-runs")
    kinds = all_runs.groupBy("anchor", "name").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "first", "n")).alias("one"))
    shared = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("times").alias("times")).where("times > 1")
    whole = all_runs.join(kinds.where("times > 1").select("anchor", "name"), ["anchor", "name"]).select("row", "first", "n")
    open_runs = (kinds.join(shared.where("kinds > 1").select("anchor"), "anchor")
                 .groupBy("one.row").agg(F.collect_list(F.struct("one.first", "one.n")).alias("runs")))

    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = packed.Packed({"window": 8, "second": 4, "row": 8, "at": 4}, buckets)
    back = packed.Packed({"deal": 4, "row": 8, "at": 4}, buckets)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            before = None
            for batch, data, offsets in words.blocks(batches):
                total, second = sums(data), field_sums(data)
                rows = zip(batch.column("row").to_pylist(), offsets.tolist(), batch.column("runs").to_pylist())
                for row, offset, own in rows:
                    if row == before:  # joined rows come in order, so copies follow each other
                        continue
                    before = row
                    at = np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in own])
                    yield {"window": hashes(total, at + offset, at + offset + length),
                           "second": field_hashes(second, at + offset, at + offset + length),
                           "row": np.full(len(at), row, np.int64).view(np.uint64), "at": at.astype(np.uint64)}
        return sent.dealt(parts(), "window")

    def equal(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        def alike(order: np.ndarray, *names: str) -> np.ndarray:
            """Those of ``order`` that agree with a neighbour in all named arrays."""
            same = np.zeros(len(order), bool)
            same[:-1] = np.logical_and.reduce([held[k][order[1:]] == held[k][order[:-1]] for k in names])
            same[1:] |= same[:-1].copy()
            return order[same]

        order = alike(np.argsort(held["window"]), "window")
        order = alike(order[np.lexsort((held["second"][order], held["window"][order]))], "window", "second")
        row, at = held["row"][order], held["at"][order]
        order = np.argsort(row, kind="stable")
        return back.dealt([{"deal": words.mixed(row[order]) >> np.uint64(32), "row": row[order], "at": at[order]}], "deal")

    def starts(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((held["at"], held["row"]))
        row, at = held["row"][order].view(np.int64), held["at"][order].view(np.int64)
        cut = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)))
        yield pa.record_batch({"row": row[cut], "first": at[cut].astype(np.int32),
                               "n": np.diff(cut, append=len(row)).astype(np.int32)})

    # Each table is written before the next shuffle starts, so texts and windows don't fill the disks together.
    open_runs = tables.written(open_runs, "repeat-open")
    likely = tables.perhaps_in(docs.select("row", "text"), open_runs).where("perhaps")
    open_texts = tables.written(likely.join(open_runs, "row").select("row", "text", "runs"), "repeat-texts")
    found = open_texts.mapInArrow(windows, sent.schema())
    some = tables.written(back.gathered(sent.gathered(found, equal, back.schema()), starts, "row long, first int, n int"), "repeat-windows")
    return whole.union(some).distinct()


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, kept, spans, n_bytes) for each row of ``docs`` (doc_id, text).

    ``kept`` has the UTF-8 bytes that no repeated string of ``length`` bytes
    covers, and ``spans`` the others as (first, end). Repeats may overlap and be
    in one text, but never reach from one text to the next. All are judged on the texts as they came. Null
    and short texts stay whole; a null one counts as empty.
    """
    kept = docs.select(F.xxhash64("text").alias("row"), F.col("doc_id").cast("long"), "text")
    found = tables.written(repeated_windows(kept, length).groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("runs")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        for batch, data, offsets in words.blocks(batches):
            rest, spans = [], []
            for a, b, own in zip(offsets, offsets[1:], batch.column("runs")):
                raw, gone = data[a:b], []
                if own.is_valid:
                    runs = own.values
                    gone = joined_spans(runs.field("first").to_numpy(), runs.field("n").to_numpy(), length)
                edges = [0, *(x for span in gone for x in span), len(raw)]
                rest.append(b"".join(raw[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2])))
                spans.append([{"first": x, "end": y} for x, y in gone])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "kept": pa.array(rest, pa.binary()),
                                   "spans": pa.array(spans, kind), "n_bytes": np.diff(offsets)})

    marked = tables.perhaps_in(kept, found)
    cut_up = marked.where("perhaps").join(found, "row", "left").select("doc_id", "text", "runs")
    whole = marked.where("not perhaps").select("doc_id", "text", F.lit(None).cast(found.schema["runs"].dataType).alias("runs"))
    return (cut_up.union(whole)
            .mapInArrow(cut, "doc_id long, kept binary, spans array<struct<first:int,end:int>>, n_bytes long"))


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document without byte strings of 400 that occur elsewhere too."""
    found = without_repeats(tables.read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
