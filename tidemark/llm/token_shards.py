"""Token sequences in training order, as fixed-stride binary shards.

Texts become token ids, packed into sequences of equal length. A keyed Feistel
permutation gives every sequence its slot in the training order, and each
range of slots becomes one shard: sequence s is at byte (s - first_slot) *
stride. A reader starts at any slot and goes on from there.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import tables

#: How the byte-pair vocabulary's texts were split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from which a text is encoded in stretches, and where a stretch may end without changing its tokens.
STRETCH = 1 << 14
BOUNDARY = re.compile(r"(?<=\S)[ \n]")
LENGTH = 2048
PER_SHARD = 1024
ROUNDS = 6
SHARD = pa.schema([("shard", pa.int64()), ("first_slot", pa.int64()), ("n_sequences", pa.int32()), ("n_tokens", pa.int64()),
                   ("stride", pa.int32()), ("sha256", pa.string()), ("data", pa.binary())])


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size-1, computed for each number by itself.

    The Feistel rounds permute the next power of four; a result beyond ``size``
    goes through them again until it's inside.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    seeds = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64) | np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for seed in seeds:
            turned = (right + seed) * seed
            turned = (turned ^ (turned >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((turned >> np.uint64(32)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def stretches(text: str) -> Iterator[str]:
    """The text in stretches that are encoded by themselves.

    A stretch ends before white space that follows a word. Where none comes for as long
    again (a million spaces or letters in a row), it ends anyway: the tokenizer's search
    for pieces fails on runs without bounds. Together the tokens always decode to the text.
    """
    start = 0
    while len(text) - start > 2 * STRETCH:
        found = BOUNDARY.search(text, start + STRETCH, start + 2 * STRETCH)
        end = found.start() if found else start + STRETCH
        yield text[start:end]
        start = end
    yield text[start:]


def sequences(docs: DataFrame, vocabulary: str, length: int) -> DataFrame:
    """(part, place, n_tokens, tokens): packed sequences of each partition's texts.

    The first id after the vocabulary ends every text and fills the last
    sequence of a partition. Null and empty texts leave only that id.
    """
    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from pyspark import TaskContext

        coder = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        end = len(shared.value)
        kind = np.uint16 if end < 1 << 16 else np.uint32
        part, place, held, n = TaskContext.get().partitionId(), 0, [], 0

        def packed(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            rows = -(-len(tokens) // length)
            filled = np.full(rows * length, end, kind)
            filled[:len(tokens)] = tokens
            real = np.minimum(length, len(tokens) - length * np.arange(rows))
            place += rows
            return pa.record_batch({
                "part": np.full(rows, part, np.int32), "place": np.arange(place - rows, place),
                "n_tokens": real.astype(np.int32), "tokens": pa.array([row.tobytes() for row in filled.reshape(-1, length)], pa.binary())})

        for batch in batches:
            for text in batch.column("text"):
                tokens = [coder.encode_to_numpy(part, disallowed_special=()) for part in stretches(text.as_py() or "")]
                held.append(np.concatenate([*tokens, [end]]).astype(kind))
                n += len(held[-1])
                if n >= 256 * length:
                    tokens = np.concatenate(held)
                    whole = n - n % length
                    yield packed(tokens[:whole])
                    held, n = [tokens[whole:]], n - whole
        if n:
            yield packed(np.concatenate(held))

    return docs.select("text").mapInArrow(run, "part int, place long, n_tokens int, tokens binary")


def shards(docs: DataFrame, vocabulary: str, length: int = LENGTH, per_shard: int = PER_SHARD, key: int = 5) -> DataFrame:
    """(shard, first_slot, n_sequences, n_tokens, stride, sha256, data), one row per shard.

    ``data`` holds the shard's sequences in training order, little-endian ids of
    two bytes (four for vocabularies of 65,536 ids or more). ``n_tokens`` counts
    ids without padding. Without documents there are no shards.
    """
    return bound_shards(tables.written(sequences(docs, vocabulary, length), "token-sequences"), per_shard, key)


def bound_shards(made: DataFrame, per_shard: int = PER_SHARD, key: int = 5) -> DataFrame:
    """The shards of a written table of ``sequences``.

    The same table always gives the same shards. Texts packed anew may fall into
    other sequences, so a run that was stopped goes on from the table that it wrote.
    """
    parts = made.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = parts.select("part", before.alias("start"))
    size = parts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permuted(batch.column("index").to_numpy(), size, key)
            yield pa.record_batch({"shard": slot // per_shard, "slot": slot, "n_tokens": batch.column("n_tokens"),
                                   "tokens": batch.column("tokens")})

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, n = None, [], 0

        def bound() -> pa.RecordBatch:
            data = b"".join(rows)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "first_slot": shard * per_shard, "n_sequences": len(rows), "n_tokens": n,
                "stride": len(rows[0]), "sha256": hashlib.sha256(data).hexdigest(), "data": data}], SHARD)

        for batch in batches:
            for own, tokens, real in zip(*(batch.column(c).to_pylist() for c in ("shard", "tokens", "n_tokens"))):
                if own != shard and rows:
                    yield bound()
                    rows, n = [], 0
                shard = own
                rows.append(tokens)
                n += real
        if rows:
            yield bound()

    indexed = made.join(F.broadcast(starts), "part").select((F.col("start") + F.col("place")).alias("index"), "n_tokens", "tokens")
    placed = indexed.mapInArrow(place, "shard long, slot long, n_tokens int, tokens binary")
    partitions = int(made.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.repartitionByRange(partitions, "shard").sortWithinPartitions("slot")
            .mapInArrow(bind, "shard long, first_slot long, n_sequences int, n_tokens long, stride int, sha256 string, data binary"))


def save(made: DataFrame, folder: str) -> DataFrame:
    """Writes each shard to ``folder`` as shard-<number>.bin; (shard, file, written) for each.

    ``folder`` is a URI or path that all executors reach. A file is kept if its
    bytes have the shard's sha256 and replaced otherwise, so a run that was stopped goes
    on where it ended if ``made`` comes from the same sequences. Files appear whole or
    not at all. Files of other shard numbers stay as they are.
    """
    def same(store: pyarrow.fs.FileSystem, file: str, row: dict) -> bool:
        if store.get_file_info(file).size != len(row["data"]):
            return False
        with store.open_input_stream(file) as there:
            return hashlib.sha256(there.read()).hexdigest() == row["sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(top)
        for batch in batches:
            for row in batch.to_pylist():
                file = f"{top}/shard-{row['shard']:08d}.bin"
                new = not same(store, file, row)
                if new:
                    own = f"{file}.{uuid.uuid4().hex}"
                    with store.open_output_stream(own) as out:
                        out.write(row["data"])
                    store.move(own, file)
                yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "file": file, "written": new}])

    return made.mapInArrow(run, "shard long, file string, written boolean")


def vocabulary_file() -> str:
    """The 50k byte-pair ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def training_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as shards of 2,048-token sequences in a fixed random order."""
    return shards(tables.read(spark, source_dir, "documents"), vocabulary_file())
