"""How the tokens of two tokenizers line up over the same texts.

Both tokenizers cut a text into byte ranges. Where a token of either ends at the same
byte, a group closes: it holds the fewest tokens of both that cover the same bytes. Tokens
that overlap are linked, and links that many documents share tell which token of one vocabulary
stands for which of the other.

A very long text is cut into chunks that different tasks take. What a task knows
of its chunk is a fragment: tokens before the first byte where both tokenizers
end, closed groups, and tokens after the last such byte. Two neighbouring fragments make
one, in whatever order neighbours meet, so a text's fragments are joined as a tree.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import compiled_tokenizer, tables, words

#: Bytes from which a text is cut, and bytes of a chunk.
CHUNK = 1 << 16
#: Neighbouring fragments that one task joins.
FAN = 8
#: Bytes of text whose links are written as one row.
ROW_BYTES = 2 << 20
#: Bytes of such rows that a reader holds at once.
GROUP_BYTES = 8 << 20

TOKENS = ("a", "a_end", "b", "b_end")
DONE = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"
FRAGMENT = (f"row long, chunk int, ok boolean, closed boolean, {DONE}, "
            + ", ".join(f"{side}_{k} array<long>" for side in ("head", "tail") for k in TOKENS))
ROW = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
       "n_links array<long>, links binary, pairs array<long>, docs array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Coders:
    """Both tokenizers, and the bytes of the second one's pieces."""

    def __init__(self, first: str, second: bytes) -> None:
        import sentencepiece

        self.first = compiled_tokenizer.machine(first)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("pieces that go on after a space can't be cut at spaces")
        raw = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else b"" if self.second.is_control(i) or self.second.is_unknown(i)
               else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length = np.array([*map(len, raw)])
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Whether each text, which begins with a space, comes back from its tokens; ids and end bytes of those that do."""
        raw = data.tobytes()
        found = self.second.encode([raw[a + 1:b].decode() for a, b in zip(offsets, offsets[1:])], num_threads=1)
        n = np.array([*map(len, found)])
        b = np.fromiter(chain.from_iterable(found), np.int64, n.sum())
        text = np.repeat(np.arange(len(n)), n)
        size = np.diff(offsets)
        ok = (np.bincount(text, self.length[b], len(n)) == size) & (size > 1)
        keep = ok[text]
        b, text = b[keep], text[keep]
        length = self.length[b]
        end = np.cumsum(length)
        made = self.bytes[np.repeat(self.start[b] - end + length, length) + np.arange(length.sum())]
        same = np.repeat(ok, size)
        of = np.repeat(np.arange(len(n)), size)[same]
        ok[of[made != data[same]]] = False
        keep = ok[text]
        b, text = b[keep], text[keep]
        b_end = np.cumsum(self.length[b]) + np.append(0, np.cumsum(np.where(ok, 0, size)))[text]
        a, a_end = self.first.tokens(data, offsets)
        keep = ok[np.searchsorted(offsets, a_end) - 1]
        return ok, (a[keep].astype(np.int64), a_end[keep], b, b_end)


_coders: dict[tuple[int, int], Coders] = {}


def coders(first: str, second: bytes) -> Coders:
    """Both tokenizers, kept by the Python worker for its next tasks."""
    key = hash(first), hash(second)
    if key not in _coders:
        _coders[key] = Coders(first, second)
    return _coders[key]


_digits: list[np.ndarray] = []


def written_out(ids: np.ndarray, signs: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Decimal ids, each with a sign after it, and where each of them ends."""
    if not _digits or len(_digits[0]) <= ids.max(initial=0):
        names = np.char.mod("%d", np.arange(max(1 << 16, int(ids.max(initial=0)) + 1))).astype("S")
        _digits[:] = [np.pad(names.view(np.uint8).reshape(len(names), -1), ((0, 0), (0, 1))), np.char.str_len(names)]
    digits, length = np.take(_digits[0], ids, 0), _digits[1][ids]
    digits[np.arange(len(ids)), length] = signs
    return digits[digits != 0].tobytes(), np.cumsum(length + 1)


def grouped(a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes, np.ndarray]:
    """Links and their end bytes, end bytes of groups, and the groups written out with where each ends.

    The tokens cover the same bytes. Every byte where one of them ends closes one link.
    """
    low = min(a_end[0], b_end[0]) if len(a) else 0
    at_a, at_b = (np.bincount(x - low, minlength=1) for x in (a_end, b_end))
    at_both, until_a, until_b = at_a & at_b, np.cumsum(at_a), np.cumsum(at_b)
    before = np.cumsum(at_both) - at_both
    ends, common = np.flatnonzero(at_a | at_b), np.flatnonzero(at_both)
    links = a[(until_a - at_a)[ends]] << 32 | b[(until_b - at_b)[ends]]
    of_a, of_b = until_a[common], until_b[common]
    place_a = np.arange(len(a)) + np.append(0, of_b)[before[a_end - low]]
    place_b = np.arange(len(b)) + of_a[before[b_end - low]]
    ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    signs[place_a[of_a - 1]], signs[place_b[of_b - 1]] = ord("|"), ord(";")
    text, until = written_out(ids, signs)
    return links, ends + low, common + low, text, until[of_a + of_b - 1]


class Rows:
    """Documents' links, gathered until they fill a row of their own."""

    def __init__(self, part: int) -> None:
        self.block, self.size = part << 33, 0
        self.held: list[tuple[dict[str, list], np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, docs: dict[str, list], links: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
        """Takes documents with their links one after another, and gives a full row back."""
        pairs, link = np.unique(links, return_inverse=True)
        doc = np.repeat(np.arange(len(docs["n_links"])), docs["n_links"])
        placed = np.sort(doc << 32 | link)
        link = placed & 0xFFFFFFFF
        once = link[np.diff(placed, prepend=-1) != 0]
        self.held.append((docs, pairs, link.astype(np.uint32), np.bincount(once, minlength=len(pairs))))
        self.size += size
        if self.size >= ROW_BYTES:
            yield self.row()

    def row(self) -> pa.RecordBatch:
        """One row of ROW; its links are places in ``pairs``, sorted within each document."""
        pairs = np.unique(np.concatenate([h[1] for h in self.held]))
        docs, links = np.zeros(len(pairs), np.int64), []
        for _, own, link, count in self.held:
            place = np.searchsorted(pairs, own)
            docs[place] += count
            links.append(place[link].astype(np.uint32))
        columns = {k: [[x for h in self.held for x in h[0][k]]] for k in self.held[0][0]}
        row = pa.RecordBatch.from_pylist([{"block": self.block}])
        for name, kind in (("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                           ("groups_sha256", pa.string()), ("n_links", pa.int64())):
            row = row.append_column(name, pa.array(columns[name], pa.list_(kind)))
        row = row.append_column("links", pa.array([np.concatenate(links).view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary()))
        row = row.append_column("pairs", pa.array([pairs], pa.list_(pa.int64())))
        row = row.append_column("docs", pa.array([docs], pa.list_(pa.int64())))
        self.held, self.size, self.block = [], 0, self.block + 1
        return row


def short_texts(docs: DataFrame, first, second) -> DataFrame:
    """Rows of links of texts that one task takes whole; ``docs`` has doc_id and the text after a space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        both, rows = coders(first.value, second.value), Rows(TaskContext.get().partitionId())
        for batch, data, offsets in words.blocks(batches, block_bytes=compiled_tokenizer.BLOCK):
            ok, tokens = both.tokens(data, offsets)
            links, link_end, common, text, until = grouped(*tokens)
            counts = [np.diff(np.searchsorted(ends, offsets, "right")) for ends in (tokens[1], tokens[3], common, link_end)]
            cut = np.append(0, until)[np.searchsorted(common, offsets, "right")]
            hashes = [hashlib.sha256(text[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(cut, cut[1:])]
            columns = dict(zip(("n_a", "n_b", "n_groups", "n_links"), (c.tolist() for c in counts)))
            yield from rows.add(columns | {"doc_id": batch.column("doc_id").to_pylist(), "groups_sha256": hashes}, links, len(data))
        if rows.held:
            yield rows.row()

    return docs.mapInArrow(run, ROW)


def chunked(docs: DataFrame, size: int) -> DataFrame:
    """(row, doc_id, chunk, first, text): long texts cut before spaces that follow visible ASCII characters.

    Both tokenizers end a token there. A space that ends the text is no chunk of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(k).to_pylist() for k in ("row", "doc_id", "text"))):
                raw = text.encode()
                data = np.frombuffer(raw, np.uint8)
                places = np.flatnonzero((data[1:-1] == 32) & (data[:-2] > 32) & (data[:-2] < 127)) + 1
                wanted = np.searchsorted(places, np.arange(size, len(raw), size))
                cuts = [0, *np.unique(places[wanted[wanted < len(places)]]).tolist(), len(raw)]
                for chunk, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x], t) for x, t in ((row, pa.int64()), (doc_id, pa.int64()), (chunk, pa.int32()), (a, pa.int64()), (raw[a:b].decode(), pa.string()))],
                        ["row", "doc_id", "chunk", "first", "text"])

    return docs.mapInArrow(run, "row long, doc_id long, chunk int, first long, text string")


def closed(fragment: dict, tokens: list[np.ndarray]) -> None:
    """Adds groups to the closed ones of a fragment."""
    if len(tokens[0]):
        links, _, common, text, _ = grouped(*tokens)
        fragment["n_a"] += len(tokens[0])
        fragment["n_b"] += len(tokens[2])
        fragment["n_groups"] += len(common)
        fragment["groups"].append(text.decode())
        fragment["links"].append(links)


def fragment_of(row: int, doc_id: int | None, chunk: int, ok: bool, tokens: tuple[np.ndarray, ...]) -> dict:
    """A chunk's fragment, from its tokens with end bytes of the whole text."""
    a, a_end, b, b_end = tokens
    common = np.intersect1d(a_end, b_end, assume_unique=True)
    out = {"row": row, "doc_id": doc_id, "chunk": chunk, "ok": ok, "closed": len(common) > 0,
           "n_a": 0, "n_b": 0, "n_groups": 0, "groups": [], "links": []}
    low, high = (common[0], common[-1]) if len(common) else (np.inf, np.inf)
    parts = []
    for above, until in ((-1, low), (low, high), (high, np.inf)):
        of_a, of_b = (a_end > above) & (a_end <= until), (b_end > above) & (b_end <= until)
        parts.append([a[of_a], a_end[of_a], b[of_b], b_end[of_b]])
    closed(out, parts[1])
    return out | {"head": parts[0], "tail": parts[2]}


def joined(left: dict, right: dict) -> dict:
    """The fragment of two neighbouring ones."""
    ok = left["ok"] and right["ok"]
    out = left | {name: list(left[name]) for name in ("groups", "links")}  # closed() adds to these lists
    between = [np.concatenate(x) for x in zip(left["tail"] if left["closed"] else left["head"], right["head"])]
    if left["closed"] and right["closed"]:
        closed(out, between)
    else:
        out["tail" if left["closed"] else "head"] = between
    if right["closed"]:
        for name in ("n_a", "n_b", "n_groups", "groups", "links"):
            out[name] = out[name] + right[name]
        out |= {"closed": True, "tail": right["tail"]}
    return out | {"ok": ok}


def to_row(fragment: dict) -> dict:
    """The fragment as a row of FRAGMENT."""
    out = {k: fragment[k] for k in ("row", "doc_id", "chunk", "ok", "closed", "n_a", "n_b", "n_groups")}
    out["groups"] = "".join(fragment["groups"])
    out["links"] = np.concatenate([np.empty(0, np.int64), *fragment["links"]])
    return out | {f"{side}_{k}": v for side in ("head", "tail") for k, v in zip(TOKENS, fragment[side])}


def from_row(row: dict) -> dict:
    """The fragment of a row of FRAGMENT."""
    sides = {side: [np.array(row[f"{side}_{k}"], np.int64) for k in TOKENS] for side in ("head", "tail")}
    return row | sides | {"groups": [row["groups"]], "links": [np.array(row["links"], np.int64)]}


def arrow_schema() -> pa.Schema:
    """FRAGMENT for Arrow."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in FRAGMENT.split(", "))])


def long_texts(docs: DataFrame, first, second, size: int) -> DataFrame:
    """Rows of links of texts that several tasks share; ``docs`` has row, doc_id and the text after a space."""
    schema = arrow_schema()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = coders(first.value, second.value)
        for batch in batches:
            for row, doc_id, chunk, start, text in zip(*(batch.column(k).to_pylist() for k in ("row", "doc_id", "chunk", "first", "text"))):
                data = np.frombuffer(text.encode(), np.uint8)
                ok, (a, a_end, b, b_end) = both.tokens(data, np.array([0, len(data)]))
                found = fragment_of(row, doc_id, chunk, bool(ok[0]), (a, a_end + start, b, b_end + start))
                yield pa.RecordBatch.from_pylist([to_row(found)], schema)

    def join(table: pa.Table) -> pa.Table:
        rows = [from_row(r) for r in table.sort_by("chunk").to_pylist()]
        out = rows[0]
        for row in rows[1:]:
            out = joined(out, row)
        return pa.Table.from_pylist([to_row(out | {"chunk": rows[0]["chunk"] // FAN})], schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows = Rows(1 << 29 | TaskContext.get().partitionId())
        for batch in batches:
            for row in batch.to_pylist():
                out, whole = from_row(row), fragment_of(0, None, 0, True, (np.empty(0, np.int64),) * 4)
                whole |= {"closed": True}  # a text's first byte is where both tokenizers begin
                out = joined(whole, out) if out["ok"] else whole
                text, links = "".join(out["groups"]), np.concatenate([np.empty(0, np.int64), *out["links"]])
                named = {k: [out[k]] for k in ("n_a", "n_b", "n_groups")} | {"n_links": [len(links)], "doc_id": [row["doc_id"]]}
                named["groups_sha256"] = [hashlib.sha256(text[:-1].encode()).hexdigest() if text else ""]
                yield from rows.add(named, links, len(text))
        if rows.held:
            yield rows.row()

    found = tables.written(chunked(docs, size).repartition("row", "chunk").mapInArrow(run, FRAGMENT), "token-fragments")
    most = found.agg(F.coalesce(F.max("chunk"), F.lit(0))).first()[0]
    if most:
        while most:
            found = found.groupBy("row", F.floor(F.col("chunk") / FAN).alias("next")).applyInArrow(join, FRAGMENT)
            most //= FAN
        # A task that joined and finished would need two Python workers. Both stay for later
        # tasks, so in the end twice as many workers would hold the tokenizers.
        found = tables.written(found, "token-fragments")
    return found.mapInArrow(finish, ROW)


def scored(rows: DataFrame) -> DataFrame:
    """RESULT for each document in rows of links, with their corpus-wide counts."""
    held = rows.select("block", F.posexplode(F.arrays_zip("pairs", "docs"))).select("block", "pos", "col.pairs", "col.docs")
    count = held.groupBy("pairs").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    top = count.groupBy("a").agg(F.max("count").alias("top"))
    count = count.join(top, "a").select("pairs", "count", (F.col("count") == F.col("top")).alias("best"))
    found = held.join(count, "pairs").groupBy("block").agg(F.collect_list(F.struct("pos", "count", "best")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                n_links = row["n_links"].values.to_numpy()
                link = np.frombuffer(row["links"].as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).reshape(-1)
                sums = [np.zeros(len(n_links), np.int64)] * 2
                if len(link):
                    known, cut = row["found"].values, np.append(0, np.cumsum(n_links))
                    for i, name in enumerate(("best", "count")):
                        by_pair = np.zeros(len(known), np.int64)
                        by_pair[known.field("pos").to_numpy()] = known.field(name).to_numpy(zero_copy_only=False)
                        sums[i] = np.diff(np.append(0, np.cumsum(by_pair[link]))[cut])
                yield pa.record_batch({name: row[name].values for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                                      | {"n_best": sums[0], "count_sum": sums[1], "groups_sha256": row["groups_sha256"].values})

    return (rows.drop("pairs", "docs").join(found.hint("shuffle_hash"), "block", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "found").mapInArrow(run, RESULT))


def aligned(docs: DataFrame, first: str, second: str, chunk: int = CHUNK) -> DataFrame:
    """Groups and links of each text's tokens: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``docs`` has doc_id and text. ``first`` is the file of a byte-level byte-pair
    tokenizer (A), which gets the text after a space, ``second`` a sentencepiece
    model (B), which adds that space. Special tokens' strings are plain text. A
    link's count is the number of rows whose texts hold its two ids linked;
    ``n_best`` counts the links that no other link of the same A id exceeds.
    ``groups_sha256`` digests the groups as a1,a2|b1;a3|b2,b3. Texts that are null or
    empty, or that B can't give back byte by byte, have no tokens: zeros and an empty digest.
    Rows that share a doc_id each get their own row. Texts over ``chunk`` bytes are cut.
    """
    context = docs.sparkSession.sparkContext
    with open(first, encoding="utf-8") as file:
        a = context.broadcast(file.read())
    with open(second, "rb") as file:
        b = context.broadcast(file.read())
    text = F.concat(F.lit(" "), F.coalesce(F.make_valid_utf8("text"), F.lit("")))
    spaced = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    large = F.octet_length("text") > chunk
    rows = short_texts(spaced.where(~large).drop("row"), a, b).union(long_texts(spaced.where(large), a, b, chunk))
    return scored(tables.written(rows, "token-links", GROUP_BYTES))


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' tokens of a 50k byte-pair vocabulary against those of a 32k sentencepiece one."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned(tables.read(spark, source_dir, "documents"),
                   os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
