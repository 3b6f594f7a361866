"""Exact n-gram Jaccard join of whole documents, as classes of linked documents.

Documents are sets of word shingles. For a similarity of at least t, a set of
n shingles has to share ceil(t n) of them, so under any order of all shingles
two linked sets meet within their first n - ceil(t n) + 1. The join uses that
several times:

* First the order is that of the shingles' hashes. With a prefix that is longer by
  a shingles, linked sets share a of them there. Most sets don't share as many
  with all others together and end there, at the cost of a part of their shingles.
* From then on rare shingles come first. A set with too many shingles that no
  other set has can't be linked.
* The others have to meet under several orders that break ties differently.
  Sets that meet form groups, first under one order, then within these groups
  under the next.
* Within the final groups, sizes of intersections decide.

Once they're grouped, shingles are compared by 48 of their 64 bits.

Documents with equal sets are one set from the start. A large group of near
copies is compared block by block, and within a block only with one leader for
each star of linked sets, unless the triangle inequality of the Jaccard
distance leaves the answer open.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import components, packed, tables, words

ORDERS = 2
BLOCK = 1024


def needed(n: np.ndarray, at_least: Fraction) -> np.ndarray:
    """ceil(at_least * n)"""
    return -(-n * at_least.numerator // at_least.denominator)


def sets_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Blocks of rows, their texts' distinct shingles, and a 64-bit name of each set (0: empty)."""
    for batch, data, offsets in words.blocks(batches):
        hashes, _, _, of = words.words(data, offsets, words.SPACED)
        found, of = words.shingles(hashes, of, size)
        sets = [words.distinct(found[a:b]) for a, b in zip(of, of[1:])]
        names = np.array([words.mixed(s).sum() ^ np.uint64(len(s)) if len(s) else 0 for s in sets], np.uint64)
        yield batch, sets, words.mixed(names)


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, hash of id and text, number of distinct shingles and name of the set of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets, names in sets_of(batches, size):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "row": batch.column("row"),
                                   "n": pa.array([len(s) for s in sets], pa.int64()), "set": names.view(np.int64)})

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")
            .mapInArrow(run, "doc_id long, row long, n long, set long"))


def extra(n: np.ndarray, at_least: Fraction) -> np.ndarray:
    """Shingles that two linked sets share in their prefixes under the order of hashes, if the smaller has n."""
    return 1 + n * (at_least.denominator - at_least.numerator) // at_least.denominator


def met_by_hash(docs: DataFrame, size: int, at_least: Fraction) -> DataFrame:
    """(set, shared): how many shingles of a set's prefix are in other sets' prefixes, under the order of hashes."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = packed.Packed({"shingle": 6, "set": 8}, buckets)
    back = packed.Packed({"set": 8}, buckets)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for _, sets, names in sets_of(batches, size):
                first = np.unique(names, return_index=True)[1]
                n = np.array([len(sets[i]) for i in first])
                length = np.where(n > 0, np.minimum(n, n - needed(n, at_least) + extra(n, at_least)), 0)
                # The prefix has the least hashes; mixed again, they're spread over all buckets.
                least = np.concatenate([sets[i][:k] for i, k in zip(first, length)])
                yield {"shingle": words.mixed(least) >> np.uint64(16), "set": np.repeat(names[first], length)}
        return sent.dealt(parts(), "shingle")

    def common(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((held["set"], held["shingle"]))
        shingle, name = (held.pop(k)[order] for k in ("shingle", "set"))
        same = shingle[1:] == shingle[:-1]
        new = np.append(True, ~same | (name[1:] != name[:-1]))[:len(shingle)]
        shingle, name = shingle[new], name[new]
        same = np.append(shingle[1:] == shingle[:-1], False)
        return back.dealt([{"set": np.sort(name[same | np.append(False, same[:-1])])}], "set")

    def counted(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        name, shared = np.unique(held["set"], return_counts=True)
        yield pa.record_batch({"set": name.view(np.int64), "shared": shared.astype(np.int64)})

    found = sent.gathered(docs.select("text").mapInArrow(index, sent.schema()), common, back.schema())
    return back.gathered(found, counted, "set long, shared long")


def likely(docs: DataFrame, known: DataFrame, size: int, at_least: Fraction) -> DataFrame:
    """One text of each set that meets enough others under the order of hashes.

    A few more texts may come along. They have no partner, so the next step drops them, which
    costs less than a join that would shuffle all the chosen texts to keep them out.
    """
    up, down = at_least.numerator, at_least.denominator
    smallest = F.ceil(F.col("n") * up / down)  # the size of the smallest set that can be linked
    one = known.where("n > 0").groupBy("set").agg(F.min("row").alias("row"), F.min("n").alias("n"))
    chosen = tables.written(one.join(met_by_hash(docs, size, at_least), "set")
                            .where(F.col("shared") > F.floor(smallest * (down - up) / down)).select("row"), "ngram-likely")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    return tables.perhaps_in(texts, chosen).where("perhaps").select("text")


def shared_shingles(docs: DataFrame, size: int, at_least: Fraction) -> DataFrame:
    """The sets that may be linked: set, n, and their shingles that other sets have, rarest first."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = packed.Packed({"shingle": 6, "set": 8, "n": 4}, buckets)
    back = packed.Packed(sent.widths | {"sets": 4}, buckets)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for _, sets, names in sets_of(batches, size):
                n = np.array([len(s) for s in sets], np.uint64)
                yield {"shingle": np.concatenate(sets) >> np.uint64(16), "set": np.repeat(names, n.astype(np.int64)),
                       "n": np.repeat(n, n.astype(np.int64))}
        return sent.dealt(parts(), "shingle")

    def common(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(held["shingle"])
        value = held["shingle"][order]
        same = np.append(value[1:] == value[:-1], False)
        order = order[same | np.append(False, same[:-1])]
        shingle, name, n = (held.pop(k)[order] for k in ("shingle", "set", "n"))
        order = np.lexsort((name, shingle))
        shingle, name, n = shingle[order], name[order], n[order]
        new = np.append(True, (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1]))[:len(shingle)]
        shingle, name, n = shingle[new], name[new], n[new]
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])[:len(shingle)])
        count = np.diff(starts, append=len(shingle))
        spread = np.repeat(count, count).astype(np.uint64)
        kept = spread > 1
        order = np.argsort(name[kept])
        part = {"shingle": shingle, "set": name, "n": n, "sets": spread}
        return back.dealt([{k: v[kept][order] for k, v in part.items()}], "set")

    def by_set(held: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((held["shingle"], held["sets"], held["set"]))
        name, n, shingle, sets = (held.pop(k)[order] for k in ("set", "n", "shingle", "sets"))
        starts = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
        ends = np.append(starts[1:], len(name))
        enough = ends - starts >= needed(n[starts].astype(np.int64), at_least)
        starts, ends = starts[enough], ends[enough]
        for a in range(0, len(starts), 1000):
            s, e = starts[a:a + 1000], ends[a:a + 1000]
            yield pa.record_batch({
                "set": name[s].view(np.int64), "n": n[s].astype(np.int64),
                "shingles": pa.array([shingle[x:y].tobytes() for x, y in zip(s, e)], pa.binary()),
                "sets": pa.array([sets[x:y].astype(np.uint32).tobytes() for x, y in zip(s, e)], pa.binary())})

    found = sent.gathered(docs.select("text").mapInArrow(index, sent.schema()), common, back.schema())
    return back.gathered(found, by_set, "set long, n long, shingles binary, sets binary")


def prefixes(sets: DataFrame, order: int, at_least: Fraction) -> DataFrame:
    """(set, shingle) for the shared shingles in each set's prefix under one order."""
    seed = np.uint64(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(k).to_pylist() for k in ("set", "n", "shingles", "sets"))
            for name, n, raw, count in zip(*columns):
                shingle = np.frombuffer(raw, np.uint64)
                alone = n - len(shingle)
                length = n - int(needed(np.int64(n), at_least)) + 1 - alone
                first = np.lexsort((words.mixed(shingle ^ seed), np.frombuffer(count, np.uint32)))[:length]
                yield pa.record_batch({"set": np.full(length, name), "shingle": shingle[first].view(np.int64)})

    return sets.select("set", "n", "shingles", "sets").mapInArrow(run, "set long, shingle long")


def linked(names: list[int], sizes: list[int], sets: list[np.ndarray], at_least: Fraction) -> list[tuple[int, int]]:
    """Pairs that connect exactly the sets that chains of links connect; ``sizes`` ascend.

    Every set is compared with the leaders of stars, whose members are linked
    to their leader, and with a member only where the distances allow a link
    that isn't implied yet. One pass over the leaders' shingles gives the sizes of
    all their intersections with a set.
    """
    up, down = at_least.numerator, at_least.denominator
    far = 1 - up / down
    root = list(range(len(names)))
    stars: list[tuple[int, list[tuple[float, int]]]] = []
    pairs = []
    known, place = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(place, np.cumsum([*map(len, sets)])[:-1])
    inside = np.zeros(len(known), np.int32)
    # The stars' leaders: their shingles one after another, where each begins, their sizes, and their farthest members' distances.
    led, start = np.empty(len(place), np.int64), np.zeros(len(sets) + 1, np.int64)
    size, reach = np.zeros(len(sets), np.int64), np.full(len(sets), -1.0)

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    def compare(x: int, both: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether x is linked with sets of these sizes and intersections, and their distances."""
        either = sizes[x] + other - both
        return down * both >= up * either, 1 - both / either

    for x in range(len(names)):
        if not len(own[x]):
            continue
        inside[own[x]] = 1
        home, n = None, len(stars)
        # A star whose leader is smaller has no member that could be linked with x.
        low = int(np.searchsorted(size[:n], (1 - 2 * far) * sizes[x] - 1))
        if low < n:
            both = np.add.reduceat(np.take(inside, led[start[low]:start[n]], mode="clip"), start[low:n] - start[low], dtype=np.int32)
            links, distances = compare(x, both, size[low:n])
            for i in np.flatnonzero(links | (distances <= reach[low:n] + far + 1e-9)).tolist():
                leader, members = stars[low + i]
                close, distance = links[i], distances[i]
                if close:
                    home = home or (distance, low + i)
                elif top(x) != top(leader):
                    close = any(compare(x, inside[own[y]].sum(), sizes[y])[0] for d, y in members if abs(distance - d) <= far + 1e-9)
                if close and top(x) != top(leader):
                    root[top(x)] = top(leader)
                    pairs.append((names[x], names[leader]))
        if home:
            distance, star = home
            stars[star][1].append((distance, x))
            reach[star] = max(reach[star], distance)
        else:
            stars.append((x, []))
            size[n], start[n + 1] = sizes[x], start[n] + len(own[x])
            led[start[n]:start[n + 1]] = own[x]
        inside[own[x]] = 0
    return pairs


def links(sets: DataFrame, groups: DataFrame, at_least: Fraction) -> DataFrame:
    """Pairs of sets of the same group that connect what links connect, found block by block.

    The blocks that a set meets follow from ``groups`` (set, group) alone, so its shingles are joined last.
    """
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own"))))
    met = (groups.join(sizes, "group").withColumn("own", own)
           .withColumn("other", other)
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    met = tables.written(met.select("group", "low", "high", "set"), "ngram-blocks")

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "ascending"), ("set", "ascending")])
        values = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        pairs = linked(table.column("set").to_pylist(), table.column("n").to_pylist(), values, at_least)
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})

    return (sets.select("set", "n", "shingles").join(met, "set").select("group", "low", "high", "set", "n", "shingles")
            .groupBy("group", "low", "high").applyInArrow(run, "a long, b long"))


def classes(docs: DataFrame, size: int = 5, at_least: Fraction = Fraction(4, 5)) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Words are separated by white space, A-Z count as a-z, and a text with fewer
    words than ``size`` has its whole sequence as its only shingle. Rows are
    linked when their sets' Jaccard similarity is ``at_least`` that fraction;
    ``component_id`` is the smallest doc_id that links reach. Null or blank
    texts have no shingles and are linked with nothing. Rows that share a
    doc_id each get their own row.
    """
    known = tables.written(profiles(docs, size), "ngram-profiles")
    some = likely(docs.select(F.col("doc_id"), "text"), known, size, at_least)
    sets = tables.written(shared_shingles(some, size, at_least), "ngram-sets")
    groups = None
    for order in range(ORDERS):
        met = prefixes(sets, order, at_least)
        met = met.join(groups, "set") if order else met.withColumn("group", F.lit(0).cast("long"))
        first = met.groupBy("group", "shingle").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first < last")
        edges = met.join(first, ["group", "shingle"]).where("set > first").select("set", "first").distinct()
        groups = components.connected(edges)
        groups = tables.written(groups.union(groups.select("component", "component").distinct()).toDF("set", "group"), "ngram-groups")
    found = components.connected(links(sets, groups, at_least)).toDF("set", "root")
    roots = known.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("least")).join(found, "set", "left")
    least = roots.withColumn("root", F.coalesce("root", "set"))
    component = least.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = least.join(component, "root").select("set", "component_id")
    return (known.join(of_set, "set", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents whose sets of three-word shingles have a similarity of 0.9 or more."""
    return classes(tables.read(spark, source_dir, "documents"), 3, Fraction(9, 10))


def one_of_each(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``docs`` with one row of each class of near copies: five-word shingles, similarity 0.8 or more.

    ``stored`` as in :func:`tables.numbered`.
    """
    kept = tables.numbered(docs, "ngram-rows", stored)
    found = classes(kept.select(F.col("row").alias("doc_id"), "doc.text"))
    others = tables.written(found.where("doc_id != component_id").select(F.col("doc_id").alias("row")), "ngram-copies")
    return tables.without(kept, others).select("doc.*")
