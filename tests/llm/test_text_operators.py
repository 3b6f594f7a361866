"""Joins, decontamination, licenses and shards against plain rules on invented texts."""

import base64
import itertools
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCS, documents, lower
from tidemark.llm import decontaminate, licenses, ngram_join, tables, token_shards


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS)


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


@pytest.mark.parametrize("size, at_least", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_classes_equal_those_of_all_pairs(docs, size, at_least):
    sets = {i: shingles(t, size) for i, t, *_ in documents()}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and len(x & y) >= at_least * len(x | y):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.classes(docs, size, at_least).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(set(root.values())) < len(root)


def test_linked_compares_members_that_leaders_leave_open():
    # A chain: each set is close to the next one only.
    sets = [np.arange(i * 5, i * 5 + 100, dtype=np.uint64) for i in range(8)]
    pairs = ngram_join.linked(list(range(8)), [100] * 8, sets, Fraction(9, 10))
    assert len(pairs) == 7


def test_linked_compares_many_sets_that_are_almost_linked_at_once(monkeypatch):
    # Invented copies of one set, each with another tenth replaced: all are close and none are linked.
    sets = [np.arange(400, dtype=np.uint64) for _ in range(300)]
    for i, s in enumerate(sets):
        s[(i * 7 + np.arange(40)) % 400] = 1000 + 40 * i + np.arange(40)
    passes = []
    searched = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *a, **k: passes.append(1) or searched(*a, **k))
    assert ngram_join.linked(list(range(300)), [400] * 300, sets, Fraction(9, 10)) == []
    assert len(passes) <= 300  # not one for each of 44,850 pairs


def test_one_of_each_keeps_columns_and_rows_without_words(spark, docs):
    kept = ngram_join.one_of_each(docs.withColumn("row", docs.doc_id))
    assert kept.columns == [*docs.columns, "row"]
    texts = [r.text for r in kept.collect()]
    assert None in texts and "" in texts and texts.count(documents()[3][1]) <= 1
    assert ngram_join.one_of_each(docs.limit(0)).count() == 0


def test_benchmark_words_are_hit_and_removed(spark, docs):
    rows = documents()
    long = [r for r in rows if r[1] and len(r[1].split()) > 40]
    items = [("a", " ".join(long[0][1].split()[5:25])), ("b", "-".join(long[1][1].split()[:4]).upper()), ("c", "one"),
             ("d", None), ("e", "?!"), ("b", "not there at all"), ("f", " ".join(long[0][1].split()[5:25]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def found(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for item, text in items:
        own = found(text)
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item)
    expected = {}
    for i, text, *_ in rows:
        own, hit, names = found(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(own[k:k + size])]
        expected[i] = len(own), len(hit), sorted(names)
    got = {r.doc_id: (r.h.n_words, sum(s.end - s.first for s in r.h.spans), list(r.h["items"]))
           for r in decontaminate.scan(docs, benchmark, "h").collect()}
    assert got == expected and any(n for _, n, _ in got.values())
    clean = decontaminate.clean(docs, benchmark)
    assert clean.columns == docs.columns
    assert not any(r.h.spans for r in decontaminate.scan(clean, benchmark, "h").collect())
    untouched = {i for i, (_, n, _) in expected.items() if not n}
    assert {r.doc_id: r.text for r in clean.collect() if r.doc_id in untouched} == {r[0]: r[1] for r in rows if r[0] in untouched}
    assert decontaminate.clean(docs, benchmark.limit(0)).count() == len(rows)


def test_licenses_are_found_where_they_stand(spark):
    filler = "plain words " * 50
    rows = [(1, f"{filler}Released under the\nMIT License. {filler}"), (2, filler), (3, None), (4, ""), (5, "MIT License"),
            (6, licenses.NOTICES["ISC"] + " " + filler + licenses.NOTICES["ISC"])]
    notices = spark.createDataFrame(list(licenses.NOTICES.items()), "license string, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.license, r.first_word) for r in licenses.scan(docs, notices).collect()}
    own = len(licenses.NOTICES["ISC"].replace("and/or", "and or").split())
    assert got == {(1, "MIT", 100), (6, "ISC", 0), (6, "ISC", own + 100)}
    assert licenses.scan(docs, notices.limit(0)).count() == 0


def test_related_licenses_are_told_apart(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
    third = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")
    texts = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction",
        "GPL-2.0": gnu.format("General Public License", "2"), "GPL-3.0": gnu.format("General Public License", "3"),
        "LGPL-2.1": gnu.format("Lesser General Public License", "2.1"), "LGPL-3.0": gnu.format("Lesser General Public License", "3"),
        "AGPL-3.0": gnu.format("Affero General Public License", "3"), "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + "3. " + third,
        "BSD-4-Clause": bsd + "3. All advertising materials mentioning features or use of this software must display the following "
                              "acknowledgement: This product includes software developed by the organization. 4. " + third,
    }
    rows = [*texts.items(), ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
            ("Apache-2.0", "Apache License\n  Version 2.0, January 2004\n")]
    docs = spark.createDataFrame([(i, f"file header {text} and code") for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.told_apart(licenses.scan(docs, licenses.usual_notices(spark))).collect())
    assert got == [(i, name) for i, (name, _) in enumerate(rows)]


def test_slots_are_a_permutation():
    for size in (1, 2, 5, 1000):
        slots = token_shards.permuted(np.arange(size), size, 5)
        assert sorted(slots) == list(range(size))
    assert list(slots) != list(range(1000))


def test_shards_hold_every_text_once_and_resume(spark, docs, tmp_path):
    import tiktoken

    made = token_shards.shards(docs, token_shards.vocabulary_file(), length=64, per_shard=16).cache()
    files = token_shards.save(made, str(tmp_path / "out"))
    assert all(r.written for r in files.collect())
    assert not any(r.written for r in token_shards.save(made, str(tmp_path / "out")).collect())
    with open(token_shards.vocabulary_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=token_shards.SPLIT, mergeable_ranks=ranks, special_tokens={})
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "out").iterdir()))
    n = len(data) // 128
    slots = token_shards.permuted(np.arange(n), n, 5)
    ids = np.frombuffer(data, np.uint16).reshape(n, 64)[slots].ravel()
    parts = np.split(ids, np.flatnonzero(ids == 50256) + 1)
    texts = [coder.decode([i for i in part.tolist() if i != 50256]) for part in parts]
    assert sorted(filter(None, texts)) == sorted(r[1] for r in documents() if r[1])
    assert token_shards.shards(docs.limit(0), token_shards.vocabulary_file()).count() == 0


def test_saved_shards_are_those_asked_for(spark, docs, tmp_path):
    packed = str(tmp_path / "sequences")
    token_shards.sequences(docs.repartition(3), token_shards.vocabulary_file(), 64).write.parquet(packed)
    def made(key):
        return token_shards.bound_shards(spark.read.parquet(packed).repartition(5), 16, key)
    def stored():
        return {p.name: p.read_bytes() for p in (tmp_path / "out").iterdir()}
    token_shards.save(made(5), str(tmp_path / "out")).collect()
    first = stored()
    assert not any(r.written for r in token_shards.save(made(5), str(tmp_path / "out")).collect())
    token_shards.save(made(6), str(tmp_path / "out")).collect()
    assert stored() == {f"shard-{r.shard:08d}.bin": bytes(r.data) for r in made(6).collect()} != first


@pytest.mark.parametrize("run", [" ", "\n", "a", "é"])
def test_texts_of_one_endless_run_come_back_from_their_tokens(spark, run):
    import tiktoken

    text = f"before {run * 2_000_000}after"
    rows = token_shards.sequences(spark.createDataFrame([(1, text)], "doc_id long, text string"), token_shards.vocabulary_file(), 64).collect()
    with open(token_shards.vocabulary_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=token_shards.SPLIT, mergeable_ranks=ranks, special_tokens={})
    ids = np.frombuffer(b"".join(r.tokens for r in sorted(rows, key=lambda r: r.place)), np.uint16)
    assert coder.decode(ids[:int(np.argmax(ids == 50256))].tolist()) == text


def test_stretches_keep_the_tokens_of_ordinary_texts(spark):
    import random

    import tiktoken

    with open(token_shards.vocabulary_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=token_shards.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    text = "".join(draw.choice(["a", "don't", "  ", "\n\n", "!?", "12", "é", "\x1f", "　", "\r\n"]) + draw.choice(["", " "]) for _ in range(60_000))
    parts = list(token_shards.stretches(text))
    assert len(parts) > 2 and "".join(parts) == text
    assert [i for part in parts for i in coder.encode_ordinary(part)] == coder.encode_ordinary(text)


def test_texts_with_likely_partners_are_selected_without_a_shuffle(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), F.lit(40)), lambda i: F.when(F.col("id") < 30, i).otherwise(F.xxhash64("id", i)).cast("string")),
        F.col("id").cast("string")).alias("text"))
    known = tables.written(ngram_join.profiles(docs, 3), "test")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = ngram_join.likely(docs, known, 3, Fraction(9, 10))
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r.text for r in docs.where("doc_id < 30").collect()} <= {r.text for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
