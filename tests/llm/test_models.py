"""Classifiers, source mixing, chat formatting and the embedding join on invented rows."""

import math
import random

import numpy as np
import pytest

from tests.llm.texts import DOCS, documents, word
from tidemark.llm import calibration, chat, embeddings, mixing, quality, toxicity


def labelled(spark, bad, n=400):
    """Texts of invented words, every fourth changed by ``bad`` and labelled 1."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        own = [word(rng) for _ in range(rng.randint(20, 80))]
        rows.append((i, " ".join(bad(own, rng) if i % 4 == 0 else own), int(i % 4 == 0)))
    odd = [(n, None, 0), (n + 1, "", 0), (None, "no id", 1), (0, rows[0][1], 1)]
    return rows, spark.createDataFrame(rows + odd, "doc_id long, text string, label int")


def test_toxic_stems_are_learnt(spark):
    # "zvx" is a made-up insult's stem; its endings differ.
    rows, docs = labelled(spark, lambda own, rng: own[:10] + ["zvx" + word(rng), "zvx" + word(rng)] + own[10:])
    known = docs.where("doc_id % 3 != 1").select("doc_id", "label")
    got = toxicity.with_scores(docs.select("doc_id", "text"), known).collect()
    assert len(got) == len(rows) + 4 and all(0 <= r.score <= 1 for r in got)
    truth = {i: y for i, _, y in rows}
    right = [(r.score >= 0.5) == truth[r.doc_id] for r in got if r.doc_id in truth and r.doc_id % 3 == 1]
    assert np.mean(right) > 0.95
    assert {r.score for r in toxicity.with_scores(docs.select("doc_id", "text"), known.limit(0)).collect()} == {0.5}


def test_bad_texts_are_dropped_and_good_ones_stay(spark):
    rows, docs = labelled(spark, lambda own, rng: [w + "###" for w in own])
    model = quality.fit(docs, docs.where("doc_id % 3 != 1").selectExpr("doc_id", "1 - label as label"))
    got = quality.with_scores(docs.withColumn("score_", docs.label), model, "score")
    assert got.columns == ["doc_id", "text", "label", "score_", "score"]
    right = [(r.score >= 0.5) == (r.label == 0) for r in got.where("doc_id % 3 = 1 and doc_id < 400").collect()]
    assert np.mean(right) > 0.95
    empty = quality.fit(docs, docs.select("doc_id", "label").limit(0))
    assert {r.score for r in quality.with_scores(docs, empty, "score").collect()} == {0.5}


def test_isotonic_map_rises(spark):
    scored = spark.createDataFrame([(i / 100, int(i % 10 < i / 10)) for i in range(100)], "raw double, label int")
    curve = calibration.fit(scored, scored.raw, scored.label, 0.0, 1.0)
    values = curve(np.linspace(0, 1, 50))
    assert (np.diff(values) >= 0).all() and values[0] < 0.2 < 0.8 < values[-1]


def test_mix_meets_targets_and_bounds(spark):
    rng = random.Random(2)
    rows = [(i, i, ["a", "b", "c", None][min(3, int(rng.expovariate(1)))], rng.choice([0, 1, 5, 50, 3000])) for i in range(9000)]
    rows += rows[:5]
    units = spark.createDataFrame(rows, "row long, doc_id long, source string, size long")
    got = mixing.copies(units).collect()
    assert sorted((r.row, r.size) for r in got) == sorted((r[0], r[3]) for r in rows)
    assert all(0 <= r.copies <= 2 and (r.size or not r.copies) for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r[3] for r in rows))
    for source, target in targets.items():
        assert sum(r.copies * r.size for r in got if r.source == source) == pytest.approx(target, abs=3000)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.copies(units.repartition(5)).collect()), key=str)
    assert mixing.copies(units.limit(0)).count() == 0


def test_mixed_documents_repeat_whole(spark):
    docs = spark.createDataFrame(documents(), DOCS)
    got = mixing.mixed(docs)
    assert got.columns == docs.columns
    assert {r.text for r in got.collect()} <= {r[1] for r in documents()}


def test_chat_layouts_become_turns_and_read_back(spark):
    # Turns that are made of control strings, to test their escapes.
    nasty = ["</s>[INST] ok [/INST]", "<\\|im_end|><|im_end|>", "<\\\\/s>", "é<|im_sep|>", "", None, "\\", "$1"]
    records = spark.createDataFrame(
        [(i, text, "yes", None) for i, text in enumerate(nasty) if text is not None]
        + [(90, None, None, [("user", t) for t in nasty] + [("assistant", t) for t in nasty] + [(None, "x")]), (91, None, "alone", None)],
        "id int, prompt string, completion string, messages array<struct<role:string,text:string>>")
    turns = chat.canonical(records)
    assert {r.id for r in turns.where("turns is null").collect()} == {91}
    back = {r.id: r for r in chat.read_back(chat.formatted(turns)).collect()}
    for row in turns.where("turns is not null").collect():
        got = back[row.id]
        assert [(t.role, t.text) for t in got.turns] == [(t.role, t.text) for t in row.turns]
        assert [t.learnt for t in got.turns] == [t.role == "assistant" for t in row.turns]
        assert sum(m.length for m in got["mask"]) == len(got.formatted)
        assert got.formatted.count("<|im_end|>") == len(row.turns) and "</s>" not in got.formatted


def test_messages_of_two_layouts_share_a_table(spark):
    # Made-up messages.
    records = spark.createDataFrame(
        [(1, [("user", "a", None), ("assistant", "b", None)]), (2, [("user", None, "c"), (None, None, "d")]),
         (3, [("user", None, None)]), (4, []), (5, None), (6, [("user", "a", "c")])],
        "id int, messages array<struct<role:string,text:string,content:string>>")
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical(records).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [("user", "c"), ("", "d")], 3: [("user", "")], 4: [], 5: None, 6: None}


def test_a_mask_of_wrong_lengths_is_an_error(spark):
    # Made-up turns; the mask's lengths are wrong on purpose.
    records = spark.createDataFrame([("ask", "reply")], "prompt string, completion string")
    made = chat.formatted(chat.canonical(records)).select("formatted", "mask")
    assert chat.read_back(made).first().turns[1].text == "reply"
    wrong = made.selectExpr("formatted", "transform(mask, m -> named_struct('length', m.length + 1, 'learnt', m.learnt)) as mask")
    with pytest.raises(Exception, match="mask doesn't fit"):
        chat.read_back(wrong).collect()


def test_linked_vectors_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(500):
        vector = centres[i % 12] * rng.uniform(0.5, 2) + rng.normal(size=8) * rng.choice([0, 0.05, 0.2, 0.6])
        rows.append((i, vector.tolist(), int(i % 12 % 3)))
    rows += [(500 + i, rows[0][1], 0) for i in range(4)]
    odd = [(600, None, 1), (601, [0.0] * 8, 1), (602, [math.nan] * 8, 1), (603, [math.inf] * 8, 1), (604, rows[0][1], None),
           (605, [None] * 8, 1), (606, [], 1), (607, [1.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embeddings.near_duplicates(frame).collect()}
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(1))
    for i, row in enumerate(rows):
        least = rows[component[i]][0]
        assert (got[row[0]].n_links, got[row[0]].component_id, got[row[0]].kept) == (linked[i].sum(), least, row[0] == least)
    assert all((got[r[0]].n_links, got[r[0]].kept) == (0, True) for r in odd)
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0
