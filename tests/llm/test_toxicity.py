"""Likelihoods of words by class, against the plain formula, and scores of unseen texts."""

import math
import random
from collections import Counter

import numpy as np

from tests.llm.texts import word
from tidemark.llm import toxicity


def path(text):
    """The beginnings of a word with its end as last symbol, the empty one first."""
    marked = text.lower() + "$"
    return [marked[:k] for k in range(min(len(marked), toxicity.DEPTH) + 1)]


def counted(texts):
    return Counter(x for t in texts for w in {w.lower() for w in (t or "").split()} for x in path(w))


def plain_ratio(text, toxic, ordinary, everywhere):
    """Toxic over ordinary likelihood of one word, symbol by symbol."""
    ratio = 1.0
    for up, x in zip(path(text), path(text)[1:]):
        chance = []
        for n in (toxic, ordinary):
            taken = sum(max(n[y] - 1, 0) for y in n if len(y) == len(up) + 1 and y.startswith(up))
            shared = everywhere[x] / everywhere[up]
            chance.append(max(n[x] - 1, 0) / n[up] + (1 - taken / n[up]) * shared if n[up] else shared)
        ratio *= chance[0] / chance[1]
    return ratio


def test_scores_equal_the_plain_formula(spark):
    rng = random.Random(5)
    stock = [word(rng) for _ in range(30)] + ["a", "ab", "abc", "ABC", "x" * 40]
    rows = [(i, " ".join(rng.choices(stock, k=rng.randint(1, 12))), rng.choice([0, 1, None])) for i in range(60)]
    rows += [(60, None, 1), (61, "", 0), (62, " ", None), (63, rows[0][1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    names, value = toxicity.fit(docs, docs.where("label is not null"))
    assert (names[1:] > names[:-1]).all()
    toxic, ordinary = (counted(t for _, t, y in rows if y == label) for label in (1, 0))
    everywhere = counted(t for _, t, _ in rows)
    for _, text, _ in rows:
        data = (text or "").encode()
        got = toxicity.raw_scores(np.frombuffer(data, np.uint8), np.array([0, len(data)]), names, value)[0]
        ratios = [plain_ratio(w, toxic, ordinary, everywhere) for w in (text or "").split()]
        assert math.isclose(got, math.log(np.mean(ratios)) if ratios else toxicity.LOW, abs_tol=1e-6)


def test_a_sample_of_the_labels_is_enough(spark):
    # "zvx" is a made-up insult's stem.
    rng = random.Random(8)
    rows = [(i, " ".join([word(rng) for _ in range(30)] + ["zvx" + word(rng)] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    got = toxicity.with_scores(docs.select("doc_id", "text"), docs.where("doc_id < 500").select("doc_id", "label"), fit_rows=300)
    unseen = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in got.collect() if r.doc_id >= 500]
    assert len(unseen) == 100 and np.mean(unseen) > 0.95


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = (toxicity.document_toxicity(spark, folder).where("held_out").join(truth, "doc_id")
             .selectExpr("sum(toxic * predicted) as right", "sum(toxic) as toxic", "sum(predicted) as predicted").first())
    assert found.right >= 0.85 * found.toxic and found.right >= 0.9 * found.predicted


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    assert toxicity.with_scores(none.select("doc_id", "text"), none.select("doc_id", "label")).count() == 0
