"""A benchmark searched in many parts gives what one part gives."""

import random

from tests.llm.texts import word
from tidemark.llm import decontaminate


def test_many_parts_find_what_one_part_finds(spark, monkeypatch):
    rng = random.Random(4)
    items = [(f"item{i}", " ".join(word(rng) for _ in range(rng.choice([3, 10, 25])))) for i in range(40)]
    items += [("none", None), ("empty", ""), ("item0", items[0][1])]
    texts = [" ".join([word(rng) for _ in range(9)] + [t or "" for _, t in rng.sample(items, k)] + [word(rng)])
             for k in (0, 1, 2, 5) for _ in range(10)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (0, "")], "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id string, text string")

    def found():
        rows = decontaminate.scan(docs, benchmark, "hits").selectExpr("text", "hits").collect()
        return sorted((r.text or "", r.hits.n_words, [tuple(s) for s in r.hits.spans], r.hits["items"]) for r in rows)

    whole = found()
    assert sum(bool(spans) for _, _, spans, _ in whole) == 30
    monkeypatch.setattr(decontaminate, "PART_BYTES", 600)
    monkeypatch.setattr(decontaminate, "STAGE_PARTS", 2)
    plan = decontaminate.scan(docs, benchmark, "hits")._jdf.queryExecution().executedPlan().toString()
    assert 1 <= plan.count("MapInArrow") <= 2
    assert found() == whole
