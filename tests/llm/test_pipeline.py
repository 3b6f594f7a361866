"""All stages of the pipeline on invented documents with odd rows, and on none."""

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, row int, size string"
WORDS = "river stone market letter window garden summer engine bridge silver candle mirror forest harbor".split()


def text(seed, n):
    return " ".join(WORDS[(seed * 31 + i * i * (seed % 5 + 1) + i) % len(WORDS)] for i in range(n))


def write(spark, folder, docs):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", text(3, 14)), ("q2", None), (None, "")], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("docs", [[], None])
def test_pipeline_takes_odd_documents(spark, tmp_path, docs):
    if docs is None:
        docs = [(i, ("Click here! buy now $$$ " * 20 if i % 4 == 0 else text(i, 60 + i)), "en", "web" if i % 3 else "books", 1, i, "x")
                for i in range(80)]
        docs += [docs[1], docs[1], (None, None, None, None, None, None, None), (900, "", "en", None, 0, 1, None),
                 (901, " " * 300_000, "en", "web", 1, 1, ""), (902, text(2, 40_000), "en", "web", 1, 1, "")]
    shards = corpus_pipeline.run(spark, write(spark, tmp_path / "in", docs)).collect()
    assert sum(r.n_tokens for r in shards) > 0 if docs else not shards
