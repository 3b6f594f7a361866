"""From raw documents to training shards, in five stages.

Each stage works on what the one before it kept and is written before the next
one starts, so a lost executor never costs more than the current stage. The
stages read these files where they are and keep no copies of the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, mixing, ngram_join, quality, tables, token_shards


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(spark, docs, sf_dir)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each(docs, stored=True)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    return decontaminate.clean(docs, tables.read(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs, stored=True)


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fixed-stride shards of token sequences in training order."""
    return token_shards.shards(docs, token_shards.vocabulary_file())


STAGES = [
    ("quality classifier", good_texts),
    ("n-gram Jaccard join", distinct_texts),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", source_mix),
    ("token-ID / binary output", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shards that the stages make of the folder's documents."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, sf_dir), "pipeline")
    return docs
