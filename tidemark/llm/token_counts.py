"""Token counts of whole texts, without a list of their tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import compiled_tokenizer, tables, words

LIMIT = 1024


def counted(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs`` (doc_id, text).

    ``tokenizer`` is the file of a byte-level byte-pair tokenizer. The counts are
    those of its library without added tokens; a special token's string within a
    text counts as that token. Null texts are empty and have none. Bytes that aren't valid
    UTF-8 count as replacement characters. Rows that share a doc_id each get their own row.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled_tokenizer.machine(shared.value)
        for batch, data, offsets in words.blocks(batches, block_bytes=compiled_tokenizer.BLOCK):
            n = machine.counts(data, offsets)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": n, "over_limit": n > limit})

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.make_valid_utf8("text").alias("text"))
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 1,024."""
    return counted(tables.read(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
