"""Compiled token counts against the tokenizer's own library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import compiled_tokenizer, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "s", "t", "'", "'re", "'ll", "r", "e", "v", " ", "  ", "\n", "\t", " ", "1", "²", "!", "é", "中", "🙂", "̀", "\x00",
         "the", "ing", " walk", "<|endoftext|>", "<|endoftext", "x" * 50]


def texts():
    rng = random.Random(2)
    odd = ["", " ", "'", "'r", " 's", "'r e", "''s", "\n\n's", "a  ", "<|endoftext|>", " <|endoftext|> ", " " * 100_000, "ab" * 50_000]
    return odd + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(2000)]


@pytest.fixture(scope="module")
def expected():
    return [len(e) for e in Tokenizer.from_file(FILE).encode_batch(texts(), add_special_tokens=False)]


def joined():
    raw = [t.encode() for t in texts()]
    return np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([*map(len, raw)]))


def counts(machine):
    return machine.counts(*joined()).tolist()


def test_counts_are_those_of_the_library(spark, expected):
    rows = [(i % 1500, t, "clash") for i, t in enumerate(texts())] + [(-1, None, None), (None, "one", "null id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = token_counts.counted(docs, FILE, limit=20).collect()
    key = sorted((i % 1500, len(t.encode()), n, n > 20) for (i, t), n in zip(enumerate(texts()), expected))
    assert sorted(tuple(r) for r in got if r.doc_id is not None and r.doc_id >= 0) == key
    assert [tuple(r) for r in got if r.doc_id is None or r.doc_id < 0] == [(-1, 0, 0, False), (None, 3, 1, False)]
    assert token_counts.counted(docs.limit(0), FILE).count() == 0


def test_pieces_beyond_the_room_for_states_are_counted_too(monkeypatch, expected):
    monkeypatch.setattr(compiled_tokenizer, "STATES", 40)
    with open(FILE, encoding="utf-8") as file:
        assert counts(compiled_tokenizer.Machine(file.read())) == expected


def test_chunks_of_any_size_agree(monkeypatch, expected):
    monkeypatch.setattr(compiled_tokenizer, "CHUNK", 3)
    with open(FILE, encoding="utf-8") as file:
        assert counts(compiled_tokenizer.Machine(file.read())) == expected


@pytest.mark.parametrize("states", [40, 1 << 17])
def test_tokens_are_those_of_the_library(monkeypatch, states):
    monkeypatch.setattr(compiled_tokenizer, "STATES", states)
    library = Tokenizer.from_file(FILE)
    library.encode_special_tokens = True
    with open(FILE, encoding="utf-8") as file:
        ids, ends = compiled_tokenizer.Machine(file.read()).tokens(*joined())
    assert ids.tolist() == [i for e in library.encode_batch(texts(), add_special_tokens=False) for i in e.ids]
    assert set(joined()[1]) <= {0, *ends.tolist()}


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            compiled_tokenizer.Machine(file.read())
