"""Removal of repeated byte strings against a count of all windows."""

from collections import Counter

import pytest

from tests.llm.texts import DOCS, documents
from tidemark.llm import repeats


@pytest.mark.parametrize("length", [30, 100])
def test_bytes_of_repeated_windows_go(spark, length):
    rows = [r for r in documents() if len(r[1] or "") < 5000] + [(90, "ab" * 90, None, 0), (91, "é" * 40, None, 0)]
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    expected = {}
    for doc, text in texts.items():
        gone = {k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for k in range(i, i + length)}
        expected[doc] = bytes(b for k, b in enumerate(text) if k not in gone), len([k for k in gone if k - 1 not in gone])
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in repeats.without_repeats(docs, length).collect()}
    assert got == expected and any(n for _, n in got.values())
    assert repeats.without_repeats(docs.limit(0), length).count() == 0


def test_different_strings_with_equal_sums_stay(spark):
    # Made up for the test: a Thue-Morse string and its opposite have equal polynomial sums modulo 2**64.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = one.translate(str.maketrans("ab", "ba"))
    for texts in ([one, other], ["c" + one + "dd", "eee" + other + "ffff"]):
        docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], DOCS)
        assert {r.doc_id: bytes(r.kept).decode() for r in repeats.without_repeats(docs, 1024).collect()} == dict(enumerate(texts))
