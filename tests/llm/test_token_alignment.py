"""Groups and links of two tokenizers against a plain rule over the libraries' own tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.texts import documents
from tidemark.llm import token_alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)], map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
BYTES |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(BYTES.values()))}


def texts():
    rng = random.Random(4)
    parts = ["the", " walking", " ", "  ", "\n", "é", "中文", "🙂", "<s>", "<|endoftext|>", "'re", "12", "...", "\x00", " ", " Zuverlässigkeit"]
    odd = ["", None, " ", "a", "a▁b", " a  b ", "\r\n"]
    return odd + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(60)] + [t for _, t, *_ in documents()]


def expected(rows):
    first, second = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    first.encode_special_tokens = True
    found, count = {}, Counter()
    for i, text in rows:
        a = [(t, len(bytes(BYTES[c] for c in first.id_to_token(t)))) for t in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = [(t, second.id_to_piece(t)) for t in second.encode(text or "")]
        raw = [bytes([int(p[1:-1], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode() for t, p in pieces]
        if not text or b"".join(raw) != (" " + text).encode():
            found[i] = ([], [], [], [])
            continue
        b = [(t, len(r)) for (t, _), r in zip(pieces, raw)]
        groups, links, x, y, at_a, at_b = [], [], 0, 0, 0, 0
        own = ([], [])
        while x < len(a) or y < len(b):
            if not own[0] and not own[1]:
                own[0].append(a[x][0]), own[1].append(b[y][0])
            links.append((a[x][0], b[y][0]))
            end_a, end_b = at_a + a[x][1], at_b + b[y][1]
            if end_a <= end_b:
                x, at_a = x + 1, end_a
            if end_b <= end_a:
                y, at_b = y + 1, end_b
            if end_a == end_b:
                groups.append(",".join(map(str, own[0])) + "|" + ",".join(map(str, own[1])))
                own = ([], [])
            elif end_a < end_b:
                own[0].append(a[x][0])
            else:
                own[1].append(b[y][0])
        found[i] = (a, b, groups, links)
        count.update(set(links))
    top = defaultdict(int)
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    return {(i, len(a), len(b), len(groups), len(links), sum(count[k] == top[k[0]] for k in links), sum(count[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, (a, b, groups, links) in found.items()}


def test_alignment_equals_the_plain_rule(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "ROW_BYTES", 2000)
    rows = [*enumerate(texts())]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row string").repartition(3)
    want = expected(rows)
    for chunk in (token_alignment.CHUNK, 40):
        assert {tuple(r) for r in token_alignment.aligned(docs, A, B, chunk).collect()} == want
    assert token_alignment.aligned(docs.limit(0), A, B).count() == 0
    twice = token_alignment.aligned(docs.selectExpr("cast(null as long) doc_id", "'one two' text").limit(2), A, B).collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in twice] == [(None, r.n_links, 2 * r.n_links) for r in twice] and len(twice) == 2


def test_fragments_join_in_any_order_wherever_they_are_cut():
    rng = np.random.default_rng(1)
    a_end, b_end = (np.unique(np.append(rng.integers(1, 400, 150), 400)) for _ in range(2))
    tokens = (rng.integers(0, 9, len(a_end)), a_end, rng.integers(0, 9, len(b_end)), b_end)

    def part(low, high):
        a, b = (a_end > low) & (a_end <= high), (b_end > low) & (b_end <= high)
        return token_alignment.fragment_of(0, 1, 0, True, (tokens[0][a], a_end[a], tokens[2][b], b_end[b]))

    def said(fragment):
        row = token_alignment.to_row(fragment)
        return {k: v.tolist() if isinstance(v, np.ndarray) else v for k, v in row.items()}

    join = token_alignment.joined
    whole = said(part(0, 400))
    for _ in range(50):
        x, y, z = np.sort(rng.integers(0, 401, 3))
        p, q, r, s = part(0, x), part(x, y), part(y, z), part(z, 400)
        assert said(join(join(join(p, q), r), s)) == said(join(p, join(q, join(r, s)))) == said(join(join(p, q), join(r, s))) == whole


def test_long_texts_need_one_python_worker_per_task(spark, capsys):
    docs = spark.createDataFrame([(0, 7, " one two three four")], "row long, doc_id long, text string")
    with open(A, encoding="utf-8") as first, open(B, "rb") as second:
        coders = [spark.sparkContext.broadcast(file.read()) for file in (first, second)]
    made = token_alignment.long_texts(docs, *coders, 4)
    capsys.readouterr()
    made.explain()
    assert capsys.readouterr().out.count("InArrow") == 1
