"""Invented documents for the tests: near copies, odd rows, and plain rules to compare with."""

import random
import re

DOCS = "doc_id long, text string, source string, n_chars long"


def word(rng):
    return "".join(rng.choice("abcdeéo") for _ in range(rng.randint(1, 7)))


def documents(seed=1, n=60):
    """Texts of random words; every third is a near or exact copy, and odd rows follow."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        own = [word(rng) for _ in range(rng.choice([1, 3, 12, 60, 200]))]
        if i % 3 == 2:
            own = texts[rng.randrange(len(texts))].split()
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = word(rng)
        texts.append(" ".join(w.upper() if rng.random() < 0.1 else w for w in own))
    texts += [None, "", "  \n\t ", "one", "\x00 ok", texts[3], texts[3], "word " * 30000]
    return [(i, t, f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
