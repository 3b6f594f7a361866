"""Words and word shingles of Arrow text columns as 64-bit hashes.

The functions work on whole blocks of texts with numpy, a few megabytes at a
time, so a task's memory doesn't depend on how many or how long its texts are
(one text is never cut, so the longest one sets the least size).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte: 0 for a separator, else the byte with A-Z lower-cased (NUL: 255, which UTF-8 never has)."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs without ASCII white space.
SPACED = byte_table(b"\t\n\x0b\x0c\r ")
#: Words are runs of ASCII letters, ASCII digits and all other characters from U+0080 on.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut to about ``block_bytes`` of text: rows, their UTF-8 bytes and offsets.

    A null text counts as empty.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        if not len(column):
            continue
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        raw = column.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(at, at[first] + block_bytes, "right")) - 1)
            yield (batch.slice(first, last - first), data[at[first]:at[last]],
                   at[first:last + 1] - at[first])
            first = last


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next block."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.multiply.accumulate(have)
    return have[:n]


def words(data: np.ndarray, offsets: np.ndarray,
          table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word, and each text's offsets into them.

    Equal words have equal hashes in every block and task.
    """
    low = table[data]
    inside = np.zeros(len(low) + 1, bool)
    inside[:-1] = low != 0
    begins, ends = inside.copy(), np.zeros(len(low) + 1, bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    cut = offsets[1:-1]
    begins[cut] |= inside[cut]
    after = cut[cut > 0]
    ends[after] |= inside[after - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(low * powers(BASE, len(low)), out=total[1:])
    hashes = mixed((total[end] - total[start]) * powers(INVERSE, len(low) + 1)[start])
    return hashes, start, end, np.searchsorted(start, offsets)


def shingles(hashes: np.ndarray, of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each text's offsets into them.

    A text of fewer words, but not none, has its whole sequence as its one shingle.
    """
    n = np.diff(of)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out = np.zeros(len(count) + 1, np.int64)
    np.cumsum(count, out=out[1:])
    first = np.arange(out[-1]) + np.repeat(of[:-1] - out[:-1], count)
    length = np.repeat(np.minimum(n, size), count)
    value = length.astype(np.uint64)
    for k in range(size):
        there = k < length
        value[there] = mixed(value[there] * BASE + hashes[first[there] + k])
    return value, out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.diff(values, prepend=values[:1] + np.uint64(1)) != 0] if len(values) else values
