"""FM-index over a shard's word codes, searched with many patterns at once."""

from __future__ import annotations

import numpy as np

#: One position in this many keeps its place in the text.
SAMPLE = 16


class WaveletTree:
    """Counts of a symbol before a position, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        first, last = np.zeros_like(position), position
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            first = np.where(one, zeros + before[first], first - before[first])
            last = np.where(one, zeros + before[last], last - before[last])
        return last - first


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Positions of ``codes`` by the suffix that starts there; each 0 ends a run and differs from the others.

    Ranks double the length that they cover until they differ, which takes as
    many steps as the longest run has binary digits.
    """
    stops = codes == 0
    rank = codes + np.count_nonzero(stops)
    rank[stops] = np.arange(np.count_nonzero(stops))
    reach = 1
    while True:
        behind = np.zeros_like(rank)
        behind[:-reach] = rank[reach:] + 1
        behind[stops] = 0
        key = rank * (int(rank.max()) + 2) + behind
        order = np.argsort(key, kind="stable")
        new = np.zeros_like(rank)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if new[order[-1]] == len(codes) - 1:
            return order
        rank, reach = new, reach * 2


class FMIndex:
    """Index of runs of positive codes; each run, the last one too, ends with a 0."""

    def __init__(self, codes: np.ndarray, largest: int):
        order = suffix_order(codes)
        self.last = codes[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(largest).bit_length()))
        self.before = np.zeros(largest + 2, np.int64)
        np.cumsum(np.bincount(codes, minlength=largest + 1), out=self.before[1:])
        kept = (order % SAMPLE == 0) | (self.last == 0)
        self.place = np.where(kept, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, position) of every occurrence; a pattern is the last ``length`` codes of its row."""
        which = np.arange(len(patterns))
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last), np.int64)
        for step in range(1, patterns.shape[1] + 1):
            going = lengths[which] >= step
            symbol = patterns[which, -step]
            low = np.where(going, self.before[symbol] + self.tree.rank(symbol, low), low)
            high = np.where(going, self.before[symbol] + self.tree.rank(symbol, high), high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        count = high - low
        row = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        return np.repeat(which, count), self.located(row)

    def located(self, row: np.ndarray) -> np.ndarray:
        """Positions of rows of the order: steps back to a kept position, then as many forward."""
        position, open_ = np.zeros_like(row), np.arange(len(row))
        steps = 0
        while len(open_):
            place = self.place[row]
            done = place >= 0
            position[open_[done]] = place[done] + steps
            open_, row = open_[~done], row[~done]
            symbol = self.last[row]
            row = self.before[symbol] + self.tree.rank(symbol, row)
            steps += 1
        return position
