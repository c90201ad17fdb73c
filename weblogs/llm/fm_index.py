"""An FM-index over a sequence of word numbers, searched for many phrases at once.

The index is the Burrows-Wheeler transform of the sequence with a wavelet
matrix for ranks and the positions of every eighth suffix. Number 0 separates
texts; phrases never contain it, so no match crosses a text's end.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(tokens: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by prefix doubling; every separator counts as unique."""
    n = len(tokens)
    gaps = tokens == 0
    rank = np.where(gaps, np.cumsum(gaps), tokens.astype(np.int64) + np.count_nonzero(gaps))
    step = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - step)] = rank[step:] + 1 if step < n else 0
        key = rank * np.int64(int(rank.max()) + n + 2) + np.where(gaps, 0, after)
        order = np.argsort(key, kind="stable")
        fresh = np.empty(n, dtype=np.int64)
        fresh[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        if fresh[order[-1]] == n - 1:
            return order
        rank, step = fresh, step * 2


class FMIndex:
    def __init__(self, tokens: np.ndarray):
        """`tokens` must end with a separator, 0."""
        order = suffix_order(tokens)
        self.transform = tokens[order - 1]
        self.bits = max(1, int(tokens.max()).bit_length())
        self.first = np.searchsorted(np.sort(tokens), np.arange((1 << self.bits) + 1))
        # Walking back from a text's first word would cross a separator, so those positions are sampled too.
        known = (order % SAMPLE == 0) | (self.transform == 0)
        self.position = np.where(known, order, -1)
        self.zeros, level = [], self.transform
        for bit in range(self.bits - 1, -1, -1):
            one = (level >> bit) & 1 == 1
            self.zeros.append(np.append(0, np.cumsum(~one)))
            level = np.concatenate([level[~one], level[one]])

    def step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The row reached by putting each word before the suffixes above `rows`."""
        start = np.zeros_like(rows)
        end = rows
        for level, zeros in enumerate(self.zeros):
            one = (words >> (self.bits - 1 - level)) & 1 == 1
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return self.first[words] + end - start

    def find(self, backward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase, as phrase numbers and start positions.

        Each row of `backward` is a phrase from its last word to its first,
        filled up with 0. Word numbers must be below the index's largest
        power of two or the phrase is skipped.
        """
        alive = np.flatnonzero(backward.max(axis=1, initial=0) < (1 << self.bits))
        low = np.zeros(len(alive), dtype=np.int64)
        high = np.full(len(alive), len(self.transform), dtype=np.int64)
        for words in backward.T:
            word = words[alive]
            go = word > 0
            low[go], high[go] = self.step(word[go], low[go]), self.step(word[go], high[go])
            left = high > low
            alive, low, high = alive[left], low[left], high[left]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(alive, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to the nearest sampled one."""
        found, walked = self.position[rows], 0
        open_ = np.flatnonzero(found < 0)
        rows = rows[open_]
        while len(open_):
            rows, walked = self.step(self.transform[rows], rows), walked + 1
            at = self.position[rows]
            found[open_] = np.where(at >= 0, at + walked, -1)
            open_, rows = open_[at < 0], rows[at < 0]
        return found
