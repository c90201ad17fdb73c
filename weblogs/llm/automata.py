"""Acyclic automata that count sequences of 64-bit labels.

A state stands for a sequence read from the root and holds its count; sequences
with a common beginning share states. States lie level by level in arrays, in
order of their parent and label, so that building, adding up and looking up
work on whole levels at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np


def _merged(parents: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal arcs as one, with summed counts: parents, labels, counts, and the new state of each given arc."""
    order = np.lexsort((labels, parents))
    parents, labels = parents[order], labels[order]
    new = np.ones(len(order), bool)
    new[1:] = (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1])
    state = np.empty(len(order), np.int64)
    state[order] = np.cumsum(new) - 1
    total = np.add.reduceat(counts[order], np.flatnonzero(new)) if len(order) else counts
    return parents[new], labels[new], total, state


class CountAutomaton:
    """Maps sequences to counts; a sequence that was never added counts 0."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def of(cls, sequences: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """From a row per sequence, filled up with 0 at the end; counts of equal rows add up."""
        levels, state = [], np.zeros(len(sequences), np.int64)
        width = sequences.shape[1]
        for k in range(width):
            here = sequences[:, k] != 0
            if not here.any():
                break
            sequences, counts, state = sequences[here], counts[here], state[here]
            ends = sequences[:, k + 1] == 0 if k + 1 < width else np.ones(len(sequences), bool)
            *level, state = _merged(state, sequences[:, k], np.where(ends, counts, 0))
            levels.append(tuple(level))
        return cls(levels)

    @classmethod
    def union(cls, automata: Sequence[CountAutomaton]) -> CountAutomaton:
        """One automaton of all sequences; counts of equal ones add up."""
        levels, states = [], [np.zeros(1, np.int64)] * len(automata)
        for k in range(max((len(a.levels) for a in automata), default=0)):
            deep = [i for i, a in enumerate(automata) if len(a.levels) > k]
            arcs = [automata[i].levels[k] for i in deep]
            parents = np.concatenate([states[i][p] for i, (p, _, _) in zip(deep, arcs)])
            *level, state = _merged(parents, *(np.concatenate([a[j] for a in arcs]) for j in (1, 2)))
            levels.append(tuple(level))
            for i, part in zip(deep, np.split(state, np.cumsum([len(a[0]) for a in arcs])[:-1])):
                states[i] = part
        return cls(levels)

    def counts(self, sequences: np.ndarray) -> np.ndarray:
        """The count of each given sequence: the two automata are walked together, by binary search below each state."""
        found, state = np.zeros(len(sequences), np.int64), np.zeros(len(sequences), np.int64)
        at = np.arange(len(sequences))
        for k in range(sequences.shape[1]):
            here = sequences[at, k] != 0
            at, state = at[here], state[here]
            if k >= len(self.levels):
                found[at] = 0
                break
            parents, labels, counts = self.levels[k]
            low, end = np.searchsorted(parents, state), np.searchsorted(parents, state, side="right")
            high, wanted = end.copy(), sequences[at, k]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = open_ & (labels[np.minimum(middle, len(labels) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            hit = low < end
            hit[hit] = labels[low[hit]] == wanted[hit]
            found[at] = 0
            at, state = at[hit], low[hit]
            found[at] = counts[state]
        return found

    def sequences(self, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and counts of all sequences that count at least `least`, filled up with 0."""
        rows, counts = [], []
        for k, (_, _, total) in enumerate(self.levels):
            state = np.flatnonzero(total >= least)
            counts.append(total[state])
            row = np.zeros((len(state), len(self.levels)), np.uint64)
            for j in range(k, -1, -1):
                parents, labels, _ = self.levels[j]
                row[:, j], state = labels[state], parents[state]
            rows.append(row)
        return (np.concatenate(rows), np.concatenate(counts)) if rows else (np.zeros((0, 1), np.uint64), np.zeros(0, np.int64))

    def to_bytes(self) -> bytes:
        """Small integers take the fewest bytes that hold them."""
        small = lambda a: a.astype(np.min_scalar_type(int(a.max(initial=0))))
        return pickle.dumps([(small(np.diff(p, prepend=0)), a, small(n)) for p, a, n in self.levels], protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        return cls([(np.cumsum(p, dtype=np.int64), a, n.astype(np.int64)) for p, a, n in pickle.loads(data)])
