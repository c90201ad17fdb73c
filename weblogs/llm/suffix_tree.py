"""Suffix trees of word sequences, to compare any two places of a text in constant time."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Built by Ukkonen's method, then flattened by one tour from leaf to leaf.

    `rank` orders the suffixes. Two suffixes share as many words as the
    shallowest turn of the tour between their leaves is deep.
    """

    def __init__(self, words: np.ndarray):
        """`words` holds positive integers."""
        self.size = len(words)
        depths, suffixes = self._tour(*self._build([*words.tolist(), 0]))
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[suffixes] = np.arange(self.size + 1)
        self.lowest = [np.array(depths, np.int32)]
        while 2 << (len(self.lowest) - 1) <= len(depths):
            last, half = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def _build(self, text: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
        """Arcs by `parent * base + first word`, and where each node's arc starts and ends in the text."""
        base, size = max(text) + 1, len(text)
        arcs: dict[int, int] = {}
        starts, ends, links = [0], [0], [0]
        node = edge = length = waiting = 0
        for i, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * base + text[edge]
                below = arcs.get(key)
                if below is None:
                    arcs[key] = len(starts)
                    starts.append(i)
                    ends.append(size)
                    links.append(0)
                    if unlinked:
                        links[unlinked] = node
                        unlinked = 0
                else:
                    start = starts[below]
                    span = min(ends[below], i + 1) - start
                    if length >= span:
                        edge += span
                        length -= span
                        node = below
                        continue
                    if text[start + length] == word:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    middle = len(starts)
                    arcs[key] = middle
                    starts += (start, i)
                    ends += (start + length, size)
                    links += (0, 0)
                    starts[below] = start + length
                    arcs[middle * base + text[start + length]] = below
                    arcs[middle * base + word] = middle + 1
                    if unlinked:
                        links[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        return arcs, starts, ends, base

    def _tour(self, arcs: dict[int, int], starts: list[int], ends: list[int], base: int) -> tuple[list[int], list[int]]:
        """The leaves in order: how deep the tour turned before each, and where its suffix starts."""
        keys = np.fromiter(arcs, np.int64, len(arcs))
        order = np.argsort(keys)
        children = np.fromiter(arcs.values(), np.int64, len(arcs))[order]
        first = np.searchsorted(keys[order] // base, np.arange(len(starts) + 1)).tolist()
        children = children.tolist()
        depths, suffixes = [], []
        stack = [(0, 0, 0)]
        while stack:
            node, above, turn = stack.pop()
            depth = above + ends[node] - starts[node]
            low, high = first[node], first[node + 1]
            if low == high:
                depths.append(turn)
                suffixes.append(self.size + 1 - depth)
                continue
            stack += [(child, depth, depth) for child in reversed(children[low + 1 : high])]
            stack.append((children[low], depth, turn))
        return depths, suffixes

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at `a` and at `b` share from their starts; `a` and `b` differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return found
