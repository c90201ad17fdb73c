"""Periodic runs: stretches of a text in which the same words come round again and again.

A run repeats its first `period` words at least `REPEATS` times over, is at
least `SHORTEST` words long, and cannot be made longer at either end. Looping
generators, broken templates and spam leave such runs.

Every run has a Lyndon root: in one of the two orders of the vocabulary, some
cycle of its words is the longest Lyndon word where it starts. So each place of
a text proposes two periods. A suffix tree of the text tells how far a period
holds to the right, one of the reversed text how far to the left.

All words of a run lie in windows of 16 words that occur again nearby. Trees are
built for such stretches only, which spares ordinary text.

Words are what lies between white space, compared exactly. Null, empty and
short texts have no runs. Each row is judged alone, so repeated rows, null ids
and empty tables need no care. One text is held in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.bytetext import NOT_SPACE, runs, texts
from weblogs.llm.suffix_tree import SuffixTree
from weblogs.llm.words import word_codes

SHORTEST = 24
REPEATS = 3
# A run of 24 words or more matches itself, shifted by a period, over two thirds of its length.
WINDOW = SHORTEST - SHORTEST // REPEATS


def stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """The parts of a text that may hold runs, from the codes of its words."""
    if len(codes) < SHORTEST:
        return []
    windows, span = codes, 1
    while span < WINDOW:
        windows, span = windows[:-span] * np.uint64(0xD6E8FEB86659FD93 + 2 * span) + windows[span:], 2 * span
    order = np.argsort(windows, kind="stable")
    again = windows[order[1:]] == windows[order[:-1]]
    if not again.any():
        return []
    here, there = order[:-1][again], order[1:][again]
    edge = np.zeros(len(codes) + 1, np.int64)
    for at in (np.unique(here), np.unique(there)):
        edge[at] += 1
        edge[at + WINDOW] -= 1
    starts, ends = runs(np.cumsum(edge[:-1]) > 0)
    part = np.searchsorted(starts, here, side="right") - 1
    near = np.unique(part[REPEATS * (there - here) <= (ends - starts)[part]])
    return list(zip(starts[near].tolist(), ends[near].tolist()))


def next_smaller(ranks: list[int]) -> list[int]:
    """For each place, the next one with a smaller value, or the end."""
    found, open_ = [len(ranks)] * len(ranks), []
    for i, rank in enumerate(ranks):
        while open_ and ranks[open_[-1]] > rank:
            found[open_.pop()] = i
        open_.append(i)
    return found


def runs_of(words: list[bytes]) -> np.ndarray:
    """Rows `(start, length, period)` of all runs of a text, by start and period."""
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number) + 1) for w in words], np.int64)
    size = len(ids)
    forward, backward = SuffixTree(ids), SuffixTree(ids[::-1])
    found = []
    for ranks in (forward.rank, -forward.rank):
        at = np.arange(size)
        period = np.array(next_smaller(ranks[:size].tolist())) - at
        fits = (period * REPEATS <= size) & (at + period < size)
        at, period = at[fits], period[fits]
        right = forward.common(at, at + period)
        left = np.zeros(len(at), np.int64)
        inner = at > 0
        left[inner] = backward.common(size - at[inner], size - at[inner] - period[inner])
        found.append(np.stack([at - left, left + period + right, period], axis=1))
    rows = np.concatenate(found)
    rows = rows[rows[:, 1] >= np.maximum(SHORTEST, REPEATS * rows[:, 2])]
    rows = np.unique(rows, axis=0)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def found_runs(data: np.ndarray) -> tuple[np.ndarray, bytes]:
    """All runs of a text, and its words without the repeats inside runs, joined by single spaces."""
    words = data.tobytes().split()
    parts = stretches(word_codes(data, *runs(NOT_SPACE[data])))
    if not parts:
        return np.zeros((0, 3), np.int64), b" ".join(words)
    found = np.concatenate([runs_of(words[start:end]) + [start, 0, 0] for start, end in parts])
    kept = np.ones(len(words), bool)
    for start, length, period in found.tolist():
        kept[start + period : start + length] = False
    return found, b" ".join([words[i] for i in np.flatnonzero(kept)])


def with_runs(docs: DataFrame) -> DataFrame:
    """Per document: `doc_id, runs` (by start and period) and `collapsed`, the text with one period left of each run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [found_runs(data) for data in texts(batch.column("text"))]
            offsets = np.append(0, np.cumsum([len(r) for r, _ in results])).astype(np.int32)
            rows = np.concatenate([np.zeros((0, 3), np.int64), *(r for r, _ in results)])
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=["start", "length", "period"])
            collapsed = pa.array([c for _, c in results], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(offsets, fields), collapsed], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, ddl)


def run_report(docs: DataFrame) -> DataFrame:
    """One small row per document: its number of runs, the one that repeats most often, and digests of runs and collapsed text.

    Of equally repetitive runs the first is shown, then the one of the shorter period.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("key"), r["start"], r["period"], r["length"]))
    top = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (
        with_runs(docs)
        .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), top.alias("top"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
        .select("doc_id", "n_runs", "top.start", "top.length", "top.period", F.expr("1000 * top.length div top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
    )
