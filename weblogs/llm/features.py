"""Hashed n-gram features of whole texts, and linear scores over them.

A text is described by three profiles: how often each hashed byte n-gram
(2 and 4 bytes) occurs, how often each hashed word and word pair does, and
which share of the words are repeats. Each profile sums to 1, so long and
short texts are comparable. A linear score is then a bias plus the mean weight of the text's n-grams, which needs
no counting: gather the weights and average them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.bytetext import NOT_SPACE, SpanHasher, combine, runs, texts

BITS = 16
SIZE = 1 << BITS
# One weight for each n-gram bucket, each word bucket, and each tenth of repeats.
WEIGHTS = 2 * SIZE + 11
# Labelled rows that a classifier is fitted on, at most.
SAMPLE_ROWS = 2400
# Entries of the examples that are summed at once.
BLOCK = 1 << 19
_FIELD = np.uint32(0x9E3779B1)


def byte_grams(data: np.ndarray, n: int, bits: int = BITS) -> np.ndarray:
    """The hash bucket of every run of `n` (1 to 4) bytes."""
    count = len(data) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint32)
    packed = np.full(count, n, dtype=np.uint32)
    for i in range(n):
        packed = packed * np.uint32(257) + data[i : i + count]
    packed = (packed ^ (packed >> np.uint32(15))) * _FIELD
    return packed >> np.uint32(32 - bits)


def word_hashes(data: np.ndarray) -> np.ndarray:
    return SpanHasher(data)(*runs(NOT_SPACE[data]))


def profiles(data: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Hash buckets of a text's byte n-grams, and of its words and word pairs in the second half of the space."""
    shift = np.uint64(64 - BITS)
    return [
        np.concatenate([byte_grams(data, 2), byte_grams(data, 4)]),
        np.concatenate([words >> shift, combine(words, 2) >> shift]).astype(np.uint32) + np.uint32(SIZE),
        np.array([2 * SIZE + 10 - 10 * len(np.unique(words)) // len(words)] if len(words) else [], dtype=np.uint32),
    ]


def linear_score(data: np.ndarray, words: np.ndarray, weights: np.ndarray, bias: float) -> float:
    return bias + sum(float(weights[p].mean()) for p in profiles(data, words) if len(p))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


class Examples:
    """Sparse feature rows of a bounded sample, to fit a linear score on.

    Buckets found in fewer than `min_rows` rows get no weight: they say
    nothing about other texts.
    """

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]], min_rows: int = 8):
        found_in = np.zeros(WEIGHTS, np.int32)
        for buckets, _ in rows:
            found_in[buckets] += 1
        common = found_in >= min_rows
        self.used = np.flatnonzero(common)
        place = (np.cumsum(common) - 1).astype(np.int32)
        kept = [common[b] for b, _ in rows]
        self.column = np.concatenate([place[b[k]] for (b, _), k in zip(rows, kept)])
        self.values = np.concatenate([v[k] for (_, v), k in zip(rows, kept)])
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), [k.sum() for k in kept])
        self.count = len(rows)

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Entries in blocks, so that sums over all of them need little memory besides."""
        for at in range(0, len(self.row), BLOCK):
            yield tuple(x[at : at + BLOCK] for x in (self.row, self.column, self.values))

    def scores(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + sum((np.bincount(r, weights[c] * v, self.count) for r, c, v in self._blocks()), np.zeros(self.count))

    def slopes(self, by_score: np.ndarray) -> np.ndarray:
        """The derivative by each weight, given that by each example's score."""
        size = len(self.used)
        return sum((np.bincount(c, by_score[r] * v, size) for r, c, v in self._blocks()), np.zeros(size))

    def fit(
        self,
        slope: Callable[[np.ndarray], np.ndarray],
        start: tuple[np.ndarray, float] | None = None,
        l2: float = 1e-5,
        steps: int = 60,
        rate: float = 1.0,
    ) -> tuple[np.ndarray, float]:
        """Minimise a loss of the scores by Adam over all examples at once, from `start` or from zero.

        `slope` returns the loss's derivative by each example's score.
        Returns the full weight table and the bias.
        """
        theta = np.zeros(len(self.used) + 1) if start is None else np.append(start[0][self.used], start[1]).astype(float)
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            by_score = slope(self.scores(theta[:-1], theta[-1]))
            gradient = np.append(
                self.slopes(by_score) + l2 * theta[:-1],
                by_score.sum(),
            )
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient * gradient
            size = rate * (1.0 - step / (steps + 1))
            theta -= size * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-10)
        weights = np.zeros(WEIGHTS, dtype=np.float32)
        weights[self.used] = theta[:-1]
        return weights, float(theta[-1])


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data in texts(batch.column("text")):
            counted = [np.unique(p, return_counts=True) for p in profiles(data, word_hashes(data)) if len(p)]
            rows.append(
                {
                    "buckets": np.concatenate([b for b, _ in counted]).astype(np.int32) if counted else [],
                    "values": np.concatenate([n / n.sum() for _, n in counted]).astype(np.float32) if counted else [],
                }
            )
        columns = {"mark": batch.column("mark")} | {k: [r[k] for r in rows] for k in ("buckets", "values")}
        yield pa.RecordBatch.from_pydict(
            columns, schema=pa.schema({"mark": pa.int32(), "buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())})
        )


def sampled_profiles(marked: DataFrame, limit: int, seed: int = 0) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Marks and feature rows of at most `limit` rows of `(text, mark)`, chosen by a seeded hash of the text.

    The texts stay on the executors; the driver gets the bounded sample's n-gram counts.
    """
    chosen = marked.select("text", F.col("mark").cast("int").alias("mark")).orderBy(F.xxhash64(F.lit(seed), "text"), "mark").limit(limit)
    spread = chosen.repartition(8)
    found = spread.mapInArrow(_profile_rows, "mark int, buckets array<int>, values array<float>").toArrow()
    marks = found.column("mark").to_numpy()
    buckets, values = _lists(found, "buckets"), _lists(found, "values")
    del found
    rows = [(b.astype(np.int32, copy=False).view(np.uint32), v.astype(np.float32, copy=False)) for b, v in zip(buckets, values)]
    order = sorted(range(len(rows)), key=lambda i: (int(marks[i]), len(rows[i][0]), rows[i][0].tobytes(), rows[i][1].tobytes()))
    return marks[order], [rows[i] for i in order]


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 2 * SAMPLE_ROWS) -> DataFrame:
    """`(text, mark)` of documents that `labels` marks in column `label`, from at most `max_rows` labels.

    The labels are drawn by a hash of their id, which leaves a small table to
    look documents up in; no text is moved.
    """
    marks = labels.select("doc_id", F.col(label).alias("mark")).filter("doc_id is not null and mark is not null").distinct()
    drawn = marks.orderBy(F.xxhash64("doc_id"), "doc_id", "mark").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "mark")


def _lists(table: pa.Table, name: str) -> list[np.ndarray]:
    return [x.values.to_numpy() if x.values is not None else np.zeros(0) for chunk in table.column(name).chunks for x in chunk]
