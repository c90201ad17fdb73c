"""Quality rules: exact text statistics, and a calibrated n-gram classifier with fixed thresholds.

A document is rejected when it fails a base rule (too few words, or too many
words inside repeated three-word windows), or when a logistic regression over
hashed character and word n-grams gives it too low a probability of being
good. The regression is trained on labelled rows and calibrated on rows held
back from training, so the threshold is a probability.

Null and empty texts have no words and fail the base rule. Rows with a null
label, or without a document, teach nothing. Other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weblogs.llm.bytetext import NOT_SPACE, SpanHasher, byte_set, combine, runs, texts
from weblogs.llm.features import SAMPLE_ROWS, WEIGHTS, Examples, linear_score, sampled_profiles, sigmoid

SYMBOLS = byte_set(b"#*$%&|<>")
FIELDS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint", "n_repeat_words": "bigint"}


@dataclass(frozen=True)
class QualityModel:
    """A linear n-gram model whose sigmoid, after scaling, is the probability of a good text."""

    weights: np.ndarray
    bias: float
    scale: float
    shift: float

    def probability(self, data: np.ndarray, words: np.ndarray) -> float:
        return float(sigmoid(np.float64(self.scale * linear_score(data, words, self.weights, self.bias) + self.shift)))


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[back] > 1


def statistics(data: np.ndarray) -> tuple[tuple[int, int, int, int, int], np.ndarray]:
    """A text's figures, in the order of `FIELDS`, and the hashes of its words.

    The figures are words, characters in words, symbols, lines equal to an
    earlier one, and words in three-word windows that occur again.
    """
    in_word = NOT_SPACE[data]
    starts, ends = runs(in_word)
    if not len(starts):
        return (0, 0, 0, 0, 0), np.zeros(0, dtype=np.uint64)
    hasher = SpanHasher(data)
    words = hasher(starts, ends)
    again = repeated(combine(words, 3))
    covered = np.zeros(len(starts), dtype=bool)
    for i in range(3 if len(again) else 0):
        covered[i : i + len(again)] |= again
    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.append(0, breaks + 1), np.append(breaks, len(data))
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = hasher(line_starts[with_word], line_ends[with_word])
    characters = int(np.count_nonzero(in_word & ((data & 0xC0) != 0x80)))
    symbols = int(np.count_nonzero(SYMBOLS[data]))
    return (len(starts), characters, symbols, len(lines) - len(np.unique(lines)), int(covered.sum())), words


def fit_quality(labelled: DataFrame, max_rows: int = SAMPLE_ROWS, seed: int = 0) -> QualityModel:
    """Train on `(text, mark)` rows, mark 1 for good and 0 for bad texts.

    At most `max_rows` rows are used, chosen by a seeded hash. Every fourth is
    held back to calibrate the score. With only one class, or none, the model
    gives every text the share of good rows (1 without rows).
    """
    known = labelled.filter(F.col("mark").isin(0, 1))
    marks, rows = sampled_profiles(known, max_rows, seed)
    if len(set(marks.tolist())) < 2:
        share = float(marks.mean()) if len(marks) else 1.0
        return QualityModel(np.zeros(WEIGHTS, np.float32), 0.0, 0.0, 20.0 * (2.0 * share - 1.0))
    held = np.arange(len(rows)) % 4 == 3
    learn = [r for r, h in zip(rows, held) if not h]
    good = marks[~held].astype(float)
    weights, bias = Examples(learn).fit(lambda s: (sigmoid(s) - good) / len(good))
    scores = np.array([bias + float(weights[b] @ v) for (b, v), h in zip(rows, held) if h])
    scale, shift = calibrate(scores, marks[held].astype(float))
    return QualityModel(weights, bias, scale, shift)


def calibrate(scores: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and shift that make `sigmoid(scale * score + shift)` a probability.

    A two-parameter logistic fit by Newton's method. Its targets are smoothed
    by one pseudo-count per class, which keeps separable scores finite.
    """
    n = good.sum(), len(good) - good.sum()
    target = np.where(good > 0, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x = np.stack([scores, np.ones(len(scores))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ theta)
        slope = x.T @ (p - target) + 1e-3 * (theta - [1.0, 0.0])
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        theta -= step / max(1.0, float(np.abs(step).max()))
    return max(float(theta[0]), 1e-3), float(theta[1])


def with_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5, prefix: str = "") -> DataFrame:
    """Add the text statistics, `base_failed`, `probability` and `kept` to each row of `docs`.

    `prefix` is put before the added names when the table has such columns already.
    """
    added = FIELDS | {"probability": "double"}
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = {k: pa.int64() for k in FIELDS} | {"probability": pa.float64()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in texts(batch.column("text")):
                figures, words = statistics(data)
                found.append((*figures, shared.value.probability(data, words)))
            columns = zip(*found) if found else [[]] * len(kinds)
            for (name, kind), values in zip(kinds.items(), columns):
                batch = batch.append_column(prefix + name, pa.array(values, kind))
            yield batch

    schema = StructType.fromDDL(", ".join(f"`{prefix}{name}` {kind}" for name, kind in added.items()))
    measured = docs.mapInArrow(measure, StructType(docs.schema.fields + schema.fields))
    failed = base_failed(F.col(prefix + "n_words"), F.col(prefix + "n_repeat_words"))
    return measured.withColumn(prefix + "base_failed", failed).withColumn(
        prefix + "kept", ~F.col(prefix + "base_failed") & (F.col(prefix + "probability") >= threshold)
    )


def base_failed(n_words: Column, n_repeat_words: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts too short, or made mostly of repeated phrases."""
    return (n_words < min_words) | (F.lit(100) * n_repeat_words > F.lit(max_repeat_percent) * n_words)
