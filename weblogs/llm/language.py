"""Language identification by multinomial naive Bayes over hashed character n-grams.

Every language's share of each hashed run of two and three bytes is counted
on sample documents. The logarithms form one small matrix, which is sent to
all tasks; a text's language is the one with the largest sum over its n-grams.

Null texts and texts without a letter are `und`, with score 1. Rows without a
language teach nothing. With no language to learn from, every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.bytetext import LOWER, byte_set, texts
from weblogs.llm.features import byte_grams

BITS = 15
UNKNOWN = "und"
ASCII_LETTER = byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")


def grams(data: np.ndarray) -> np.ndarray:
    low = LOWER[data]
    return np.concatenate([byte_grams(low, 2, BITS), byte_grams(low, 3, BITS)])


def has_letter(data: np.ndarray) -> bool:
    if ASCII_LETTER[data].any():
        return True
    return bool((data >= 128).any()) and any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, data in zip(batch.column("lang").to_pylist(), texts(batch.column("text"))):
            totals[lang] = totals.get(lang, 0) + np.bincount(grams(data), minlength=1 << BITS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())],
            names=["lang", "gram", "n"],
        )


def fit_languages(docs: DataFrame, per_language: int = 2000, seed: int = 0) -> tuple[list[str], np.ndarray]:
    """Languages, and a matrix of log-probabilities with a row per n-gram, from `(text, lang)` rows.

    About `per_language` documents of each language are drawn at random.
    """
    known = docs.select("text", "lang").filter("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share"))
    drawn = known.withColumn("draw", F.rand(seed)).join(share, "lang").filter("draw < share").select("text", "lang")
    counts = drawn.mapInArrow(_count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts.column("lang").to_pylist()))
    matrix = np.full((1 << BITS, len(names)), 0.5)
    column = np.searchsorted(np.array(names), counts.column("lang").to_numpy()) if names else np.zeros(0, int)
    matrix[counts.column("gram").to_numpy(), column] += counts.column("n").to_numpy()
    return names, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def with_language(docs: DataFrame, names: list[str], matrix: np.ndarray) -> DataFrame:
    """`doc_id, lang_pred, score` for each document; the score is the language's posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast((names, matrix))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, matrix = shared.value
        for batch in batches:
            found = []
            for data in texts(batch.column("text")):
                if not names or not has_letter(data):
                    found.append((UNKNOWN, 1.0))
                    continue
                sums = matrix[grams(data)].sum(axis=0, dtype=np.float64)
                best = int(sums.argmax())
                found.append((names[best], float(1.0 / np.exp(sums - sums[best]).sum())))
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
