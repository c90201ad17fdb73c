"""A quality classifier learned from trusted good texts and unlabelled web text.

No bad examples are needed. Unlabelled text is a mixture of good and bad, so
the risk of calling bad text good is the unlabelled text's risk less the good
text's part of it. That difference cannot be negative; once the sample's is,
the fit has gone too far, and the step is turned back (the non-negative
estimator). The mixture's share of good text, the class prior, is estimated
first, from the scores of the whole corpus. A last scale and shift, fitted on the same risk, turn scores into
probabilities.

Null and empty texts have no n-grams and get the score of the bias alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.bytetext import texts
from weblogs.llm.features import SAMPLE_ROWS, WEIGHTS, Examples, linear_score, sampled_profiles, sigmoid, word_hashes


def share_above(scores: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The share of scores that reach each cut."""
    return 1.0 - np.searchsorted(np.sort(scores), cut) / len(scores)


def class_prior(good: np.ndarray, mixed: np.ndarray, corpus: Callable[[np.ndarray], DataFrame] | None = None) -> float:
    """The share of good texts in a mixture, from held-back scores that tell good from mixed.

    Above any score, the mixture holds at least the good texts' share there.
    The smallest ratio of the two shares, with a margin for chance, bounds the
    prior and is close to it where almost only good texts score high.

    `corpus` counts the whole mixture, see `cuts_reached`. Documents that the
    scores were learned from count like the held-back ones of their kind.
    """
    cut = np.unique(good)
    above_good, above_mixed, seen = share_above(good, cut), share_above(mixed, cut), len(mixed)
    if corpus is not None:
        others, drawn = np.zeros(len(cut) + 1), [0, 0]
        for row in corpus(cut).collect():
            if row.drawn is None:
                others[int(row.reached)] += row.n
            else:
                drawn[row.drawn] += row.n
        above = others[::-1].cumsum()[-2::-1] + drawn[0] * above_mixed + drawn[1] * above_good
        above_mixed, seen = above / (others.sum() + sum(drawn)), seen + others.sum()
    margin = np.sqrt(0.5 / len(good)) + np.sqrt(0.5 / seen)
    best = int(np.argmin((above_mixed + margin) / above_good))
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def cuts_reached(docs: DataFrame, samples: DataFrame, model: tuple[np.ndarray, float], cut: np.ndarray) -> DataFrame:
    """`(drawn, reached, n)`: how many documents reach how many of the sorted cuts.

    `drawn` is null for documents that are not among the samples, 0 for those
    drawn as unlabelled and 1 for those drawn only as good.
    """
    drawn = samples.groupBy("doc_id").agg(F.min("mark").alias("drawn"))
    reached = with_score(docs, *model, link=lambda s: np.searchsorted(cut, s, side="right").astype(float))
    return reached.join(F.broadcast(drawn), "doc_id", "left").groupBy("drawn", F.col("score").alias("reached")).agg(F.count("*").alias("n"))


def fit_positive_unlabelled(
    samples: DataFrame, max_rows: int = 2 * SAMPLE_ROWS, seed: int = 0, corpus: DataFrame | None = None
) -> tuple[np.ndarray, float]:
    """Weights and bias from `(text, mark)` rows, mark 1 for trusted good text and 0 for unlabelled text.

    At most `max_rows` rows are used. Without rows of both kinds the model
    scores every text 0.5. `corpus` has all documents that the samples were
    drawn from by `doc_id`; without it, the samples are taken for the whole.
    """
    marks, rows = sampled_profiles(samples, max_rows, seed)
    good = marks == 1
    if good.sum() < 4 or (~good).sum() < 4:
        return np.zeros(WEIGHTS, np.float32), 0.0
    held = np.arange(len(rows)) % 4 == 3
    side = np.where(good, 1.0 / good.sum(), 1.0 / (~good).sum())[~held]
    model = Examples([r for r, h in zip(rows, held) if not h]).fit(lambda s: side * (sigmoid(s) - good[~held]))
    scores = np.array([model[1] + float(model[0][b] @ v) for b, v in rows])
    whole = None if corpus is None else lambda cut: cuts_reached(corpus, samples, model, cut)
    prior = class_prior(scores[held & good], scores[held & ~good], whole)

    def slope(s: np.ndarray) -> np.ndarray:
        """Derivative of the non-negative risk with the logistic loss."""
        as_bad, as_good = np.logaddexp(0, s), sigmoid(s)
        bad_risk = as_bad[~good].mean() - prior * as_bad[good].mean()
        bad = np.where(good, -prior * as_good / good.sum(), as_good / (~good).sum())
        if bad_risk < 0:
            return -bad
        return bad + np.where(good, prior * (as_good - 1.0) / good.sum(), 0.0)

    weights, bias = Examples(rows).fit(slope, start=model, steps=40, rate=0.1)
    scores = np.array([bias + float(weights[b] @ v) for b, v in rows])
    scale, shift = calibrate(scores[good], scores[~good], prior)
    return weights * np.float32(scale), bias * scale + shift


def calibrate(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 100) -> tuple[float, float]:
    """Scale and shift that make the sigmoid of a score the probability of a good text.

    With the logistic loss the risk is the mixture's mean softplus less
    `prior` times the good texts' mean score, which is convex; Newton's method
    finds its minimum on standardised scores. A small penalty keeps separable
    scores finite.
    """
    middle, spread = mixed.mean(), max(float(mixed.std()), 1e-9)
    good, mixed = (good - middle) / spread, (mixed - middle) / spread
    x = np.stack([mixed, np.ones(len(mixed))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ theta)
        slope = x.T @ p / len(x) - prior * np.array([good.mean(), 1.0]) + 1e-3 * theta
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        theta -= step / max(1.0, float(np.abs(step).max()))
    scale = max(float(theta[0]), 1e-3) / spread
    return scale, float(theta[1]) - scale * middle


def with_score(docs: DataFrame, weights: np.ndarray, bias: float, link: Callable[[np.ndarray], np.ndarray] = sigmoid) -> DataFrame:
    """`doc_id, score` for each document: the probability that its text is good, or what `link` makes of the linear score."""
    shared = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([linear_score(data, word_hashes(data), *shared.value) for data in texts(batch.column("text"))], dtype=float)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(link(sums))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def good_and_unlabelled(docs: DataFrame, good_ids: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """`(doc_id, text, mark)`: texts of up to `rows` of the ids known to be good, and as many of the corpus at large."""
    marked = [
        ids.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64(F.lit(mark), "doc_id"), "doc_id").limit(rows).withColumn("mark", F.lit(mark))
        for ids, mark in ((good_ids, 1), (docs, 0))
    ]
    return docs.select("doc_id", "text").join(F.broadcast(marked[0].unionByName(marked[1])), "doc_id").select("doc_id", "text", "mark")
