"""Why a linear text model scored a record as it did."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.model.pipeline import FEATURES, ModelParams, score


def vocabulary_column(terms: list[str]) -> Column:
    """The vocabulary as one constant array, in index order."""
    return F.array(*[F.lit(t) for t in terms])


def nonzero_entries(vector: str) -> Column:
    """The nonzero entries of a sparse vector, `array<struct<indices, values>>`."""
    sparse = F.from_json(F.to_json(F.struct(vector)), f"{vector} struct<indices: array<int>, values: array<double>>")[vector]
    return F.filter(F.arrays_zip(sparse["indices"].alias("indices"), sparse["values"].alias("values")), lambda e: e["values"] != 0)


def explain_predictions(model: PipelineModel, params: ModelParams, logs: DataFrame, top: int = 3) -> DataFrame:
    """For each flagged record, the terms that raised its score most.

    Returns `(request_id, score, rank, term, contribution)`, up to `top` rows a
    record. Contributions are compared to nine decimals; ties go to the smaller
    term. Only flagged records are unpacked, each within its own row, so
    nothing is shuffled.
    """
    flagged = score(model, logs, keep=(FEATURES,)).filter("score > 0").select("request_id", "score", FEATURES)
    weights = F.array(*[F.lit(float(w or 0.0)) for w in params.weights])
    terms = vocabulary_column(params.terms)
    raised = F.transform(
        nonzero_entries(FEATURES),
        lambda e: F.struct(
            (-F.round(e["values"] * weights[e["indices"]], 9)).alias("key"),
            terms[e["indices"]].alias("term"),
            (e["values"] * weights[e["indices"]]).alias("contribution"),
        ),
    )
    best = F.slice(F.array_sort(F.filter(raised, lambda e: e["contribution"] > 0)), 1, top)
    listed = flagged.select("request_id", "score", F.posexplode(best).alias("place", "e"))
    return listed.select("request_id", "score", (F.col("place") + 1).alias("rank"), "e.term", "e.contribution")
