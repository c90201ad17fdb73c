"""The TF-IDF and logistic-regression text classifier as one MLlib `PipelineModel`.

Stages, all stock MLlib so the model saves and loads without custom classes:

1. `SQLTransformer`: record text (the column list is part of the statement)
   and its tokens;
2. `StopWordsRemover` (exact, case-sensitive matches);
3. `SQLTransformer`: unigram plus bigram terms;
4. `CountVectorizerModel` over the vocabulary (ascending term order);
5. `ElementwiseProduct` by the IDF weights;
6. `Normalizer` to Euclidean length 1 (a row without known terms stays zero);
7. `LogisticRegressionModel`.

Scoring is a per-row map on the executors with O(terms) hash lookups and a
sparse dot product: no shuffle, no join and no data on the driver. Only the
vocabulary, IDF and weights (at most `max_features` values each) are held
by the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.functions.text import record_text_sql, tokenize_sql, with_bigrams_sql
from weblogs.schema import REQUEST_FIELDS

TOKENS = "tokens_"
KEPT = "kept_tokens_"
TERMS = "terms_"
COUNTS = "term_counts_"
WEIGHTED = "tfidf_"
FEATURES = "features_"
RAW = "raw_prediction_"
PROB = "probability_"
PRED = "lr_prediction_"
WORK_COLUMNS = [TOKENS, KEPT, TERMS, COUNTS, WEIGHTED, FEATURES, RAW, PROB, PRED]


@dataclass(frozen=True)
class ModelParams:
    """Parameters of a linear text model: vocabulary in ascending term order.

    A missing IDF or weight (None) is kept as such for inspection and
    persistence; for scoring, a term without IDF is ignored and a term
    without weight counts toward the vector length only.
    """

    stop_words: list[str]
    terms: list[str]
    idf: list[float | None]
    weights: list[float | None]
    intercept: float | None


def _num(x: float | None) -> float:
    return 0.0 if x is None else float(x)


def featurizer_stages(text_sql: str, stop_words: list[str]) -> list:
    """Stages 1-3: text, tokens, stop-word removal, unigram plus bigram terms."""
    return [
        SQLTransformer(statement=f"SELECT *, {tokenize_sql(text_sql)} AS {TOKENS} FROM __THIS__"),
        StopWordsRemover(inputCol=TOKENS, outputCol=KEPT, stopWords=list(stop_words), caseSensitive=True),
        # The lateral view pins the kept tokens, so the bigram expression reads
        # them instead of re-running tokenizing and stop-word removal.
        SQLTransformer(
            statement=f"SELECT * EXCEPT (kept_once_), {with_bigrams_sql('kept_once_')} AS {TERMS} "
            f"FROM __THIS__ LATERAL VIEW explode(array({KEPT})) pin AS kept_once_"
        ),
    ]


def featurizer(text_sql: str | None, stop_words: list[str]) -> PipelineModel:
    """A transformer adding the `terms_` column; `text_sql` defaults to the request-field text."""
    return PipelineModel(featurizer_stages(text_sql or record_text_sql(), stop_words))


def vectorizer_stages(terms: list[str], idf: list[float]) -> list:
    """Stages 4-6: term counts, IDF scaling and L2 normalization into `features_`."""
    return [
        CountVectorizerModel.from_vocabulary(list(terms), inputCol=TERMS, outputCol=COUNTS),
        ElementwiseProduct(scalingVec=Vectors.dense([_num(x) for x in idf]), inputCol=COUNTS, outputCol=WEIGHTED),
        Normalizer(p=2.0, inputCol=WEIGHTED, outputCol=FEATURES),
    ]


def logistic_regression(**params) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=FEATURES,
        rawPredictionCol=RAW,
        probabilityCol=PROB,
        predictionCol=PRED,
        **params,
    )


def fixed_logistic_model(spark: SparkSession, params: ModelParams) -> LogisticRegressionModel:
    """A `LogisticRegressionModel` holding exactly the given weights and intercept.

    MLlib builds models only by fitting, so this fits with lower and upper
    bounds both equal to the given values: the bounded solver's answer is the
    bounds themselves. The fit data are two one-hot rows per vocabulary term
    (one per class), so every coefficient is identifiable; its size is that
    of the vocabulary, not of any log table.
    """
    n = len(params.terms)
    vocab = spark.createDataFrame([(t,) for t in params.terms], "term string")
    one_hot = CountVectorizerModel.from_vocabulary(list(params.terms), inputCol="t", outputCol=FEATURES)
    data = one_hot.transform(vocab.select(F.array("term").alias("t"))).select(
        FEATURES, F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label")
    )
    w = Matrices.dense(1, n, [_num(x) for x in params.weights])
    b = Vectors.dense([_num(params.intercept)])
    lr = logistic_regression(
        maxIter=1,
        regParam=0.0,
        standardization=False,
        lowerBoundsOnCoefficients=w,
        upperBoundsOnCoefficients=w,
        lowerBoundsOnIntercepts=b,
        upperBoundsOnIntercepts=b,
    )
    return lr.fit(data)


def model_from_params(
    spark: SparkSession, params: ModelParams, text_sql: str | None = None
) -> PipelineModel:
    """The full scoring pipeline for given parameters."""
    return PipelineModel(
        featurizer_stages(text_sql or record_text_sql(), params.stop_words)
        + vectorizer_stages(params.terms, params.idf)
        + [fixed_logistic_model(spark, params)]
    )


def read_params(table: DataFrame) -> ModelParams:
    """Read a parameter table `(term, kind, idf, weight)` onto the driver.

    `kind` is `term` (vocabulary entry with idf and weight), `stop_word` or
    `intercept` (one row, weight only). Repeated rows are copies.
    """
    rows = table.select("term", "kind", "idf", "weight").distinct().collect()
    stops = sorted({r["term"] for r in rows if r["kind"] == "stop_word" and r["term"] is not None})
    terms = sorted(
        ((r["term"], r["idf"], r["weight"]) for r in rows if r["kind"] == "term" and r["term"] is not None),
        key=lambda x: x[0].encode("utf-8"),
    )
    intercepts = [r["weight"] for r in rows if r["kind"] == "intercept"]
    return ModelParams(
        stop_words=stops,
        terms=[t for t, _, _ in terms],
        idf=[None if i is None else float(i) for _, i, _ in terms],
        weights=[None if w is None else float(w) for _, _, w in terms],
        intercept=None if not intercepts or intercepts[0] is None else float(intercepts[0]),
    )


def params_of(model: PipelineModel) -> ModelParams:
    """The parameters held by a scoring pipeline built here or loaded from disk."""
    stages = model.stages
    remover = next(s for s in stages if isinstance(s, StopWordsRemover))
    counts = next(s for s in stages if isinstance(s, CountVectorizerModel))
    scale = next(s for s in stages if isinstance(s, ElementwiseProduct))
    lr = next(s for s in stages if isinstance(s, LogisticRegressionModel))
    return ModelParams(
        stop_words=list(remover.getStopWords()),
        terms=list(counts.vocabulary),
        idf=[float(x) for x in scale.getScalingVec().toArray()],
        weights=[float(x) for x in lr.coefficients.toArray()],
        intercept=float(lr.intercept),
    )


def params_frame(spark: SparkSession, params: ModelParams) -> DataFrame:
    """Parameters as rows `(term, kind, idf, weight)`; the intercept has term NULL."""
    rows = (
        [(w, "stop_word", None, None) for w in params.stop_words]
        + [(t, "term", i, w) for t, i, w in zip(params.terms, params.idf, params.weights)]
        + [(None, "intercept", None, params.intercept)]
    )
    return spark.createDataFrame(rows, "term string, kind string, idf double, weight double")


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add `score` (intercept + weights . features) and `prediction` (1 when score > 0).

    Every input column is kept; the pipeline's working columns are dropped, but for those in `keep`.
    Request fields that `df` lacks count as NULL and are not added.
    """
    absent = {c: F.lit(None).cast("string") for c in REQUEST_FIELDS if c not in df.columns}
    out = model.transform(df.withColumns(absent)).drop(*absent)
    out = out.withColumn("score", vector_to_array(F.col(RAW))[1]).withColumn(
        "prediction", (F.col("score") > 0).cast("int")
    )
    return out.drop(*[c for c in WORK_COLUMNS if c in out.columns and c not in keep])


def save_model(model: PipelineModel, path: str, params: ModelParams | None = None) -> None:
    """Persist a model to a folder: the MLlib pipeline and its parameter table.

    `pipeline/` holds the stages for scoring; `params/` holds the parameters
    exactly as given (missing values kept), for inspection. Each part
    replaces an earlier one.
    """
    model.write().overwrite().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    params_frame(spark, params or params_of(model)).coalesce(1).write.mode("overwrite").parquet(f"{path}/params")


def load_model(path: str) -> PipelineModel:
    """The scoring pipeline of a saved model."""
    return PipelineModel.load(f"{path}/pipeline")


def load_params(spark: SparkSession, path: str) -> ModelParams:
    """The parameters of a saved model, exactly as saved."""
    return read_params(spark.read.parquet(f"{path}/params"))
