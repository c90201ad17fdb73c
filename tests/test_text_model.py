"""Text features, the scoring pipeline, training and evaluation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from conftest import duck, rows_of, sql_rows
from hypothesis import given, settings
from hypothesis import strategies as st

from weblogs.functions import text as X
from weblogs.model.pipeline import (
    ModelParams,
    load_model,
    model_from_params,
    params_of,
    save_model,
    score,
)
from weblogs.plans import scoring as S
from weblogs.plans import text as T

TEXT_JOBS = ["record_to_text", "clean_text", "tokenize", "remove_stop_words", "ngram_terms", "fit_vocabulary", "fit_idf",
             "tfidf_transform", "document_tfidf_vocabulary"]
SCORING_JOBS = ["predict", "classification_report", "prediction_summary", "prediction_distribution", "prediction_table",
                "confusion_matrix", "holdout_evaluation_given_model", "dashboard_sample_scoring", "batch_score_sample",
                "save_model", "load_model"]


@pytest.mark.parametrize("name", TEXT_JOBS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_text_job_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert rows_of(getattr(T, name)(spark, data)) == sql_rows(duck(data), getattr(T, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", SCORING_JOBS)
def test_scoring_job_matches_reference_sql(spark, small_dir, name):
    assert rows_of(getattr(S, name)(spark, small_dir)) == sql_rows(duck(small_dir), getattr(S, name.upper() + "_SQL"))


def test_tokens_and_bigrams_of_short_texts(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "ab"), (5, "ab cd"), (6, "10.0.1.7 user_role Été")],
                               "id int, text string")
    got = {r["id"]: r["t"] for r in df.select("id", X.with_bigrams(X.tokenize("text")).alias("t")).collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["ab"], 5: ["ab", "cd", "ab cd"], 6: ["10", "user_role", "été", "10 user_role", "user_role été"]}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "c", "dd", "é"]), max_size=12), min_size=1, max_size=6))
def test_term_frequencies_equal_a_counter(spark, docs):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, terms array<string>")
    got = {r["id"]: {e["term"]: e["tf"] for e in r["tf"]} for r in X.term_frequencies(df, "terms", "tf").collect()}
    assert got == {i: dict(Counter(d)) for i, d in enumerate(docs)}


def test_text_without_known_terms_is_the_zero_vector(spark):
    params = ModelParams(["the"], ["alpha", "beta"], [1.5, 2.0], [1.0, -1.0], 0.25)
    model = model_from_params(spark, params, "`text`")
    df = spark.createDataFrame([("1", "gamma delta"), ("2", None), ("3", "alpha")], "request_id string, text string")
    got = {r["request_id"]: r["score"] for r in score(model, df).collect()}
    assert got["1"] == pytest.approx(0.25) and got["2"] == pytest.approx(0.25)
    assert got["3"] == pytest.approx(1.25)


def test_saved_model_predicts_the_same(spark, small_dir, tmp_path):
    model = S.saved_model(spark, small_dir)
    save_model(model, str(tmp_path / "m"))
    loaded = load_model(str(tmp_path / "m"))
    assert params_of(loaded) == params_of(model)
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    assert rows_of(score(model, logs).select("request_id", "score")) == rows_of(score(loaded, logs).select("request_id", "score"))
