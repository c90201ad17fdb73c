"""Scoring jobs: apply the saved linear text model in `model_params` to the logs."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.functions.columns import class_name
from weblogs.model import evaluate as E
from weblogs.model.pipeline import load_model as _load
from weblogs.model.pipeline import load_params, model_from_params, params_frame, read_params, score
from weblogs.model.pipeline import save_model as _save
from weblogs.operators.sampling import sample_logs, stratified_split
from weblogs.session import new_work_dir, spread
from weblogs.sources import tables as T
from weblogs.sources.jsonlines import read_json_lines

log = logging.getLogger(__name__)


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The scoring pipeline for the parameters stored in `model_params`."""
    return model_from_params(spark, read_params(T.model_params(spark, data_dir)))


def _save_and_reload(spark: SparkSession, data_dir: str) -> tuple[str, PipelineModel]:
    params = read_params(T.model_params(spark, data_dir))
    path = new_work_dir(spark, "model")
    _save(model_from_params(spark, params), path, params)
    log.info("model saved to %s", path)
    return path, _load(path)


def scored_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with `score` and `prediction` added."""
    return score(saved_model(spark, data_dir), spread(T.request_log(spark, data_dir)))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_logs(spark, data_dir).select("request_id", "score", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(scored_logs(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.prediction_summary(scored_logs(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.prediction_distribution(scored_logs(spark, data_dir))


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.prediction_table(scored_logs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(scored_logs(spark, data_dir))


def holdout_evaluation_given_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the saved model on the deterministic 20% stratified test rows only."""
    split = stratified_split(spread(T.request_log(spark, data_dir)), test_size=0.2, seed=42)
    test = split.filter("is_test").drop("is_test")
    return E.classification_report(score(saved_model(spark, data_dir), test))


def score_json_lines(spark: SparkSession, path: str, model: PipelineModel) -> DataFrame:
    """Score JSON Lines files, whose records may lack a label or other fields: `(request_id, score, true_label, predicted_label)`."""
    logs = read_json_lines(spark, path).filter("corrupt_record is null").drop("corrupt_record")
    scored = score(model, logs)
    return scored.select("request_id", "score", class_name("label").alias("true_label"), class_name("prediction").alias("predicted_label"))


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model to a fresh folder and return its parameters read back from there."""
    path, _ = _save_and_reload(spark, data_dir)
    return params_frame(spark, load_params(spark, path))


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model, load it back, and expose the loaded parameters.

    Scoring with the loaded pipeline gives the same predictions as scoring
    with the parameters directly.
    """
    path, _ = _save_and_reload(spark, data_dir)
    return params_frame(spark, load_params(spark, path))


def _sample(logs: DataFrame, n: int) -> DataFrame:
    """At most `n` rows, kept in memory: they are shown and then returned."""
    return sample_logs(logs, n=n, seed=42).cache()


def _unscored(logs: DataFrame) -> DataFrame:
    """No rows, with the columns of scored logs."""
    return logs.limit(0).withColumns({"score": F.lit(0.0), "prediction": F.lit(0)})


def dashboard_sample_scoring(spark: SparkSession, data_dir: str, sample_size: int = 200) -> DataFrame:
    """The dashboard's ML panel: score deterministic sample rows and show the predictions.

    Sample totals and class counts are printed; an empty sample stops with a message.
    """
    sample = _sample(T.request_log(spark, data_dir), sample_size)
    if sample.isEmpty():
        print("no logs to sample; nothing to score")
        return E.prediction_table(_unscored(sample))
    scored = score(saved_model(spark, data_dir), sample)
    print_predictions(scored)
    return E.prediction_table(scored)


def print_predictions(scored: DataFrame) -> None:
    """Print a small scored sample's totals and how many rows fell to each class."""
    totals = E.prediction_summary(scored).first()
    print(f"sample size {totals['sample_size']}, labelled suspicious {totals['true_suspicious']}")
    print(f"predicted NORMAL {totals['predicted_normal']}, SUSPICIOUS {totals['predicted_suspicious']}")


def batch_score_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch scorer: count the logs, score a 1,000-row deterministic sample, report four totals."""
    logs = T.request_log(spark, data_dir)
    total = logs.count()
    print(f"total logs: {total}")
    if total == 0:
        print("no logs; nothing to score")
        return E.prediction_summary(_unscored(logs))
    scored = score(saved_model(spark, data_dir), _sample(logs, 1000))
    E.prediction_table(scored).show(20, truncate=False)
    return E.prediction_summary(scored)




# Reference SQL (DuckDB dialect): every log row with its score and prediction.
def scored_sql(source: str) -> str:
    from weblogs.plans.text import RECORD_TEXT, STOP_WORDS_CTE, terms_sql

    return (
        f"WITH {STOP_WORDS_CTE}, m AS (SELECT DISTINCT term, idf, weight FROM model_params WHERE kind = 'term'), "
        "b AS (SELECT coalesce(max(weight), 0) AS b FROM model_params WHERE kind = 'intercept'), "
        f"r AS (SELECT row_number() OVER () AS rid, * FROM {source}), "
        f"t AS ({terms_sql('r', RECORD_TEXT, 'rid')}), "
        "v AS (SELECT rid, term, count(*) * any_value(idf) AS v, any_value(weight) AS w "
        "FROM (SELECT rid, unnest(terms) AS term FROM t) JOIN m USING (term) GROUP BY rid, term), "
        "d AS (SELECT rid, sum(v * w) / sqrt(sum(v * v)) AS dot FROM v GROUP BY rid), "
        "s AS (SELECT r.*, coalesce(d.dot, 0) + b.b AS score FROM r LEFT JOIN d USING (rid) CROSS JOIN b) "
        "SELECT *, CAST(CASE WHEN score > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM s"
    )


_SCORED = scored_sql("request_log")
_N = "sum(CASE WHEN label = 1 THEN 0 ELSE 1 END)"


def _report_sql(scored: str) -> str:
    c = (
        "SELECT count_if(coalesce(label, 0) <> 1 AND prediction = 0) AS n00, "
        "count_if(coalesce(label, 0) <> 1 AND prediction = 1) AS n01, "
        "count_if(coalesce(label = 1, false) AND prediction = 0) AS n10, "
        "count_if(coalesce(label = 1, false) AND prediction = 1) AS n11 "
        f"FROM ({scored})"
    )
    div = "CASE WHEN ({1}) = 0 THEN 0.0 ELSE ({0}) / ({1}) END"
    p0, r0 = div.format("n00", "n00 + n10"), div.format("n00", "n00 + n01")
    p1, r1 = div.format("n11", "n11 + n01"), div.format("n11", "n10 + n11")
    return (
        f"WITH c AS ({c}), k AS (SELECT *, n00 + n01 AS s0, n10 + n11 AS s1, n00 + n01 + n10 + n11 AS n, "
        f"{p0} AS p0, {r0} AS r0, {p1} AS p1, {r1} AS r1 FROM c), "
        f"f AS (SELECT *, {div.format('2 * p0 * r0', 'p0 + r0')} AS f0, {div.format('2 * p1 * r1', 'p1 + r1')} AS f1, "
        f"{div.format('n00 + n11', 'n')} AS acc FROM k) "
        "SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f "
        "UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f "
        "UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f "
        "UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f "
        f"UNION ALL SELECT 'weighted avg', {div.format('p0 * s0 + p1 * s1', 'n')}, "
        f"{div.format('r0 * s0 + r1 * s1', 'n')}, {div.format('f0 * s0 + f1 * s1', 'n')}, CAST(n AS BIGINT) FROM f"
    )


PREDICT_SQL = f"SELECT request_id, score, prediction FROM ({_SCORED})"
CLASSIFICATION_REPORT_SQL = _report_sql(_SCORED)
PREDICTION_SUMMARY_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS sample_size, CAST(count_if(prediction = 1) AS BIGINT) AS predicted_suspicious, "
    "CAST(count_if(prediction <> 1) AS BIGINT) AS predicted_normal, "
    f"CAST(count_if(coalesce(label = 1, false)) AS BIGINT) AS true_suspicious FROM ({_SCORED})"
)
PREDICTION_DISTRIBUTION_SQL = (
    "SELECT c.class, CAST(count(s.prediction) AS BIGINT) AS count FROM (VALUES ('NORMAL', 0), ('SUSPICIOUS', 1)) "
    f"c(class, p) LEFT JOIN ({_SCORED}) s ON s.prediction = c.p GROUP BY c.class"
)
PREDICTION_TABLE_SQL = (
    "SELECT request_id, \"timestamp\", ip_address, method, endpoint, status_code, "
    "CASE WHEN label = 1 THEN 'SUSPICIOUS' ELSE 'NORMAL' END AS true_label, "
    f"CASE WHEN prediction = 1 THEN 'SUSPICIOUS' ELSE 'NORMAL' END AS predicted_label FROM ({_SCORED})"
)
CONFUSION_MATRIX_SQL = (
    "SELECT g.y AS label_value, g.p AS prediction, CAST(count(s.rid) AS BIGINT) AS count "
    "FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(y, p) LEFT JOIN "
    f"({_SCORED}) s ON CASE WHEN s.label = 1 THEN 1 ELSE 0 END = g.y AND s.prediction = g.p GROUP BY g.y, g.p"
)
_TEST_ROWS = (
    "(SELECT * EXCLUDE (rn, cnt) FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN label = 1 THEN 1 ELSE 0 END "
    "ORDER BY md5('42:' || request_id), \"timestamp\" NULLS FIRST, \"user\" NULLS FIRST, user_role NULLS FIRST, "
    "department NULLS FIRST, ip_address NULLS FIRST, method NULLS FIRST, endpoint NULLS FIRST, status_code NULLS FIRST, "
    "response_time NULLS FIRST, user_agent NULLS FIRST, device NULLS FIRST, browser NULLS FIRST, referrer NULLS FIRST, "
    "bytes_sent NULLS FIRST, bytes_received NULLS FIRST, suspicious_pattern NULLS FIRST, suspicious_action NULLS FIRST, "
    "severity NULLS FIRST, failed_attempts NULLS FIRST, requests_per_minute NULLS FIRST, malicious_payload NULLS FIRST, "
    "label NULLS FIRST) AS rn, count(*) OVER (PARTITION BY CASE WHEN label = 1 THEN 1 ELSE 0 END) AS cnt "
    "FROM request_log) WHERE rn <= floor(0.2 * cnt + 0.5))"
)
HOLDOUT_EVALUATION_GIVEN_MODEL_SQL = _report_sql(scored_sql(_TEST_ROWS))
SAMPLE_ORDER_SQL = _TEST_ROWS.split("ORDER BY ", 1)[1].split(") AS rn", 1)[0]
_SAMPLE_200 = f"(SELECT * FROM request_log ORDER BY {SAMPLE_ORDER_SQL} LIMIT 200)"
_SAMPLE_1000 = f"(SELECT * FROM request_log ORDER BY {SAMPLE_ORDER_SQL} LIMIT 1000)"
DASHBOARD_SAMPLE_SCORING_SQL = PREDICTION_TABLE_SQL.replace(_SCORED, scored_sql(_SAMPLE_200))
BATCH_SCORE_SAMPLE_SQL = PREDICTION_SUMMARY_SQL.replace(_SCORED, scored_sql(_SAMPLE_1000))
SAVE_MODEL_SQL = "SELECT DISTINCT term, kind, idf, weight FROM model_params"
LOAD_MODEL_SQL = SAVE_MODEL_SQL
