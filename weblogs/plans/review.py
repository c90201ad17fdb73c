"""Jobs that review the saved model: its reasons, its cut-off, and its figures on samples of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblogs.functions.columns import with_label
from weblogs.model import evaluate as E
from weblogs.model import explain as X
from weblogs.model.pipeline import model_from_params, read_params, score
from weblogs.operators.sampling import sample_logs, sample_order
from weblogs.plans.scoring import PREDICTION_SUMMARY_SQL, scored_logs, scored_sql, SAMPLE_ORDER_SQL, saved_model
from weblogs.plans.text import RECORD_TEXT, STOP_WORDS_CTE, terms_sql
from weblogs.session import spread
from weblogs.sources import tables as T


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three terms that raised each flagged request's score most."""
    params = read_params(T.model_params(spark, data_dir))
    return X.explain_predictions(model_from_params(spark, params), params, spread(T.request_log(spark, data_dir)))


def precision_recall_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the saved model for alert cut-offs from 5 to 95 percent."""
    return E.precision_recall_by_cutoff(scored_logs(spark, data_dir))


def scoring_panel_by_sample_size(spark: SparkSession, data_dir: str, largest: int = 2000, step: int = 50) -> DataFrame:
    """The dashboard's four scoring totals for every sample size on offer, and for the whole log (`slider_size` NULL).

    Smaller samples are the beginning of larger ones, so the largest is drawn,
    scored and numbered once; each row then counts in all samples that reach it.
    """
    logs = T.request_log(spark, data_dir)
    sample = score(saved_model(spark, data_dir), with_label(sample_logs(logs, n=largest, seed=42)))
    numbered = sample.select("prediction", "label", F.row_number().over(Window.orderBy(*sample_order(logs))).alias("place"))
    reached = F.sequence((F.ceil(F.col("place") / step) * step).cast("int"), F.lit(largest), F.lit(step))
    counted = numbered.select("prediction", "label", F.explode(reached).alias("slider_size"))
    suspicious, known = F.col("prediction") == 1, F.col("label") == 1
    totals = counted.groupBy("slider_size").agg(
        F.count("*").alias("sample_size"),
        F.count_if(suspicious).alias("predicted_suspicious"),
        F.count_if(~suspicious).alias("predicted_normal"),
        F.count_if(known).alias("true_suspicious"),
    )
    sizes = spark.range(step, largest + 1, step).select(F.col("id").cast("int").alias("slider_size"))
    panel = sizes.join(totals, "slider_size", "left").fillna(0, totals.columns[1:])
    whole = E.prediction_summary(scored_logs(spark, data_dir)).withColumn("slider_size", F.lit(None).cast("int"))
    return panel.unionByName(whole)


# Reference SQL (DuckDB dialect).
_SCORED = scored_sql("request_log")
EXPLAIN_PREDICTIONS_SQL = f"""
WITH {STOP_WORDS_CTE}, m AS (SELECT DISTINCT term, idf, coalesce(weight, 0) AS weight FROM model_params WHERE kind = 'term' AND idf IS NOT NULL),
b AS (SELECT coalesce(max(weight), 0) AS b FROM model_params WHERE kind = 'intercept'),
r AS (SELECT row_number() OVER () AS rid, * FROM request_log),
t AS ({terms_sql("r", RECORD_TEXT, "rid, request_id")}),
v AS (SELECT rid, request_id, term, count(*) * any_value(idf) AS v, any_value(weight) AS w
  FROM (SELECT rid, request_id, unnest(terms) AS term FROM t) JOIN m USING (term) GROUP BY rid, request_id, term),
c AS (SELECT *, v * w / sqrt(sum(v * v) OVER (PARTITION BY rid)) AS c FROM v),
s AS (SELECT *, sum(c) OVER (PARTITION BY rid) + b AS score FROM c CROSS JOIN b)
SELECT request_id, score, CAST(n AS INTEGER) AS rank, term, c AS contribution FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY round(c, 9) DESC, term) AS n FROM s WHERE score > 0 AND c > 0)
WHERE n <= 3
"""
PRECISION_RECALL_BY_CUTOFF_SQL = f"""
WITH s AS (SELECT 1 / (1 + exp(-score)) AS p, coalesce(label = 1, false) AS bad FROM ({_SCORED})),
c AS (SELECT CAST(k * 5 AS INTEGER) AS cutoff_percent FROM range(1, 20) r(k)),
n AS (SELECT cutoff_percent, count_if(p > cutoff_percent / 100.0) AS flagged, count_if(bad AND p > cutoff_percent / 100.0) AS hits,
  count_if(bad) AS bad FROM c CROSS JOIN s GROUP BY cutoff_percent)
SELECT cutoff_percent, CAST(flagged AS BIGINT) AS flagged, CAST(hits AS BIGINT) AS hits,
  CASE WHEN flagged = 0 THEN 0 ELSE hits / flagged END AS precision, CASE WHEN bad = 0 THEN 0 ELSE hits / bad END AS recall FROM n
"""
SCORING_PANEL_BY_SAMPLE_SIZE_SQL = f"""
WITH s AS ({_SCORED}), o AS (SELECT prediction, label, row_number() OVER (ORDER BY {SAMPLE_ORDER_SQL}) AS place FROM s)
SELECT CAST(k * 50 AS INTEGER) AS slider_size, count(place) AS sample_size, CAST(coalesce(count_if(prediction = 1), 0) AS BIGINT) AS predicted_suspicious,
  CAST(coalesce(count_if(prediction = 0), 0) AS BIGINT) AS predicted_normal, CAST(coalesce(count_if(coalesce(label = 1, false)), 0) AS BIGINT) AS true_suspicious
FROM range(1, 41) r(k) LEFT JOIN o ON place <= k * 50 GROUP BY k
UNION ALL SELECT NULL, * FROM ({PREDICTION_SUMMARY_SQL})
"""
