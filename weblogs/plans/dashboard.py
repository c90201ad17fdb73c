"""The dashboard run: every report as one ranked table, plus scoring of a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.model import evaluate as E
from weblogs.model.pipeline import score
from weblogs.operators.quality import validate_log_records as _validate
from weblogs.operators.reports import report_suite, response_time_stats
from weblogs.operators.sampling import sample_logs
from weblogs.plans.scoring import print_predictions, saved_model
from weblogs.sources import tables as T
from weblogs.sources.jsonlines import read_json_lines


def dashboard_tables(logs: DataFrame) -> DataFrame:
    """All report entries as `(report, rank, key, value)`.

    The count reports come from the one-pass suite; `response_time` adds
    `avg`, `max` and `min` (ranks 1-3). Ranks follow the display order:
    count descending with ties by key (NULL last), and hour order (NULL
    first) for `traffic_by_hour`.
    """
    counts = report_suite(logs, with_rank=True).select(
        "report", F.col("rank").cast("int").alias("rank"), "key", F.col("count").cast("double").alias("value")
    )
    stats = response_time_stats(logs).select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("rank"), F.lit("avg").alias("key"), F.col("avg").cast("double").alias("value")),
                F.struct(F.lit(2).alias("rank"), F.lit("max").alias("key"), F.col("max").cast("double").alias("value")),
                F.struct(F.lit(3).alias("rank"), F.lit("min").alias("key"), F.col("min").cast("double").alias("value")),
            )
        )
    ).select(F.lit("response_time").alias("report"), "rank", "key", "value")
    return counts.unionByName(stats)


def dashboard_refresh(spark: SparkSession, data_dir: str, sample_size: int = 200) -> DataFrame:
    """Read the logs, stop on empty input, build every report and score a deterministic sample.

    The sample's totals, class counts and prediction table are printed; the
    reports are returned.
    """
    logs = T.request_log(spark, data_dir)
    total = logs.count()
    print(f"total logs: {total}")
    if total == 0:
        print("no logs found; nothing to report")
        return dashboard_tables(logs.limit(0)).limit(0)
    # The scored sample is at most `sample_size` rows; it is cached for the
    # three views the panel shows.
    scored = score(saved_model(spark, data_dir), sample_logs(logs, n=sample_size, seed=42)).cache()
    try:
        print_predictions(scored)
        E.prediction_table(scored).show(sample_size, truncate=False)
    finally:
        scored.unpersist()
    return dashboard_tables(logs)


def json_lines_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """The dashboard's reports straight from JSON Lines files: `(report, key, value)`.

    A line that is not a record counts as a row without values. With no rows
    at all, a message is printed and nothing is reported.
    """
    logs = read_json_lines(spark, path)
    if logs.isEmpty():
        print("no logs found; nothing to report")
        return dashboard_tables(logs).limit(0).drop("rank")
    return dashboard_tables(logs).drop("rank")


def validate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validate(T.request_log(spark, data_dir))


# Reference SQL (DuckDB dialect) over a view named `request_log`.
VALIDATE_LOG_RECORDS_SQL = (
    "WITH c AS (SELECT count(*) AS n, "
    "count_if(NOT coalesce(regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS t, "
    "count_if(NOT coalesce(regexp_full_match(status_code, '[0-9]{3}'), false)) AS s, "
    "count_if(status_code IS NULL OR ip_address IS NULL OR endpoint IS NULL OR method IS NULL) AS r, "
    "count_if(NOT coalesce(label IN (0, 1), false)) AS l, count_if(NOT coalesce(response_time >= 0, false)) AS rt "
    "FROM request_log) "
    "SELECT 'timestamp' AS rule, CAST(t AS BIGINT) AS failing_rows, CAST(n AS BIGINT) AS total_rows FROM c "
    "UNION ALL SELECT 'status_code', CAST(s AS BIGINT), CAST(n AS BIGINT) FROM c "
    "UNION ALL SELECT 'required', CAST(r AS BIGINT), CAST(n AS BIGINT) FROM c "
    "UNION ALL SELECT 'label', CAST(l AS BIGINT), CAST(n AS BIGINT) FROM c "
    "UNION ALL SELECT 'response_time', CAST(rt AS BIGINT), CAST(n AS BIGINT) FROM c"
)


def _ranked(report: str, key: str, where: str = "TRUE", limit: int | None = None, order: str | None = None) -> str:
    rank_order = order or "value DESC, key ASC NULLS LAST"
    grouped = (
        f"SELECT {key} AS k, CAST({key} AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value "
        f"FROM request_log WHERE {where} GROUP BY {key}"
    )
    inner = (
        f"SELECT '{report}' AS report, CAST(row_number() OVER (ORDER BY {rank_order}) AS INTEGER) AS rank, "
        f"key, value FROM ({grouped})"
    )
    return f"SELECT * FROM ({inner}) WHERE rank <= {limit}" if limit else f"SELECT * FROM ({inner})"


_HOUR = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN hour(try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S')) END"
)
DASHBOARD_REFRESH_SQL = " UNION ALL ".join(
    [
        "SELECT 'total_logs' AS report, 1 AS rank, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS DOUBLE) AS value FROM request_log",
        _ranked("error_frequency", "status_code", "starts_with(status_code, '4') OR starts_with(status_code, '5')"),
        _ranked("traffic_by_hour", _HOUR, order="k ASC NULLS FIRST"),
        _ranked("top_ips", "ip_address", limit=10),
        _ranked("top_endpoints", "endpoint", limit=10),
        _ranked("method_distribution", "method"),
        _ranked("device_distribution", "device"),
        _ranked("top_referrers", "referrer", limit=10),
        _ranked("suspicious_pattern_distribution", "suspicious_pattern"),
        "SELECT 'response_time', 1, 'avg', round_even(avg(response_time), 2) FROM request_log",
        "SELECT 'response_time', 2, 'max', CAST(max(response_time) AS DOUBLE) FROM request_log",
        "SELECT 'response_time', 3, 'min', CAST(min(response_time) AS DOUBLE) FROM request_log",
    ]
)
