"""Preparation jobs: labels, class names, sampling, splitting and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.functions.columns import class_name, label_value, with_label
from weblogs.operators.dedupe import dedupe_records
from weblogs.operators.sampling import sample_logs as _sample, stratified_split as _split
from weblogs.sources.tables import request_log


def extract_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(request_log(spark, data_dir)).select("request_id", "label", label_value("label").alias("label_value"))


def with_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(request_log(spark, data_dir)).select("request_id", "label", class_name("label").alias("true_label"))


def sample_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sample(request_log(spark, data_dir), n=200, seed=42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(request_log(spark, data_dir), test_size=0.2, seed=42)


def dedupe_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_records(request_log(spark, data_dir))


_ALL = (
    "request_id, \"timestamp\", \"user\", user_role, department, ip_address, method, endpoint, status_code, "
    "response_time, user_agent, device, browser, referrer, bytes_sent, bytes_received, suspicious_pattern, "
    "suspicious_action, severity, failed_attempts, requests_per_minute, malicious_payload, label"
)
_TIES = _ALL.replace("request_id, ", "", 1)
_TIES_ORDER = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in _TIES.split(","))

# Reference SQL (DuckDB dialect) over a view named `request_log`.
EXTRACT_LABEL_SQL = (
    "SELECT request_id, label, CAST(CASE WHEN label = 1 THEN 1 ELSE 0 END AS INTEGER) AS label_value FROM request_log"
)
WITH_CLASS_NAMES_SQL = (
    "SELECT request_id, label, CASE WHEN label = 1 THEN 'SUSPICIOUS' ELSE 'NORMAL' END AS true_label FROM request_log"
)
SAMPLE_LOGS_SQL = (
    f"SELECT {_ALL} FROM request_log ORDER BY md5('42:' || request_id), {_TIES_ORDER} LIMIT 200"
)
STRATIFIED_SPLIT_SQL = (
    f"SELECT {_ALL}, rn <= floor(0.2 * cnt + 0.5) AS is_test FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY CASE WHEN label = 1 THEN 1 ELSE 0 END "
    f"ORDER BY md5('42:' || request_id), {_TIES_ORDER}) AS rn, "
    "count(*) OVER (PARTITION BY CASE WHEN label = 1 THEN 1 ELSE 0 END) AS cnt FROM request_log)"
)
DEDUPE_REQUEST_LOG_SQL = f"SELECT DISTINCT {_ALL} FROM request_log"
