"""Report jobs: read `request_log` from a data folder and run one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblogs.operators import reports as R
from weblogs.sources.tables import request_log


def total_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.total_logs(request_log(spark, data_dir))


def filter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_errors(request_log(spark, data_dir))


def error_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.error_frequency(request_log(spark, data_dir))


def with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.with_hour(request_log(spark, data_dir).select("request_id", "timestamp"))


def traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.traffic_by_hour(request_log(spark, data_dir))


def traffic_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.traffic_by_date(request_log(spark, data_dir))


def traffic_by_date_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.traffic_by_date_and_hour(request_log(spark, data_dir))


def hourly_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_error_counts(request_log(spark, data_dir))


def top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_ips(request_log(spark, data_dir))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_endpoints(request_log(spark, data_dir))


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_referrers(request_log(spark, data_dir))


def top_suspicious_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_suspicious_ips(request_log(spark, data_dir))


def method_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.method_distribution(request_log(spark, data_dir))


def device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.device_distribution(request_log(spark, data_dir))


def browser_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.browser_distribution(request_log(spark, data_dir))


def suspicious_pattern_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.suspicious_pattern_distribution(request_log(spark, data_dir))


def suspicious_pattern_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.suspicious_pattern_by_severity(request_log(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_distribution(request_log(spark, data_dir))


def response_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.response_time_stats(request_log(spark, data_dir))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.report_suite(request_log(spark, data_dir))


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per account name, largest first: the generic value count on `user`."""
    return R.value_counts(request_log(spark, data_dir), "user")


def top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent user agents: the generic top-k on `user_agent`."""
    return R.top_values(request_log(spark, data_dir), "user_agent", 10)


# Reference SQL (DuckDB dialect) for the reports above, over a view named
# `request_log`. Tests compare each job with its statement.
_HOUR_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(hour(try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S')) AS INTEGER) END"
)
_DATE_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S') AS DATE) END"
)
_ERROR_SQL = "(starts_with(status_code, '4') OR starts_with(status_code, '5'))"


def _count_sql(col: str, where: str = "TRUE", limit: int | None = None) -> str:
    tail = f" ORDER BY count DESC, {col} ASC NULLS LAST LIMIT {limit}" if limit else ""
    return (
        f"SELECT {col}, CAST(count(*) AS BIGINT) AS count FROM request_log "
        f"WHERE {where} GROUP BY {col}{tail}"
    )


TOTAL_LOGS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_logs FROM request_log"
FILTER_ERRORS_SQL = f"SELECT * FROM request_log WHERE {_ERROR_SQL}"
ERROR_FREQUENCY_SQL = _count_sql("status_code", _ERROR_SQL)
WITH_HOUR_SQL = f"SELECT request_id, \"timestamp\", {_HOUR_SQL} AS hour FROM request_log"
TRAFFIC_BY_HOUR_SQL = (
    f"SELECT {_HOUR_SQL} AS hour, CAST(count(*) AS BIGINT) AS count FROM request_log GROUP BY 1"
)
TRAFFIC_BY_DATE_SQL = (
    f"SELECT {_DATE_SQL} AS date, CAST(count(*) AS BIGINT) AS count FROM request_log GROUP BY 1"
)
TRAFFIC_BY_DATE_AND_HOUR_SQL = (
    f"SELECT {_DATE_SQL} AS date, {_HOUR_SQL} AS hour, CAST(count(*) AS BIGINT) AS count "
    "FROM request_log GROUP BY 1, 2"
)
HOURLY_ERROR_COUNTS_SQL = (
    f"SELECT {_HOUR_SQL} AS hour, status_code, CAST(count(*) AS BIGINT) AS count "
    f"FROM request_log WHERE {_ERROR_SQL} GROUP BY 1, 2"
)
TOP_IPS_SQL = _count_sql("ip_address", limit=10)
TOP_ENDPOINTS_SQL = _count_sql("endpoint", limit=10)
TOP_REFERRERS_SQL = _count_sql("referrer", limit=10)
TOP_SUSPICIOUS_IPS_SQL = _count_sql("ip_address", "label = 1", limit=10)
METHOD_DISTRIBUTION_SQL = _count_sql("method")
DEVICE_DISTRIBUTION_SQL = _count_sql("device")
BROWSER_DISTRIBUTION_SQL = _count_sql("browser")
SUSPICIOUS_PATTERN_DISTRIBUTION_SQL = _count_sql("suspicious_pattern")
SUSPICIOUS_PATTERN_BY_SEVERITY_SQL = (
    "SELECT suspicious_pattern, severity, CAST(count(*) AS BIGINT) AS count FROM request_log "
    "WHERE suspicious_pattern IS NOT NULL GROUP BY 1, 2"
)
LABEL_DISTRIBUTION_SQL = (
    "SELECT v.label_value, CAST(count(r.request_id) AS BIGINT) AS count "
    "FROM (VALUES (0), (1)) v(label_value) LEFT JOIN request_log r "
    "ON v.label_value = CASE WHEN r.label = 1 THEN 1 ELSE 0 END GROUP BY 1"
)
RESPONSE_TIME_STATS_SQL = (
    "SELECT round_even(avg(response_time), 2) AS avg, max(response_time) AS max, "
    "min(response_time) AS min FROM request_log"
)
USER_COUNTS_SQL = _count_sql('"user"')
TOP_USER_AGENTS_SQL = _count_sql("user_agent", limit=10)


def _suite_part(report: str, key: str, where: str = "TRUE", limit: int | None = None) -> str:
    inner = (
        f"SELECT '{report}' AS report, CAST({key} AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS count "
        f"FROM request_log WHERE {where} GROUP BY 2"
    )
    if limit:
        inner += f" ORDER BY count DESC, key ASC NULLS LAST LIMIT {limit}"
    return f"SELECT * FROM ({inner})"


REPORT_SUITE_SQL = " UNION ALL ".join(
    [
        "SELECT 'total_logs' AS report, CAST(NULL AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS count FROM request_log",
        _suite_part("error_frequency", "status_code", _ERROR_SQL),
        _suite_part("traffic_by_hour", _HOUR_SQL),
        _suite_part("top_ips", "ip_address", limit=10),
        _suite_part("top_endpoints", "endpoint", limit=10),
        _suite_part("method_distribution", "method"),
        _suite_part("device_distribution", "device"),
        _suite_part("top_referrers", "referrer", limit=10),
        _suite_part("suspicious_pattern_distribution", "suspicious_pattern"),
    ]
)
