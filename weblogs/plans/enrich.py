"""Lookup-join jobs: user, endpoint-template and attack-pattern attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblogs.operators import approx as A
from weblogs.operators import enrich as E
from weblogs.sources import tables as T


def enrich_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = T.request_log(spark, data_dir).select("request_id", "user")
    return E.enrich_with_users(logs, T.app_users(spark, data_dir)).select(
        "request_id", "user", "user_role", "department", "is_service"
    )


def requests_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.requests_by_department(T.request_log(spark, data_dir), T.app_users(spark, data_dir))


def enrich_with_endpoint_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = T.request_log(spark, data_dir).select("request_id", "endpoint")
    return E.match_endpoint_templates(logs, T.api_endpoints(spark, data_dir)).select(
        "request_id", "endpoint", "path_template", "template_method", "normal_min_ms", "normal_max_ms"
    )


def enrich_with_pattern_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = T.request_log(spark, data_dir).select("request_id", "suspicious_pattern")
    return E.enrich_with_pattern_actions(logs, T.attack_patterns(spark, data_dir)).select(
        "request_id", "suspicious_pattern", "action", "threshold"
    )


def error_frequency_by_endpoint_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_frequency_by_endpoint_template(T.request_log(spark, data_dir), T.api_endpoints(spark, data_dir))


def response_time_stats_by_endpoint_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.response_time_stats_by_endpoint_template(T.request_log(spark, data_dir), T.api_endpoints(spark, data_dir))


def slow_requests_by_endpoint_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.slow_requests_by_endpoint_template(T.request_log(spark, data_dir), T.api_endpoints(spark, data_dir))


def requests_by_endpoint_template_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.requests_by_endpoint_template_and_hour(T.request_log(spark, data_dir), T.api_endpoints(spark, data_dir))


def suspicious_share_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.suspicious_share_by_user(T.request_log(spark, data_dir), T.app_users(spark, data_dir))


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_response_time_quantiles(T.request_log(spark, data_dir), T.api_endpoints(spark, data_dir))


def approx_distinct_ips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_ips_by_date(T.request_log(spark, data_dir))


def approx_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.heavy_hitter_ips(T.request_log(spark, data_dir))


# Reference SQL (DuckDB dialect) over views named as the tables.
_TEMPLATES_SQL = (
    "SELECT path_template, method, normal_min_ms, normal_max_ms, "
    "'^' || replace(regexp_escape(path_template), '\\{id\\}', '[0-9]+') || '$' AS rx FROM api_endpoints"
)
_MATCHED_SQL = (
    f"SELECT r.*, t.path_template, t.method AS template_method, t.normal_min_ms, t.normal_max_ms "
    f"FROM request_log r LEFT JOIN ({_TEMPLATES_SQL}) t "
    "ON regexp_full_match(split_part(r.endpoint, '?', 1), t.rx)"
)
ENRICH_WITH_USERS_SQL = (
    'SELECT r.request_id, r."user", u.user_role, u.department, u.is_service '
    'FROM request_log r LEFT JOIN app_users u ON r."user" = u."user"'
)
REQUESTS_BY_DEPARTMENT_SQL = (
    "SELECT u.department, CAST(count(*) AS BIGINT) AS count "
    'FROM request_log r LEFT JOIN app_users u ON r."user" = u."user" GROUP BY 1'
)
ENRICH_WITH_ENDPOINT_TEMPLATES_SQL = (
    "SELECT request_id, endpoint, path_template, template_method, normal_min_ms, normal_max_ms "
    f"FROM ({_MATCHED_SQL})"
)
ENRICH_WITH_PATTERN_ACTIONS_SQL = (
    "SELECT r.request_id, r.suspicious_pattern, p.action, p.threshold "
    "FROM request_log r LEFT JOIN attack_patterns p ON r.suspicious_pattern = p.pattern"
)
ERROR_FREQUENCY_BY_ENDPOINT_TEMPLATE_SQL = (
    f"SELECT path_template, status_code, CAST(count(*) AS BIGINT) AS count FROM ({_MATCHED_SQL}) "
    "WHERE starts_with(status_code, '4') OR starts_with(status_code, '5') GROUP BY 1, 2"
)
RESPONSE_TIME_STATS_BY_ENDPOINT_TEMPLATE_SQL = (
    "SELECT path_template, CAST(count(*) AS BIGINT) AS requests, round_even(avg(response_time), 2) AS avg, "
    f"min(response_time) AS min, max(response_time) AS max FROM ({_MATCHED_SQL}) GROUP BY 1"
)
SLOW_REQUESTS_BY_ENDPOINT_TEMPLATE_SQL = (
    "SELECT path_template, CAST(count(*) AS BIGINT) AS requests, "
    "CAST(count_if(coalesce(response_time > normal_max_ms, false)) AS BIGINT) AS slow_requests, "
    "round_even(count_if(coalesce(response_time > normal_max_ms, false)) / count(*), 4) AS slow_share "
    f"FROM ({_MATCHED_SQL}) GROUP BY 1"
)
SUSPICIOUS_SHARE_BY_USER_SQL = (
    'SELECT p."user", u.user_role, p.requests, p.suspicious, round_even(p.suspicious / p.requests, 4) AS suspicious_share '
    'FROM (SELECT "user", CAST(count(*) AS BIGINT) AS requests, CAST(count_if(coalesce(label = 1, false)) AS BIGINT) AS suspicious '
    'FROM request_log GROUP BY 1) p LEFT JOIN app_users u ON p."user" = u."user"'
)
REQUESTS_BY_ENDPOINT_TEMPLATE_AND_HOUR_SQL = (
    "SELECT path_template, CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(hour(try_strptime(\"timestamp\", '%Y-%m-%d %H:%M:%S')) AS INTEGER) END AS hour, "
    f"CAST(count(*) AS BIGINT) AS count FROM ({_MATCHED_SQL}) GROUP BY 1, 2"
)
