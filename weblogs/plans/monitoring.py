"""Jobs that watch services and data quality, and share the logs safely."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from weblogs.operators import monitoring as M
from weblogs.operators.sharing import DROPPED, pseudonymize
from weblogs.plans.ingest import write_logs
from weblogs.schema import LOG_COLUMN_NAMES, LOG_SCHEMA
from weblogs.session import new_work_dir
from weblogs.sources import tables as T

# The newest week of the log starts here.
NEWEST_WEEK = "2026-11-24"


def find_service_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours on end in which an API route mostly failed or answered too slowly."""
    return M.find_service_incidents(T.request_log(spark, data_dir), T.api_endpoints(spark, data_dir))


def detect_log_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the newest week's requests differ from earlier ones, per field."""
    return M.detect_log_drift(T.request_log(spark, data_dir), NEWEST_WEEK)


def profile_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, variety, dominant values and label leaks of every log field."""
    return M.profile_log_fields(T.request_log(spark, data_dir))


def mine_suspicious_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short combinations of request properties that almost only suspicious requests have."""
    return M.mine_suspicious_rules(T.request_log(spark, data_dir))


def pseudonymize_logs(spark: SparkSession, data_dir: str, secret: str = "share:") -> DataFrame:
    """Write a copy of the log without personal data as JSON Lines, and read it back."""
    path = new_work_dir(spark, "shared-logs")
    write_logs(pseudonymize(T.request_log(spark, data_dir), secret), path)
    return spark.read.schema(LOG_SCHEMA).json(path).drop(*DROPPED)


# Reference SQL (DuckDB dialect).
_ROUTE = "regexp_replace(regexp_replace(split_part(endpoint, '?', 1), '/[0-9]+(/|$)', '/{id}\\1', 'g'), '/[0-9]+(/|$)', '/{id}\\1', 'g')"
_REAL_TIME = (
    "regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(\"timestamp\" AS TIMESTAMP) IS NOT NULL"
)
FIND_SERVICE_INCIDENTS_SQL = f"""
WITH t AS (SELECT *, '^' || replace(regexp_escape(path_template), '\\{{id\\}}', '[0-9]+') || '$' AS rx FROM api_endpoints),
r AS (SELECT *, date_trunc('hour', CAST("timestamp" AS TIMESTAMP)) AS h FROM request_log WHERE {_REAL_TIME}),
c AS (
  SELECT path_template, h, count(*) AS n, coalesce(count_if(starts_with(status_code, '5')), 0) AS failed,
    coalesce(count_if(response_time > normal_max_ms AND coalesce(left(status_code, 1), '') NOT IN ('4', '5')), 0) AS slow
  FROM r JOIN t ON regexp_full_match(split_part(endpoint, '?', 1), rx) GROUP BY ALL
),
g AS (SELECT *, h - to_hours(row_number() OVER (PARTITION BY path_template ORDER BY h)) AS start FROM c WHERE 2 * (failed + slow) > n)
SELECT path_template, min(h) AS first_hour, max(h) AS last_hour, CAST(sum(n) AS BIGINT) AS requests,
  CAST(sum(failed) AS BIGINT) AS failed, CAST(sum(slow) AS BIGINT) AS slow
FROM g GROUP BY path_template, start
"""
_SIDED = f"SELECT *, coalesce(\"timestamp\" >= '{NEWEST_WEEK}', false) AS recent FROM request_log"
DETECT_LOG_DRIFT_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{f}' AS field, sum(abs(n / nullif(nn, 0) - o / nullif(oo, 0))) / 2 AS drift,
  CASE WHEN any_value(nn) > 0 AND any_value(oo) > 0 THEN sum(CASE WHEN o = 0 THEN n ELSE 0 END) / any_value(nn) END AS unseen_share
FROM (SELECT *, sum(n) OVER () AS nn, sum(o) OVER () AS oo
  FROM (SELECT count_if(recent) AS n, count_if(NOT recent) AS o FROM ({_SIDED}) GROUP BY "{f}"))"""
        for f in M.DRIFT_TEXT_FIELDS
    ]
    + [
        f"""SELECT '{f}', max(abs(n / nullif(nn, 0) - o / nullif(oo, 0))), NULL
FROM (SELECT sum(n) OVER (ORDER BY v) AS n, sum(o) OVER (ORDER BY v) AS o, sum(n) OVER () AS nn, sum(o) OVER () AS oo
  FROM (SELECT {f} AS v, count_if(recent) AS n, count_if(NOT recent) AS o FROM ({_SIDED}) WHERE {f} IS NOT NULL GROUP BY v))"""
        for f in M.DRIFT_NUMBER_FIELDS
    ]
)
PROFILE_LOG_FIELDS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, (SELECT count("{f}") FROM request_log) AS filled, (SELECT count(DISTINCT "{f}") FROM request_log) AS distinct_values,
  (SELECT CAST("{f}" AS VARCHAR) AS v FROM request_log WHERE "{f}" IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1) AS top_value,
  coalesce((SELECT count(*) AS n FROM request_log WHERE "{f}" IS NOT NULL GROUP BY "{f}" ORDER BY n DESC LIMIT 1), 0) AS top_rows,
  (SELECT avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) FROM request_log WHERE "{f}" IS NOT NULL) AS suspicious_if_filled,
  (SELECT avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) FROM request_log WHERE "{f}" IS NULL) AS suspicious_if_missing"""
    for f in LOG_COLUMN_NAMES
)
_ALL_RULES = ", ".join(f"({', '.join(c)})" for n in (1, 2, 3) for c in combinations(M.RULE_FIELDS, n))
_WIDER = " AND ".join(f"(s.{f} IS NULL OR s.{f} = g.{f})" for f in M.RULE_FIELDS)
_DEMANDS = " + ".join(f"({f} IS NOT NULL)::INT" for f in M.RULE_FIELDS)
MINE_SUSPICIOUS_RULES_SQL = f"""
WITH r AS (SELECT *, {_ROUTE} AS path FROM request_log),
c AS (
  SELECT {', '.join(M.RULE_FIELDS)}, count(*) AS requests, count_if(label = 1) AS hits,
    {len(M.RULE_FIELDS)} - bit_count(grouping_id({', '.join(M.RULE_FIELDS)})) AS demanded
  FROM r GROUP BY GROUPING SETS ({_ALL_RULES})
),
g AS (
  SELECT *, {_DEMANDS} AS demands FROM c
  WHERE demands = demanded AND hits > 0 AND 10 * hits >= 9 * requests AND 100 * hits >= (SELECT count(*) FROM request_log WHERE label = 1)
)
SELECT {', '.join(M.RULE_FIELDS)}, CAST(requests AS BIGINT) AS requests, CAST(hits AS BIGINT) AS hits, hits / requests AS precision
FROM g WHERE NOT EXISTS (SELECT 1 FROM g s WHERE s.demands < g.demands AND {_WIDER})
"""
PSEUDONYMIZE_LOGS_SQL = f"""
SELECT * EXCLUDE (user_agent, malicious_payload) REPLACE (
  sha256('share:' || request_id) AS request_id, sha256('share:' || "user") AS "user",
  CASE WHEN regexp_full_match(ip_address, '([0-9]{{1,3}}\\.){{3}}[0-9]{{1,3}}') THEN regexp_replace(ip_address, '[0-9]+$', '0') END AS ip_address,
  {_ROUTE} AS endpoint, split_part(referrer, '?', 1) AS referrer)
FROM request_log
"""
