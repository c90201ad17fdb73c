"""Jobs that watch clients and accounts: attack alerts, sessions and traffic spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblogs.operators import behaviour as B
from weblogs.sources import tables as T


def detect_attack_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses whose requests reach a declared attack pattern's threshold."""
    return B.detect_attack_patterns(T.request_log(spark, data_dir), T.attack_patterns(spark, data_dir))


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long and how actively each account was used, session by session."""
    return B.account_sessions(T.request_log(spark, data_dir))


def detect_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with unusually many requests for their hour of day."""
    return B.detect_traffic_spikes(T.request_log(spark, data_dir))


# Reference SQL (DuckDB dialect). A time counts only if the text is exactly a real `yyyy-MM-dd HH:mm:ss`.
_TIMED = (
    "SELECT *, CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(\"timestamp\" AS TIMESTAMP) END AS seen_at, split_part(endpoint, '?', 1) AS path FROM request_log"
)
DETECT_ATTACK_PATTERNS_SQL = f"""
WITH r AS (SELECT * FROM ({_TIMED}) WHERE ip_address IS NOT NULL),
o AS (
  SELECT ip_address, 'password_spray' AS pattern, count(DISTINCT "user") AS observed
  FROM r WHERE path = '/api/v2/auth/login' GROUP BY ip_address
  UNION ALL SELECT ip_address, 'bulk_harvest', max(n) FROM (
    SELECT ip_address, date_trunc('minute', seen_at) AS m, count(*) AS n FROM r
    WHERE seen_at IS NOT NULL AND (path = '/api/v2/catalog' OR starts_with(path, '/api/v2/catalog/')) GROUP BY ip_address, m)
  GROUP BY ip_address
  UNION ALL SELECT ip_address, 'privilege_probe', count(*) FROM r
  WHERE starts_with(path, '/api/v2/admin/') AND coalesce(user_role, '') NOT IN ('admin', 'superadmin') GROUP BY ip_address
  UNION ALL SELECT ip_address, 'path_traversal', count(*) FROM r
  WHERE list_contains(string_split(path, '/'), '..') GROUP BY ip_address
)
SELECT ip_address, pattern, CAST(observed AS BIGINT) AS observed, threshold
FROM o JOIN (SELECT DISTINCT pattern, threshold FROM attack_patterns) USING (pattern)
WHERE observed >= 1 AND observed >= threshold
"""
ACCOUNT_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM ({_TIMED}) WHERE "user" IS NOT NULL AND seen_at IS NOT NULL),
g AS (SELECT *, CASE WHEN seen_at <= lag(seen_at) OVER (PARTITION BY "user" ORDER BY seen_at) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM r),
s AS (SELECT *, sum(opens) OVER (PARTITION BY "user" ORDER BY seen_at ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT "user", min(seen_at) AS session_start, max(seen_at) AS session_end, CAST(count(*) AS BIGINT) AS requests,
  CAST(coalesce(count_if(starts_with(status_code, '4') OR starts_with(status_code, '5')), 0) AS BIGINT) AS errors,
  CAST(count(DISTINCT ip_address) AS BIGINT) AS addresses
FROM s GROUP BY "user", session
"""
DETECT_TRAFFIC_SPIKES_SQL = f"""
WITH c AS (SELECT date_trunc('hour', seen_at) AS h, count(*) AS n FROM ({_TIMED}) WHERE seen_at IS NOT NULL GROUP BY h),
b AS (
  SELECT c.h, c.n, (SELECT coalesce(sum(p.n), 0) FROM c p WHERE p.h IN (SELECT c.h - to_days(d::INTEGER) FROM range(1, 8) t(d))) AS s,
    (SELECT coalesce(sum(p.n * p.n), 0) FROM c p WHERE p.h IN (SELECT c.h - to_days(d::INTEGER) FROM range(1, 8) t(d))) AS q
  FROM c WHERE c.h >= (SELECT min(h) FROM c) + INTERVAL 7 DAY
)
SELECT h AS hour_start, CAST(n AS BIGINT) AS requests, s / 7.0 AS expected
FROM b WHERE 7 * n > s AND (7 * n - s) * (7 * n - s) > 9 * (7 * q - s * s)
"""
