"""Ingestion jobs over `log_lines`: reading, quarantining, schema inference, loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from weblogs.operators import summary
from weblogs.operators.ingest import (
    QUARANTINE_DDL,
    ingest_lines,
    read_log_table,
    read_table_or_empty,
)
from weblogs.operators.landing import batch_load_report as _batch_load_report
from weblogs.schema import LOG_COLUMN_NAMES, LOG_SCHEMA
from weblogs.session import new_work_dir, spread
from weblogs.sources import jsonlines as J
from weblogs.sources import tables as T

log = logging.getLogger(__name__)


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines read with the declared record schema; bad lines flagged in `corrupt_record`."""
    return J.read_logs(spread(T.log_lines(spark, data_dir)))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed lines that are not single JSON objects to a quarantine folder and list them."""
    path = new_work_dir(spark, "quarantine")
    J.bad_lines(J.parse_lines(spread(T.log_lines(spark, data_dir)))).write.parquet(path)
    log.info("quarantine written to %s", path)
    return read_table_or_empty(spark, path, QUARANTINE_DDL)


def infer_log_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.infer_log_schema(spread(T.log_lines(spark, data_dir)))


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed lines into a new log table and return the table.

    Bad lines go to a quarantine folder beside it; replayed batches and
    repeated lines give one row per distinct record.
    """
    base = new_work_dir(spark, "ingest")
    table, quarantine = f"{base}/request_log", f"{base}/quarantine"
    result = ingest_lines(spark, spread(T.log_lines(spark, data_dir)), table, quarantine)
    log.info("ingested %s into %s", result, table)
    return read_log_table(spark, table)


def batch_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of each landed batch's lines."""
    return _batch_load_report(spread(T.log_lines(spark, data_dir)), T.request_log(spark, data_dir))


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a daily summary of the log, then bring it up to date with the landed lines alone."""
    path = new_work_dir(spark, "summary")
    summary.add_records(spark, T.request_log(spark, data_dir), path)
    lines = spread(T.log_lines(spark, data_dir))
    added = summary.add_lines(spark, lines, path)
    repeated = summary.add_lines(spark, lines, path)
    log.info("summary at %s: %d records added, %d when run again", path, added, repeated)
    return summary.daily_summary(spark, path)


def write_logs_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log table as JSON Lines files into a folder and read the folder back."""
    path = new_work_dir(spark, "json")
    write_logs(T.request_log(spark, data_dir), path)
    return spark.read.schema(LOG_SCHEMA).json(path)


def write_logs(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines, one object per row: NULL fields left out, integers as numbers, text unescaped.

    With the default mode anything the folder held before is replaced.
    """
    df.select(*[c for c in LOG_COLUMN_NAMES if c in df.columns]).write.mode(mode).json(path)


# Reference SQL (DuckDB dialect) over a view named `log_lines`.
def _field_sql(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    if kind == "bigint":
        return (
            f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, {path}) AS BIGINT) END"
        )
    return (
        f"CASE WHEN json_type(j, {path}) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
        f"THEN json_extract_string(j, {path}) END"
    )


_TYPES = {f.name: ("bigint" if f.dataType.simpleString() == "bigint" else "string") for f in LOG_SCHEMA.fields}
_KIND = (
    "CASE WHEN t = '' THEN 'blank' WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN 'object' "
    "WHEN json_valid(t) THEN 'not_object' ELSE 'malformed' END"
)
_PARSED = (
    "SELECT *, CASE WHEN kind = 'object' THEN t END AS j FROM ("
    f"SELECT *, {_KIND} AS kind FROM (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM log_lines))"
)
READ_LOGS_SQL = (
    "SELECT batch_id, line_no, "
    + ", ".join(
        f"{_field_sql(n, k)} AS \"{n}\"" for n, k in _TYPES.items()
    )
    + f", CASE WHEN kind <> 'object' THEN line END AS corrupt_record FROM ({_PARSED}) WHERE kind <> 'blank'"
)
QUARANTINE_BAD_LINES_SQL = (
    "SELECT batch_id, line_no, CAST(received_at AS TIMESTAMP) AS received_at, collector, line, kind AS reason "
    f"FROM ({_PARSED}) WHERE kind IN ('not_object', 'malformed')"
)
INGEST_LOG_LINES_SQL = (
    "SELECT DISTINCT " + ", ".join(f'"{n}"' for n in _TYPES)
    + f" FROM ({READ_LOGS_SQL}) WHERE corrupt_record IS NULL"
)
WRITE_LOGS_JSON_SQL = "SELECT * FROM request_log"

_RECORD = ", ".join(f'"{n}"' for n in _TYPES)
_ALL_RECORDS = f"SELECT {_RECORD} FROM request_log UNION ({INGEST_LOG_LINES_SQL})"
_EXACT_TIME = "regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
REFRESH_DAILY_SUMMARY_SQL = f"""
SELECT CASE WHEN {_EXACT_TIME} THEN CAST(TRY_CAST("timestamp" AS TIMESTAMP) AS DATE) END AS date, CAST(count(*) AS BIGINT) AS requests,
  CAST(coalesce(count_if(starts_with(status_code, '4') OR starts_with(status_code, '5')), 0) AS BIGINT) AS errors,
  CAST(count(DISTINCT ip_address) AS BIGINT) AS clients, CAST(coalesce(count_if(coalesce(label = 1, false)), 0) AS BIGINT) AS suspicious,
  avg(response_time) AS avg_response_time
FROM ({_ALL_RECORDS}) GROUP BY 1
"""
BATCH_LOAD_REPORT_SQL = f"""
WITH p AS (SELECT *, min(received_at) OVER (PARTITION BY batch_id) AS arrived FROM ({_PARSED})),
r AS (SELECT arrived, batch_id, line_no, kind, struct_pack({", ".join(f'"{n}" := {_field_sql(n, k)}' for n, k in _TYPES.items())}) AS record FROM p),
s AS (SELECT DISTINCT struct_pack({", ".join(f'"{n}" := "{n}"' for n in _TYPES)}) AS record, true AS known FROM request_log),
c AS (
  SELECT r.*, known, row_number() OVER (PARTITION BY kind, r.record ORDER BY arrived, batch_id, line_no) AS n
  FROM r LEFT JOIN s ON r.record IS NOT DISTINCT FROM s.record AND r.kind = 'object'
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(kind = 'blank') AS BIGINT) AS blank,
  CAST(count_if(kind IN ('malformed', 'not_object')) AS BIGINT) AS bad,
  CAST(count_if(kind = 'object' AND known IS NOT NULL) AS BIGINT) AS stored,
  CAST(count_if(kind = 'object' AND known IS NULL AND n > 1) AS BIGINT) AS repeated,
  CAST(count_if(kind = 'object' AND known IS NULL AND n = 1) AS BIGINT) AS new
FROM c GROUP BY batch_id
"""
