"""Removing repeated deliveries of log records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weblogs.schema import LOG_COLUMN_NAMES


def dedupe_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct record over `columns` (all 23 record columns by default).

    NULL equals NULL and text compares exactly. Rows that share `request_id`
    but differ elsewhere are client retries and all stay. Spark removes
    repeats within each task before the shuffle, so the exchange carries each
    distinct record about once per task.
    """
    cols = columns or LOG_COLUMN_NAMES
    return df.select(*cols).dropDuplicates()
