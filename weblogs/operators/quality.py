"""Basic record rules that gate loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.functions.columns import event_time

def rules() -> dict[str, Column]:
    """Rule name -> condition under which a row breaks it."""
    return {
        "timestamp": event_time("timestamp").isNull(),
        "status_code": ~F.coalesce(F.col("status_code").rlike(r"^[0-9]{3}\z"), F.lit(False)),
        "required": F.col("status_code").isNull()
        | F.col("ip_address").isNull()
        | F.col("endpoint").isNull()
        | F.col("method").isNull(),
        "label": ~F.coalesce(F.col("label").isin(0, 1), F.lit(False)),
        "response_time": ~F.coalesce(F.col("response_time") >= 0, F.lit(False)),
    }


def validate_log_records(df: DataFrame) -> DataFrame:
    """One row per rule: `(rule, failing_rows, total_rows)`, from one pass over the logs.

    A row may break several rules. Rules: `timestamp` (missing or not a real
    `yyyy-MM-dd HH:mm:ss` time), `status_code` (missing or not three ASCII
    digits), `required` (any of status, address, endpoint or method missing),
    `label` (missing or not 0/1), `response_time` (missing or negative).
    """
    checks = rules()
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failing_rows")) for name in checks]
    )
    return counts.select(F.inline(rows), "total_rows")
