"""A daily traffic summary that is kept up to date as lines land.

The summary is stored in parts, each with counts per date and client address.
Parts add up, different addresses included, so an update reads the new lines
only, never the log's old days. Its folder holds `log/`, the records already
counted, and `parts/`.

A part is named by the records it counts. If a run stops between writing a part
and adding its records to the log, the next run writes the same part again, and
reading counts it once. Running an update twice therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.functions.columns import is_error, log_date
from weblogs.operators.ingest import append_records, log_table_ddl, new_records, read_table_or_empty
from weblogs.session import stored
from weblogs.sources.jsonlines import good_records, parse_lines

PARTS_DDL = (
    "part string, date date, ip_address string, requests bigint, errors bigint, suspicious bigint, response_total bigint, responses bigint"
)


def add_records(spark: SparkSession, records: DataFrame, path: str) -> int:
    """Count the records that the summary at `path` does not hold yet; returns how many they were."""
    log = read_table_or_empty(spark, f"{path}/log", log_table_ddl())
    fresh = stored(new_records(spark, records, log), "new-records")
    count, sign = fresh.agg(F.count("*"), F.bit_xor("record_key")).first()
    if not count:
        return 0
    part = fresh.groupBy(log_date().alias("date"), "ip_address").agg(
        F.count("*").alias("requests"),
        F.count_if(is_error()).alias("errors"),
        F.count_if(F.col("label") == 1).alias("suspicious"),
        F.coalesce(F.sum("response_time"), F.lit(0)).alias("response_total"),
        F.count("response_time").alias("responses"),
    )
    part.select(F.lit(f"{count}-{sign}").alias("part"), "*").write.mode("append").parquet(f"{path}/parts")
    append_records(fresh, f"{path}/log")
    return count


def add_lines(spark: SparkSession, lines: DataFrame, path: str) -> int:
    """Count the records of landed lines; blank and bad lines are passed over."""
    return add_records(spark, good_records(parse_lines(lines)), path)


def daily_summary(spark: SparkSession, path: str) -> DataFrame:
    """`(date, requests, errors, clients, suspicious, avg_response_time)` of all records counted so far."""
    parts = read_table_or_empty(spark, f"{path}/parts", PARTS_DDL).distinct()
    counts = ["requests", "errors", "suspicious", "response_total", "responses"]
    by_client = parts.groupBy("date", "ip_address").agg(*[F.sum(c).alias(c) for c in counts])
    return by_client.groupBy("date").agg(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.count("ip_address").alias("clients"),
        F.sum("suspicious").alias("suspicious"),
        F.try_divide(F.sum("response_total").cast("double"), F.sum("responses")).alias("avg_response_time"),
    )
