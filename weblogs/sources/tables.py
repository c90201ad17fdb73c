"""Readers for the Parquet tables a log deployment keeps in one folder.

`request_log` holds landed request records and `log_lines` newly landed raw
JSON Lines; `app_users`, `api_endpoints`, `attack_patterns` and
`model_params` are small fixed lookups and a saved scoring model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def app_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_users")


def api_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_endpoints")


def attack_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attack_patterns")


def model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_params")
