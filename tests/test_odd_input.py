"""Input that a deployment meets now and then: odd numbers, missing columns, missing classes."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from weblogs.model.pipeline import  score
from weblogs.operators.approx import approx_distinct_ips_by_date
from weblogs.operators.ingest import read_table_or_empty


def test_an_unreadable_table_is_not_an_empty_one(spark, tmp_path):
    assert read_table_or_empty(spark, str(tmp_path / "none"), "a int").count() == 0
    with pytest.raises(AnalysisException):
        read_table_or_empty(spark, "nosuchstore-", "a nosuchtype").count()


def test_the_empty_address_counts_as_one(spark):
    # Addresses made up for the test.
    logs = spark.createDataFrame([("2026-11-01 00:00:00", ip) for ip in ("a", "b", "", None)], "timestamp string, ip_address string")
    assert approx_distinct_ips_by_date(logs).first()["distinct_ips"] == 3.0
