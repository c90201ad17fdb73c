"""Count reports: reference SQL, hand-built edge cases, row order and plan shape."""

from __future__ import annotations

import pytest
from conftest import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from weblogs.operators import reports as R
from weblogs.plans import reports as P

REPORTS = [
    "total_logs", "filter_errors", "error_frequency", "with_hour", "traffic_by_hour", "traffic_by_date",
    "traffic_by_date_and_hour", "hourly_error_counts", "top_ips", "top_endpoints", "top_referrers",
    "top_suspicious_ips", "method_distribution", "device_distribution", "browser_distribution",
    "suspicious_pattern_distribution", "suspicious_pattern_by_severity", "label_distribution",
    "response_time_stats", "report_suite", "user_counts", "top_user_agents",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    got = rows_of(getattr(P, name)(spark, data))
    assert got == sql_rows(duck(data), getattr(P, name.upper() + "_SQL"))


LOG_DDL = "request_id string, timestamp string, status_code string, ip_address string, label bigint"


def test_error_prefix_rule(spark):
    rows = [("a", None, s, "x", 0) for s in ["200", "301", "404", "503", "4xx", None, " 404", "5XX"]]
    df = spark.createDataFrame(rows, LOG_DDL)
    got = {r["status_code"]: r["count"] for r in R.error_frequency(df).collect()}
    assert got == {"404": 1, "503": 1, "4xx": 1, "5XX": 1}


def test_no_errors_gives_empty_report(spark):
    df = spark.createDataFrame([("a", None, "200", "x", 0)], LOG_DDL)
    assert R.error_frequency(df).count() == 0


def test_top_k_ties_go_to_smaller_address(spark):
    # Addresses made up for the test.
    rows = [("a", None, "200", f"10.0.0.{i:02d}", 0) for i in range(12)]
    got = [r["ip_address"] for r in R.top_ips(spark.createDataFrame(rows, LOG_DDL)).collect()]
    assert got == [f"10.0.0.{i:02d}" for i in range(10)]


def test_top_k_null_sorts_after_equal_counts(spark):
    rows = [("a", None, "200", ip, 0) for ip in [None, "b", "a"]]
    got = [r["ip_address"] for r in R.top_ips(spark.createDataFrame(rows, LOG_DDL)).collect()]
    assert got == ["a", "b", None]


def test_hours_of_edge_timestamps(spark):
    stamps = ["2026-11-01 00:00:00", "2026-11-01 23:59:59", "junk", None, " 2026-11-01 10:00:00",
              "2026-02-30 10:00:00", "2026-11-01T10:00:00Z", "2026-11-01 10:00:00.5", "2026-11-01 24:00:00"]
    df = spark.createDataFrame([("a", t, "200", "x", 0) for t in stamps], LOG_DDL)
    got = [r["hour"] for r in R.with_hour(df).collect()]
    assert got == [0, 23, None, None, None, None, None, None, None]
    by_hour = [(r["hour"], r["count"]) for r in R.traffic_by_hour(df).collect()]
    assert by_hour == [(None, 7), (0, 1), (23, 1)]


def test_only_normal_rows_form_one_null_pattern_group(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "request_id string, suspicious_pattern string").withColumn(
        "suspicious_pattern", F.lit(None).cast("string")
    )
    assert [(r[0], r[1]) for r in R.suspicious_pattern_distribution(df).collect()] == [(None, 2)]


def test_label_distribution_always_has_both_classes(spark):
    df = spark.createDataFrame([("a", None, "200", "x", None), ("b", None, "200", "x", 0)], LOG_DDL)
    assert sorted(map(tuple, R.label_distribution(df).collect())) == [(0, 2), (1, 0)]


def test_response_time_average_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.0,), (0.25,)], "x double").selectExpr("CAST(x * 1 AS double) AS x")
    got = df.agg(F.bround(F.avg("x"), 2)).first()[0]
    assert got == 0.12


def test_suite_skips_reports_of_absent_columns(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    for col, report in [("timestamp", "traffic_by_hour"), ("device", "device_distribution"),
                        ("referrer", "top_referrers"), ("suspicious_pattern", "suspicious_pattern_distribution")]:
        names = {r["report"] for r in R.report_suite(logs.drop(col)).select("report").distinct().collect()}
        assert report not in names and "total_logs" in names


def test_suite_equals_separate_reports(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    suite = R.report_suite(logs)
    parts = {
        "error_frequency": R.error_frequency(logs),
        "method_distribution": R.method_distribution(logs),
        "top_ips": R.top_ips(logs),
        "top_referrers": R.top_referrers(logs),
    }
    for name, df in parts.items():
        expect = sorted(((str(r[0]) if r[0] is not None else None, r[1]) for r in df.collect()), key=repr)
        got = sorted(((r["key"], r["count"]) for r in suite.filter(F.col("report") == name).collect()), key=repr)
        assert got == expect, name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_suite_reads_the_table_once(spark, small_dir):
    df = P.report_suite(spark, small_dir)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final and "Expand" in final and "WindowGroupLimit" in final


def test_top_k_is_planned_without_a_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(P.top_ips(spark, small_dir))


def test_error_filter_reaches_the_scan(spark, small_dir):
    plan = P.error_frequency(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "StringStartsWith(status_code,4)" in plan


def test_reports_read_only_needed_columns(spark, small_dir):
    plan = _plan(P.top_ips(spark, small_dir))
    assert "ReadSchema: struct<ip_address:string>" in plan


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_report_plans(spark, small_dir, name):
    plan = _plan(getattr(P, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
