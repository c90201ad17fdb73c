"""Lookup joins, endpoint templates and approximate statistics."""

from __future__ import annotations

import pytest
from conftest import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from weblogs.operators import approx as A
from weblogs.operators import enrich as E
from weblogs.plans import enrich as P

JOBS = [
    "enrich_with_users", "requests_by_department", "enrich_with_endpoint_templates", "enrich_with_pattern_actions",
    "error_frequency_by_endpoint_template", "response_time_stats_by_endpoint_template",
    "slow_requests_by_endpoint_template", "suspicious_share_by_user", "requests_by_endpoint_template_and_hour",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert rows_of(getattr(P, name)(spark, data)) == sql_rows(duck(data), getattr(P, name.upper() + "_SQL"))


def test_template_matching_rules(spark):
    templates = spark.createDataFrame(
        [("/a/{id}", "GET", 1, 2), ("/a/{id}/b", "PUT", 3, 4), ("/a/list", "GET", 5, 6), ("/v2/x{id}", "GET", 7, 8),
         ("/s/1{id}2/{id}", "GET", 1, 2), ("/s/{id}*", "GET", 1, 2)],
        "path_template string, method string, normal_min_ms bigint, normal_max_ms bigint",
    )
    paths = ["/a/12", "/a/12?x=1", "/a/{id}", "/A/12", "/a/12/b", "/a/list", "/a/12/c", "/a/", None, "/v2/x99", "/a/1a",
             "/v3/x99", "/s/152/7", "/s/12/7", "/s/15/7", "/s/*", "/a/*", "/s/5*"]
    logs = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "request_id int, endpoint string")
    got = {r["request_id"]: r["path_template"] for r in E.match_endpoint_templates(logs, templates).collect()}
    assert [got[i] for i in range(len(paths))] == [
        "/a/{id}", "/a/{id}", None, None, "/a/{id}/b", "/a/list", None, None, None, "/v2/x{id}", None,
        None, "/s/1{id}2/{id}", None, None, None, None, "/s/{id}*"
    ]


def test_unknown_user_keeps_row_with_null_attributes(spark):
    # Account names and departments made up for the test.
    users = spark.createDataFrame([("ann", "admin", "Ops", False)], "user string, user_role string, department string, is_service boolean")
    logs = spark.createDataFrame([("1", "ann"), ("2", "bob"), ("3", None), ("4", "Ann ")], "request_id string, user string")
    got = {r["request_id"]: r["department"] for r in E.enrich_with_users(logs, users).collect()}
    assert got == {"1": "Ops", "2": None, "3": None, "4": None}


def test_small_lookup_is_broadcast_and_large_one_is_not(spark, small_dir):
    logs, users = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("request_log", "app_users"))

    def plan() -> str:
        return E.enrich_with_users(logs, users)._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        assert "SortMergeJoin" in plan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_quantiles_are_within_rank_bounds(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    endpoints = spark.read.parquet(f"{small_dir}/api_endpoints.parquet")
    got = A.approx_response_time_quantiles(logs, endpoints).collect()
    values = {}
    for r in E.match_endpoint_templates(logs.select("endpoint", "response_time"), endpoints).collect():
        values.setdefault(r["path_template"], []).append(r["response_time"])
    for r in got:
        vals = [v for v in values[r["path_template"]] if v is not None]
        assert r["requests"] == len(values[r["path_template"]])
        for q, v in [(0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])]:
            if not vals:
                assert v is None
                continue
            m = len(vals)
            assert sum(x <= v for x in vals) >= (q - 0.01) * m
            assert sum(x < v for x in vals) <= (q + 0.01) * m


def test_distinct_ips_within_five_percent(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    from weblogs.functions.columns import log_date

    exact = {
        r["date"]: r["n"]
        for r in logs.groupBy(log_date("timestamp").alias("date")).agg(F.count_distinct("ip_address").alias("n")).collect()
    }
    for r in A.approx_distinct_ips_by_date(logs).collect():
        n = exact[r["date"]]
        if n < 100:
            assert r["distinct_ips"] == n
        else:
            assert abs(r["distinct_ips"] - n) <= 0.05 * n


def test_heavy_hitters_bounds(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    n = logs.count()
    counts = {r[0]: r[1] for r in logs.groupBy("ip_address").count().collect() if r[0] is not None}
    got = {r["ip_address"]: r["est_count"] for r in A.heavy_hitter_ips(logs).collect()}
    for ip, c in counts.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.005 * n:
            assert ip not in got
    for ip, c in got.items():
        assert abs(c - counts[ip]) <= 0.001 * n
