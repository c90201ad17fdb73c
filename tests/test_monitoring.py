"""Outages, drift, field profiles, suspicious rules and the shared copy of the logs."""

from __future__ import annotations

import hashlib

import pytest
from conftest import duck, rows_of, sql_rows
from test_behaviour_review import logs_of

from weblogs.operators import monitoring as M
from weblogs.operators.sharing import pseudonymize
from weblogs.plans import monitoring as P

JOBS = ["find_service_incidents", "detect_log_drift", "profile_log_fields", "mine_suspicious_rules", "pseudonymize_logs"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(getattr(P, name)(spark, data_dir)) == sql_rows(duck(data_dir), getattr(P, name.upper() + "_SQL"))


def test_an_hour_without_requests_ends_an_incident(spark):
    endpoints = spark.createDataFrame([("/a/{id}", "GET", 1, 10)], "path_template string, method string, normal_min_ms int, normal_max_ms int")
    seen = [("09:10:00", "500", 1), ("10:20:00", None, 11), ("10:21:00", "404", 99), ("10:22:00", "503", 99), ("12:00:00", "502", 1), ("13:00:00", "500", 1), ("13:00:00", "200", 1)]
    logs = logs_of(spark, [{"timestamp": f"2026-11-05 {t}", "endpoint": f"/a/{i}?q", "status_code": s, "response_time": ms} for i, (t, s, ms) in enumerate(seen)])
    found = sorted((r.first_hour.hour, r.last_hour.hour, r.requests, r.failed, r.slow) for r in M.find_service_incidents(logs, endpoints).collect())
    assert found == [(9, 10, 4, 2, 1), (12, 12, 1, 1, 0)]


def test_drift_between_two_sides(spark):
    old = [{"timestamp": "2026-01-01", "method": m, "bytes_sent": b} for m, b in [("GET", 1), ("GET", 70_000), (None, None), ("PUT", 200_000)]]
    new = [{"timestamp": "2026-02-02", "method": m, "bytes_sent": b} for m, b in [("GET", 70_001), ("HEAD", 200_000)]]
    found = {r.field: (r.drift, r.unseen_share) for r in M.detect_log_drift(logs_of(spark, old + new), "2026-02").collect()}
    assert found["method"] == (0.5, 0.5) and found["user"] == (0.0, 0.0) and len(found) == 14
    assert found["bytes_sent"] == (pytest.approx(2 / 3), None) and found["response_time"] == (None, None)
    for rows in (old, []):
        assert {(r.drift, r.unseen_share) for r in M.detect_log_drift(logs_of(spark, rows), "2026-02").collect()} == {(None, None)}


def test_jobs_on_an_empty_log(spark):
    empty = logs_of(spark, [])
    assert {tuple(r)[1:] for r in M.profile_log_fields(empty).collect()} == {(0, 0, None, 0, None, None)}
    assert M.mine_suspicious_rules(empty).count() == 0


def test_only_the_smallest_good_rules_are_reported(spark):
    """Requests made up for the test: one role always suspicious, and one pair of method and device."""
    rows = [{"user_role": "x", "method": "GET", "label": 1}] * 5 + [{"method": "PUT", "device": "bot", "label": 1}] * 9
    rows += [{"method": "PUT", "device": "bot"}, {"method": "PUT"}, {"method": "GET", "device": "bot"}]
    found = {(r.user_role, r.method, r.device, r.requests, r.hits) for r in M.mine_suspicious_rules(logs_of(spark, rows)).collect()}
    assert found == {("x", None, None, 5, 5), (None, "PUT", "bot", 10, 9)}


def test_the_secret_stays_out_of_plans(spark):
    """Accounts and addresses made up for the test."""
    rows = [{"user": "ann", "ip_address": "10.0.0.77", "endpoint": "/a/5/6/b7?x=1"}, {"ip_address": "10.0.0.77\n", "referrer": "http://h/?q"}]
    shared = pseudonymize(logs_of(spark, rows), "pepper-")
    first, second = sorted(shared.collect(), key=lambda r: r.user is None)
    assert first.user == hashlib.sha256(b"pepper-ann").hexdigest() and first.ip_address == "10.0.0.0" and first.endpoint == "/a/{id}/{id}/b7"
    assert (second.user, second.ip_address, second.referrer) == (None, None, "http://h/")
    assert "user_agent" not in shared.columns and "pepper-" not in shared._jdf.queryExecution().toString()
