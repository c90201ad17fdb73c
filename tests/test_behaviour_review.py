"""Behaviour, landing, summary and model review jobs, held against reference SQL and known answers."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import duck, rows_of, sql_rows
from pyspark.sql import functions as F
from weblogs.operators import behaviour as B
from weblogs.operators import summary
from weblogs.plans import behaviour, dashboard, ingest, prepare, review, scoring
from weblogs.schema import LOG_SCHEMA
from weblogs.session import new_work_dir

JOBS = [
    (behaviour, "detect_attack_patterns"),
    (behaviour, "account_sessions"),
    (behaviour, "detect_traffic_spikes"),
    (ingest, "batch_load_report"),
    (ingest, "refresh_daily_summary"),
    (review, "explain_predictions"),
    (review, "precision_recall_by_cutoff"),
    (review, "scoring_panel_by_sample_size"),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module, name", JOBS, ids=[name for _, name in JOBS])
def test_job_equals_sql(spark, request, module, name, folder):
    data_dir = request.getfixturevalue(folder)
    wanted = sql_rows(duck(data_dir), getattr(module, name.upper() + "_SQL"))
    assert rows_of(getattr(module, name)(spark, data_dir)) == wanted and wanted


def logs_of(spark, rows: list[dict]):
    names = LOG_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(({"request_id": f"r{i}"} | r).get(n) for n in names) for i, r in enumerate(rows)], LOG_SCHEMA)


def test_sessions_end_after_more_than_thirty_minutes(spark):
    times = ["09:00:00", "09:30:00", "10:00:00", "10:30:01", "10:30:01", "23:59:00"]
    rows = [{"user": "ann", "timestamp": f"2026-11-05 {t}", "ip_address": f"10.0.0.{i % 2}", "status_code": "404"} for i, t in enumerate(times)]
    rows += [{"user": "ann", "timestamp": "2026-11-06 00:29:00"}, {"user": "ann", "timestamp": "2026-11-06T00:29:00"}, {"timestamp": "2026-11-06 00:29:00"}]
    found = [(r.session_start.strftime("%d %H:%M:%S"), r.session_end.strftime("%d %H:%M:%S"), r.requests, r.errors, r.addresses) for r in B.account_sessions(logs_of(spark, rows)).collect()]
    assert sorted(found) == [("05 09:00:00", "05 10:00:00", 3, 3, 2), ("05 10:30:01", "05 10:30:01", 2, 2, 2), ("05 23:59:00", "06 00:29:00", 2, 1, 1)]


def test_spikes_need_more_than_the_usual_spread(spark):
    rows = [{"timestamp": f"2026-11-{day:02} 10:{i:02}:00"} for day in range(1, 10) for i in range({8: 3, 9: 2}.get(day, 2))]
    found = B.detect_traffic_spikes(logs_of(spark, rows)).collect()
    assert [(r.hour_start.day, r.requests, r.expected) for r in found] == [(8, 3, 2.0)]
    assert B.detect_traffic_spikes(logs_of(spark, [])).count() == 0


def test_a_summary_survives_a_stop_between_its_two_writes(spark):
    first = logs_of(spark, [{"timestamp": "2026-11-01 10:00:00", "ip_address": "a", "response_time": 4, "label": 1}, {"timestamp": "bad", "status_code": "500"}])
    more = logs_of(spark, [{"timestamp": "2026-11-01 11:00:00", "ip_address": ip, "response_time": 8} for ip in "ab"]).withColumn("request_id", F.concat("request_id", F.lit("x")))
    path = new_work_dir(spark, "test-summary")
    assert summary.add_records(spark, first, path) == 2
    saved, summary.append_records = summary.append_records, lambda *_: 1 / 0
    try:
        with pytest.raises(ZeroDivisionError):
            summary.add_records(spark, more, path)
    finally:
        summary.append_records = saved
    assert summary.add_records(spark, more, path) == 2
    assert summary.add_records(spark, more.unionByName(first), path) == 0
    found = {str(r.date): tuple(r)[1:] for r in summary.daily_summary(spark, path).collect()}
    assert found == {"2026-11-01": (3, 0, 2, 1, 20 / 3), "None": (1, 1, 0, 0, None)}


def test_logs_without_a_label_are_scored_and_reported(spark, small_dir, tmp_path):
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    logs.drop("label", "referrer").write.json(str(tmp_path / "logs"))
    found = scoring.score_json_lines(spark, str(tmp_path / "logs"), scoring.saved_model(spark, small_dir))
    assert found.count() == logs.count() and found.filter("true_label <> 'NORMAL'").count() == 0
    logs.drop("label").write.parquet(str(tmp_path / "t" / "request_log.parquet"))
    assert prepare.extract_label(spark, str(tmp_path / "t")).filter("label_value <> 0").count() == 0


def test_the_dashboard_reads_files_and_stops_on_none(spark, tmp_path, capsys):
    lines = ['{"status_code": 404, "response_time": 3}', "", "broken {", '{"status_code": "200", "response_time": 4}']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(str(tmp_path / "some"))
    found = {(r.report, r.key): r.value for r in dashboard.json_lines_dashboard(spark, str(tmp_path / "some")).collect()}
    assert found["total_logs", None] == 3 and found["error_frequency", "404"] == 1 and found["response_time", "avg"] == 3.5
    spark.createDataFrame([(" ",)], "value string").write.text(str(tmp_path / "none"))
    assert dashboard.json_lines_dashboard(spark, str(tmp_path / "none")).count() == 0
    assert "nothing to report" in capsys.readouterr().out


def exact_fit(x: np.ndarray, sign: np.ndarray, c: float) -> np.ndarray:
    """Weights and intercept of L2 logistic regression by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty, w = np.diag([1.0] * (x.shape[1] - 1) + [0.0]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(sign * (x @ w)))
        w -= np.linalg.solve(penalty + c * (x * (p * (1 - p))[:, None]).T @ x, penalty @ w - c * x.T @ (sign * p))
    return w
