"""Properties that hold for any input: counts add up, layout does not matter, plans stay in the JVM."""

from __future__ import annotations

from conftest import rows_of
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weblogs.operators import reports as R
from weblogs.plans import ingest as I
from weblogs.plans import scoring as S

DDL = "request_id string, timestamp string, status_code string, ip_address string, method string, label bigint"

# Made up for the test: small pools of values with NULLs, odd codes and bad timestamps.
values = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["2026-11-01 10:00:00", "2026-11-02 23:59:59", "junk", None]),
    st.sampled_from(["200", "404", "4xx", " 500", None]),
    st.sampled_from(["10.0.0.1", "10.0.0.2", None]),
    st.sampled_from(["GET", "get", None]),
    st.sampled_from([0, 1, None]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(values, max_size=40))
def test_group_counts_add_up_to_the_total(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    n = len(rows)
    for report in (R.method_distribution(df), R.traffic_by_hour(df), R.value_counts(df, "ip_address")):
        assert sum(r["count"] for r in report.collect()) == n
    suite = {(r["report"], r["key"]): r["count"] for r in R.report_suite(df).collect()}
    assert suite[("total_logs", None)] == n
    assert sum(r["count"] for r in R.label_distribution(df).collect()) == n


@settings(max_examples=10, deadline=None)
@given(st.lists(values, min_size=1, max_size=40), st.integers(min_value=1, max_value=7))
def test_reports_survive_repartitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, DDL)
    again = df.repartition(parts)
    assert rows_of(R.report_suite(df)) == rows_of(R.report_suite(again))
    assert rows_of(R.top_ips(df, 2)) == rows_of(R.top_ips(again, 2))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_and_parsing_stay_in_the_jvm(spark, small_dir):
    for df in (S.predict(spark, small_dir), I.read_logs(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_error_rows_never_lose_columns(spark, small_dir):
    logs = spark.read.parquet(f"{small_dir}/request_log.parquet")
    errors = R.filter_errors(logs)
    assert errors.columns == logs.columns
    assert errors.filter(~(F.col("status_code").startswith("4") | F.col("status_code").startswith("5"))).count() == 0


# Made up for the test: request ids that repeat (client retries) and labels with NULLs.
split_rows = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "r3", "r4", "r5", "r6"]), st.sampled_from([0, 1, None]), st.integers(0, 3)),
    max_size=60,
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["2026-11-01 01:00:00", "2026-11-02 02:00:00", "bad"]),
                          st.integers(0, 60)), max_size=80))
def test_distinct_addresses_are_exact_for_small_groups(spark, rows):
    from weblogs.operators.approx import approx_distinct_ips_by_date

    df = spark.createDataFrame([(t, f"10.1.0.{i}") for t, i in rows], "timestamp string, ip_address string")
    got = {str(r["date"]): r["distinct_ips"] for r in approx_distinct_ips_by_date(df).collect()}
    expect: dict[str, set] = {}
    for t, i in rows:
        key = t[:10] if t != "bad" else "None"
        expect.setdefault(key, set()).add(i)
    assert got == {k: float(len(v)) for k, v in expect.items()}
