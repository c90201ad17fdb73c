"""Landed JSON Lines: classification, field typing and schema inference against Python's json module."""

from __future__ import annotations

import json

import pytest
from conftest import duck, rows_of, sql_rows

from weblogs.plans import ingest as P
from weblogs.schema import LOG_COLUMNS

# Made up for the test: landed lines with the kinds of damage collectors produce.
ODD_LINES = [
    '{"request_id": "a1", "status_code": "200", "response_time": 12, "label": 0}',
    '  {"request_id":"a2","status_code":404,"response_time":"245ms","label":"1"}\t',
    '{"request_id": "a3", "label": 1.0, "bytes_sent": 99999999999999999999}',
    '{"request_id": "a4", "label": true, "user": null, "extra": {"x": [1, 2]}}',
    '{"request_id": "a5"}{"request_id": "a6"}',
    '{"request_id": "a7", "user": "trunc',
    "[]", "null", "42", '"text"', "true", "", "   ", "<html>", "plain words",
    "{'request_id': 'a8'}",
    '{"request_id": "a9", "user": "tab\there"}',
    '{"request_id": "a10"},',
    '{"request_id": "a11"}]',
    '{"request_id": "\\u0061\\u0031\\u0032", "user": "caf\\u00e9 café"}',
    '{"request_id": "a13", "status_code": 5.5, "user": {"nested": 1}, "device": [1]}',
    '{"Request_ID": "a14", "request_id": "a14"}',
    '{"request_id": "a15", "response_time": -7, "failed_attempts": 9223372036854775807}',
    '{"request_id": "a16", "response_time": 9223372036854775808}',
    '{"request_id": "a17", "label": NaN}',
    "{}",
]


def _no_constants(name):
    raise ValueError(name)


def python_kind(line: str) -> str:
    t = line.strip()
    if t == "":
        return "blank"
    try:
        v = json.loads(t, parse_constant=_no_constants)
    except ValueError:
        return "malformed"
    return "object" if isinstance(v, dict) else "not_object"


def python_fields(line: str) -> dict:
    d = json.loads(line.strip())
    out = {}
    for name, kind in LOG_COLUMNS:
        v = d.get(name)
        if kind == "bigint":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
            out[name] = v if ok else None
        elif isinstance(v, str):
            out[name] = v
        elif isinstance(v, bool):
            out[name] = "true" if v else "false"
        elif isinstance(v, (int, float)):
            out[name] = json.dumps(v)
        else:
            out[name] = None
    return out


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(1, i + 1, line) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "batch_id bigint, line_no bigint, line string")


@pytest.mark.parametrize("name", ["read_logs", "quarantine_bad_lines", "ingest_log_lines", "write_logs_json"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ingest_job_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert rows_of(getattr(P, name)(spark, data)) == sql_rows(duck(data), getattr(P, name.upper() + "_SQL"))


def _python_type(values: list) -> str:
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(isinstance(v, bool) for v in vals):
        return "boolean"
    if all(isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63 for v in vals):
        return "bigint"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
        return "double"
    if all(isinstance(v, list) for v in vals):
        return f"array<{_python_type([x for v in vals for x in v])}>"
    if all(isinstance(v, dict) for v in vals):
        names = sorted({k for v in vals for k in v})
        inner = ",".join(f"{k}:{_python_type([v.get(k) for v in vals])}" for k in names)
        return f"struct<{inner}>"
    return "string"


def python_schema(lines: list[str]) -> dict[str, str]:
    objects = [json.loads(x.strip()) for x in lines if python_kind(x) == "object"]
    names = sorted({k for o in objects for k in o})
    return {n: _python_type([o.get(n) for o in objects]) for n in names}


def test_schema_inference_on_landed_lines(spark, small_dir):
    lines = [r["line"] for r in spark.read.parquet(f"{small_dir}/log_lines.parquet").collect()]
    got = {r["column_name"]: r["data_type"] for r in P.infer_log_schema(spark, small_dir).collect()}
    assert got == python_schema(lines)
