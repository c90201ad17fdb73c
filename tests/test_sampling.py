"""Deterministic sample, exact stratified split and deduplication."""

from __future__ import annotations

import pytest
from conftest import duck, rows_of, sql_rows
from weblogs.plans import prepare as P


@pytest.mark.parametrize("name", ["extract_label", "with_class_names", "sample_logs", "stratified_split", "dedupe_request_log"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    assert rows_of(getattr(P, name)(spark, data)) == sql_rows(duck(data), getattr(P, name.upper() + "_SQL"))
