"""Idempotent ingestion, restart after a stop, and the streaming jobs against batch results."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from conftest import duck, rows_of, sql_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from weblogs.model.pipeline import model_from_params, read_params
from weblogs.operators.ingest import (
    append_records,
    ingest_in_arrival_order,
    ingest_lines,
    read_log_table,
    write_log_table,
)
from weblogs.plans.ingest import INGEST_LOG_LINES_SQL
from weblogs.streaming import jobs as S


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/log_lines.parquet")


def test_rerun_adds_nothing(spark, lines, small_dir, tmp_path):
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    first = ingest_lines(spark, lines, table, quarantine)
    again = ingest_lines(spark, lines, table, quarantine)
    assert first.appended > 0 and again.appended == 0 and again.quarantined == 0
    assert rows_of(read_log_table(spark, table)) == sql_rows(duck(small_dir), INGEST_LOG_LINES_SQL)


def test_merge_keeps_existing_rows_and_adds_only_new_records(spark, lines, small_dir, tmp_path):
    table = str(tmp_path / "t")
    existing = spark.read.parquet(f"{small_dir}/request_log.parquet")
    write_log_table(existing, table)
    ingest_lines(spark, lines, table, str(tmp_path / "q"))
    expect = sql_rows(
        duck(small_dir), f"SELECT * FROM request_log UNION ALL (SELECT * FROM ({INGEST_LOG_LINES_SQL}) EXCEPT SELECT * FROM request_log)"
    )
    assert rows_of(read_log_table(spark, table)) == expect


def land(spark, lines, landing: str, first: int, last: int) -> None:
    """Land batches `first..last` (arrival order) as one file each, with increasing modification times."""
    order = lines.groupBy("batch_id").agg(F.min("received_at").alias("r")).withColumn(
        "seq", F.row_number().over(Window.orderBy("r", "batch_id"))
    )
    chosen = order.filter((F.col("seq") >= first) & (F.col("seq") <= last)).select("batch_id", "seq")
    out = f"{landing}/part{first}"
    lines.join(chosen, "batch_id").repartition("seq").write.partitionBy("seq").parquet(out)
    base = time.time() - 50000 + first * 100
    for root, _, files in os.walk(out):
        for name in files:
            if name.endswith(".parquet"):
                seq = int(root.rsplit("seq=", 1)[1])
                os.utime(os.path.join(root, name), (base + seq, base + seq))


@pytest.fixture(scope="module")
def batches(lines):
    return lines.select("batch_id").distinct().count()


def test_a_long_backlog_takes_few_steps(spark, lines, tmp_path):
    # Made up for the test: 40 batches of one line each.
    backlog = spark.range(40).select(
        F.col("id").alias("batch_id"),
        F.lit(0).cast("long").alias("line_no"),
        F.timestamp_seconds(F.col("id") * 60).alias("received_at"),
        F.lit("c1").alias("collector"),
        F.format_string('{"request_id": "r%d"}', "id").alias("line"),
    )
    table, progress = str(tmp_path / "t"), str(tmp_path / "p")
    steps = ingest_in_arrival_order(spark, backlog, table, str(tmp_path / "q"), progress, batches_per_step=3)
    assert steps == 4
    assert read_log_table(spark, table).count() == 40
    done = spark.read.parquet(progress).groupBy("step").agg(F.min("batch_id"), F.max("batch_id")).orderBy("step").collect()
    assert [tuple(r) for r in done] == [(1, 0, 2), (2, 3, 8), (3, 9, 20), (4, 21, 39)]


@pytest.fixture(scope="module")
def small_files(spark, lines, tmp_path_factory):
    """The landed lines in 70 small files."""
    landing = str(tmp_path_factory.mktemp("small-files") / "landing")
    lines.repartition(70).write.parquet(landing)
    return landing


def test_report_counts_take_many_small_files_at_once(spark, small_files, tmp_path):
    out = S.StreamPaths(str(tmp_path / "r"), str(tmp_path / "c"))
    assert S.stream_report_counts(spark, small_files, out).lastProgress["batchId"] == 0


def test_error_windows_do_not_depend_on_how_batches_are_grouped(spark, lines, batches, tmp_path):
    landing = str(tmp_path / "landing")
    together = S.StreamPaths(str(tmp_path / "e"), str(tmp_path / "ce"))
    alone = S.StreamPaths(str(tmp_path / "e1"), str(tmp_path / "ce1"))
    land(spark, lines, landing, 1, batches)
    assert S.stream_error_counts_by_window(spark, landing, together).lastProgress["batchId"] == 0
    S.stream_error_counts_by_window(spark, landing, alone, bytes_per_trigger=1)
    assert len(os.listdir(f"{alone.output}/marks")) == batches
    assert rows_of(S.read_error_counts(spark, together.output)) == rows_of(S.read_error_counts(spark, alone.output))
    assert rows_of(S.read_late_counts(spark, together.output)) == rows_of(S.read_late_counts(spark, alone.output))


def test_stream_ingest_takes_many_small_files_at_once(spark, small_files, tmp_path):
    table = S.StreamPaths(str(tmp_path / "t"), str(tmp_path / "ct"))
    quarantine = S.StreamPaths(str(tmp_path / "q"), str(tmp_path / "cq"))
    assert [q.lastProgress["batchId"] for q in S.stream_ingest(spark, small_files, table, quarantine)] == [0, 0]


def test_stream_score_takes_many_small_files_at_once(spark, small_files, small_dir, tmp_path):
    model = model_from_params(spark, read_params(spark.read.parquet(f"{small_dir}/model_params.parquet")))
    out = S.StreamPaths(str(tmp_path / "s"), str(tmp_path / "c"))
    assert S.stream_score(spark, small_files, model, out).lastProgress["batchId"] == 0


def test_error_windows_tell_batches_of_one_file_apart(spark, lines, batches, tmp_path):
    # Batch ids made up for the test fall while the batches arrive.
    falling = lines.withColumn("batch_id", -F.col("batch_id"))
    apart, one = str(tmp_path / "apart"), str(tmp_path / "one")
    land(spark, falling, apart, 1, batches)
    falling.coalesce(1).write.parquet(one)
    found = []
    for name, landing in (("apart", apart), ("one", one)):
        out = S.StreamPaths(str(tmp_path / f"e-{name}"), str(tmp_path / f"c-{name}"))
        S.stream_error_counts_by_window(spark, landing, out)
        found.append((rows_of(S.read_error_counts(spark, out.output)), rows_of(S.read_late_counts(spark, out.output))))
    assert found[0] == found[1]


@pytest.fixture
def many_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, 1000)
    yield 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(name) == "1000"
    spark.conf.set(name, before)


def state_partitions(checkpoint: str) -> int:
    return len([d for d in os.listdir(f"{checkpoint}/state/0") if d.isdigit()])


def test_error_windows_keep_state_in_few_partitions(spark, small_files, many_partitions, tmp_path):
    out = S.StreamPaths(str(tmp_path / "e"), str(tmp_path / "c"))
    S.stream_error_counts_by_window(spark, small_files, out)
    assert state_partitions(out.checkpoint) == many_partitions


def test_stream_ingest_keeps_state_in_few_partitions(spark, small_files, many_partitions, tmp_path):
    table = S.StreamPaths(str(tmp_path / "t"), str(tmp_path / "ct"))
    S.stream_ingest(spark, small_files, table, S.StreamPaths(str(tmp_path / "q"), str(tmp_path / "cq")))
    assert state_partitions(table.checkpoint) == many_partitions


def test_stream_score_keeps_state_in_few_partitions(spark, small_files, many_partitions, small_dir, tmp_path):
    model = model_from_params(spark, read_params(spark.read.parquet(f"{small_dir}/model_params.parquet")))
    out = S.StreamPaths(str(tmp_path / "s"), str(tmp_path / "c"))
    S.stream_score(spark, small_files, model, out)
    assert state_partitions(out.checkpoint) == many_partitions
