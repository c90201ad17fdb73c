"""Landing JSON Lines into the log table: quarantine, deduplicate, append.

A record is the tuple of all 23 columns (NULL equals NULL): key order,
spacing and escapes in the landed line do not matter. The log table is a
Parquet folder; besides the record columns it stores `record_key`, a 64-bit
hash of the record, so a later run finds candidate duplicates by their keys
alone. Candidates are confirmed by comparing every column, so a hash
collision never drops a record.

Every write is idempotent: a rerun over the same lines appends nothing and
quarantines nothing twice, which is what makes a restart after a crash at
any point safe.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from weblogs.schema import LOG_COLUMN_NAMES, LOG_SCHEMA
from weblogs.sources.jsonlines import bad_lines, good_records, parse_lines

log = logging.getLogger(__name__)

QUARANTINE_DDL = (
    "batch_id bigint, line_no bigint, received_at timestamp_ntz, collector string, line string, reason string"
)


def record_key(columns: list[str] | None = None) -> Column:
    """A 64-bit hash of a record; NULL flags keep `(NULL, 'a')` apart from `('a', NULL)`."""
    cols = columns or LOG_COLUMN_NAMES
    return F.xxhash64(*[F.col(c) for c in cols], *[F.isnull(c) for c in cols])


def _same_record(left: str, right: str) -> Column:
    cond = F.col(f"{left}.record_key") == F.col(f"{right}.record_key")
    for c in LOG_COLUMN_NAMES:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def read_table_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at `path`, or an empty frame of that schema when nothing was written yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def log_table_ddl() -> str:
    """The stored log table's columns: a record and its key."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields) + ", record_key bigint"


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """The log table's record columns (without the stored key)."""
    return read_table_or_empty(spark, path, log_table_ddl()).select(*LOG_COLUMN_NAMES)


def new_records(spark: SparkSession, records: DataFrame, table: DataFrame) -> DataFrame:
    """Distinct records of `records` that equal no row of `table`, with their `record_key`.

    `table` must carry `record_key`. Only table rows whose key occurs among
    the new keys are compared in full. Spark sends the new keys to every task
    when they are few bytes, and shuffles both sides otherwise.
    """
    incoming = records.select(*LOG_COLUMN_NAMES).dropDuplicates().withColumn("record_key", record_key())
    keys = incoming.select("record_key").distinct()
    candidates = table.join(keys, "record_key", "left_semi")
    return incoming.alias("n").join(candidates.alias("t"), _same_record("n", "t"), "left_anti")


def matching_records(records: DataFrame, log: DataFrame) -> DataFrame:
    """Those of `records` (with `record_key`) that equal a row of `log`, which needs no stored keys."""
    keyed = log.select(*LOG_COLUMN_NAMES).withColumn("record_key", record_key())
    candidates = keyed.join(records.select("record_key").distinct(), "record_key", "left_semi")
    return records.alias("n").join(candidates.alias("t"), _same_record("n", "t"), "left_semi")


def append_records(records: DataFrame, table_path: str) -> None:
    """Append records (with `record_key`) to the log table folder."""
    records.select(*LOG_COLUMN_NAMES, "record_key").write.mode("append").parquet(table_path)


def quarantine(spark: SparkSession, bad: DataFrame, quarantine_path: str) -> int:
    """Append bad lines not yet quarantined (by batch and line number); returns how many were new."""
    done = read_table_or_empty(spark, quarantine_path, QUARANTINE_DDL).select("batch_id", "line_no")
    fresh = bad.join(done, ["batch_id", "line_no"], "left_anti").dropDuplicates(["batch_id", "line_no"])
    fresh = fresh.cache()
    try:
        n = fresh.count()
        if n:
            fresh.write.mode("append").parquet(quarantine_path)
        return n
    finally:
        fresh.unpersist()


@dataclass(frozen=True)
class IngestResult:
    lines: int
    appended: int
    quarantined: int


def ingest_lines(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> IngestResult:
    """Parse landed lines, quarantine bad ones and append new distinct records to the log table."""
    parsed = parse_lines(lines).cache()
    try:
        quarantined = quarantine(spark, bad_lines(parsed), quarantine_path)
        table = read_table_or_empty(spark, table_path, log_table_ddl())
        fresh = new_records(spark, good_records(parsed), table).cache()
        try:
            appended = fresh.count()
            if appended:
                append_records(fresh, table_path)
        finally:
            fresh.unpersist()
        return IngestResult(lines=parsed.count(), appended=appended, quarantined=quarantined)
    finally:
        parsed.unpersist()


def write_log_table(records: DataFrame, table_path: str) -> None:
    """Write records as a new log table (with `record_key`); the folder must not exist yet."""
    records.select(*LOG_COLUMN_NAMES).withColumn("record_key", record_key()).write.mode("errorifexists").parquet(
        table_path
    )


PROGRESS_DDL = "batch_id bigint, received_at timestamp_ntz, step bigint"


def ingest_in_arrival_order(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    progress_path: str,
    batches_per_step: int = 64,
    max_steps: int | None = None,
) -> int:
    """Ingest landed batches in order of arrival, recording progress after each step.

    Batches (lines sharing `batch_id`) are taken in order of `received_at`,
    then `batch_id`: up to `batches_per_step` in the first step, and in each
    further step twice as many as before, so a long backlog takes few steps
    and the log table is searched few times. After a step's
    records and bad lines are written, its batch ids are appended to the
    progress table. A run stopped at any point (even mid-step) resumes after
    the last recorded step; a step replayed after a stop appends nothing it
    already wrote. Returns the number of steps run; `max_steps` bounds it.
    """
    steps = 0
    while max_steps is None or steps < max_steps:
        done = read_table_or_empty(spark, progress_path, PROGRESS_DDL)
        last = done.agg(F.max("step")).first()[0]
        step = (last or 0) + 1
        pending = (
            lines.select("batch_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"))
            .groupBy("batch_id")
            .agg(F.min("received_at").alias("received_at"))
            .join(done.select("batch_id"), "batch_id", "left_anti")
        )
        chosen = pending.orderBy("received_at", "batch_id").limit(batches_per_step << steps).collect()
        if not chosen:
            break
        taken = spark.createDataFrame([(r["batch_id"], r["received_at"], step) for r in chosen], PROGRESS_DDL)
        ingest_lines(spark, lines.join(F.broadcast(taken.select("batch_id")), "batch_id", "left_semi"), table_path, quarantine_path)
        taken.write.mode("append").parquet(progress_path)
        log.info("step %d: ingested %d batches", step, len(chosen))
        steps += 1
    return steps
