"""Structured Streaming jobs over landed JSON Lines batches.

The source is a folder where collectors land files of raw lines
(`batch_id, line_no, received_at, collector, line`), taken in arrival
(modification-time) order. A micro-batch takes files of up to
`bytes_per_trigger` together, so the number of micro-batches follows the
amount of data and not the number of files. No result depends on how
batches are grouped: the windowed error counts, whose lateness rule is
defined per landed batch, tell the batches of a micro-batch apart.

A record is delivered again when a batch is replayed or a collector
retries; each job counts a record once by keeping a 128-bit key of every
record seen in the state store (`dropDuplicates`), which survives restarts
through the checkpoint. Sinks are either Parquet file sinks, which commit
each micro-batch exactly once, or `foreachBatch` writers whose output
folder is named after the micro-batch id, so a replayed micro-batch
rewrites only its own output.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblogs.functions.columns import event_time, is_error
from weblogs.model.pipeline import score
from weblogs.operators.ingest import QUARANTINE_DDL, read_table_or_empty
from weblogs.schema import LOG_COLUMN_NAMES, LOG_SCHEMA
from weblogs.sources.jsonlines import bad_lines, good_records, parse_lines

log = logging.getLogger(__name__)

LINES_DDL = "batch_id bigint, line_no bigint, received_at timestamp_ntz, collector string, line string"


# Compressed bytes of landed files that one micro-batch takes.
BYTES_PER_TRIGGER = 128 << 20


def landed_lines(spark: SparkSession, landing_dir: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """A stream of landed lines, files of up to `bytes_per_trigger` (but at least one) per micro-batch."""
    return (
        spark.readStream.schema(LINES_DDL)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def delivery_key() -> Column:
    """A 128-bit key of a record: two independent 64-bit hashes of all 23 columns and their NULL flags."""
    cols = [F.col(c) for c in LOG_COLUMN_NAMES] + [F.isnull(c) for c in LOG_COLUMN_NAMES]
    return F.concat_ws(":", F.xxhash64(F.lit("a"), *cols).cast("string"), F.xxhash64(F.lit("b"), *cols).cast("string"))


def distinct_records(lines: DataFrame) -> DataFrame:
    """Each record among good lines once, whatever its lateness or how often it is delivered."""
    records = good_records(parse_lines(lines))
    return records.withColumn("_key", delivery_key()).dropDuplicates(["_key"]).drop("_key")


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoints."""

    output: str
    checkpoint: str


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in at most two partitions per core.

    Each partition is loaded and committed in every micro-batch, however little
    it holds. A restarted query keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def stream_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: StreamPaths,
    quarantine: StreamPaths,
    available_now: bool = True,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> list[StreamingQuery]:
    """Append each new distinct record to the log table and each bad line to the quarantine.

    Two queries share the source: records go through the deduplicating state
    into a Parquet file sink; bad lines go straight into another. With
    `available_now` both process what has landed and stop; otherwise they
    keep running.
    """
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    records = distinct_records(landed_lines(spark, landing_dir, bytes_per_trigger))
    with few_state_partitions(spark):
        q1 = (
            records.writeStream.format("parquet")
            .option("path", table.output)
            .option("checkpointLocation", table.checkpoint)
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )
    bad = bad_lines(parse_lines(landed_lines(spark, landing_dir, bytes_per_trigger)))
    q2 = (
        bad.writeStream.format("parquet")
        .option("path", quarantine.output)
        .option("checkpointLocation", quarantine.checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
    if available_now:
        _run([q1, q2])
    return [q1, q2]


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The log table written by `stream_ingest` (only committed files are read)."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_dir)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return read_table_or_empty(spark, quarantine_dir, QUARANTINE_DDL)


def stream_score(
    spark: SparkSession,
    landing_dir: str,
    model: PipelineModel,
    out: StreamPaths,
    available_now: bool = True,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Score each newly landed distinct record once; `(request_id, score, prediction)` rows are appended."""
    records = distinct_records(landed_lines(spark, landing_dir, bytes_per_trigger))
    scored = score(model, records).select("request_id", "score", "prediction")
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    with few_state_partitions(spark):
        q = (
            scored.writeStream.format("parquet")
            .option("path", out.output)
            .option("checkpointLocation", out.checkpoint)
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )
    if available_now:
        _run([q])
    return q


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema("request_id string, score double, prediction int").parquet(out_dir)


# The count reports kept up to date by `stream_report_counts`.
def _report_entries() -> Column:
    none = F.lit(None).cast("string")
    return F.filter(
        F.array(
            F.struct(F.lit("total_logs").alias("report"), none.alias("key"), F.lit(True).alias("keep")),
            F.struct(
                F.lit("error_frequency").alias("report"),
                F.col("status_code").alias("key"),
                F.coalesce(is_error("status_code"), F.lit(False)).alias("keep"),
            ),
            F.struct(F.lit("method_distribution").alias("report"), F.col("method").alias("key"), F.lit(True).alias("keep")),
            F.struct(F.lit("device_distribution").alias("report"), F.col("device").alias("key"), F.lit(True).alias("keep")),
            F.struct(
                F.lit("suspicious_pattern_distribution").alias("report"),
                F.col("suspicious_pattern").alias("key"),
                F.lit(True).alias("keep"),
            ),
        ),
        lambda e: e["keep"],
    )


def stream_report_counts(
    spark: SparkSession,
    landing_dir: str,
    out: StreamPaths,
    available_now: bool = True,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Running `(report, key, count)` for the dashboard's count reports, updated each micro-batch.

    Records are deduplicated, then each yields one entry per report; the
    counts live in the state store. Every micro-batch writes the counts it
    changed into a folder named after the micro-batch id, so the latest
    value of a key is the one in the highest-numbered folder holding it.
    """
    records = distinct_records(landed_lines(spark, landing_dir, bytes_per_trigger))
    entries = records.select(F.inline(_report_entries())).drop("keep")
    counts = entries.groupBy("report", "key").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.output}/updates/epoch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    with few_state_partitions(spark):
        q = (
            counts.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", out.checkpoint)
            .trigger(**trigger)
            .start()
        )
    if available_now:
        _run([q])
    return q


def read_report_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: for each `(report, key)` the value of its latest update."""
    updates = _read_epochs(spark, f"{out_dir}/updates", "report string, key string, count bigint")
    return updates.groupBy("report", "key").agg(F.max_by("count", "epoch").alias("count"))


def _read_epochs(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Per-micro-batch outputs under `path/epoch=<id>`, with `epoch` from the folder name."""
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/epoch=*").withColumn(
            "epoch", F.col("epoch").cast("long")
        )
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], ddl + ", epoch long")


def stream_error_counts_by_window(
    spark: SparkSession,
    landing_dir: str,
    out: StreamPaths,
    lateness: str = "2 hours",
    window: str = "10 minutes",
    available_now: bool = True,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Error counts per event-time window and status code, dropping records later than the bound.

    Before each landed batch the watermark is the largest event time of all
    earlier batches minus `lateness`; a record of the batch with an earlier
    event time is late. Late records are counted in a side output instead.
    Batches of one file follow each other by `received_at`, then `batch_id`.
    A record counts where it was delivered first; records without a usable
    event time are dropped. Each micro-batch writes its counts (on-time
    errors per window, late records per status) and its largest event time
    into folders named after its id, so a replayed micro-batch replaces
    exactly its own output.
    """
    landed = landed_lines(spark, landing_dir, bytes_per_trigger).select(
        "batch_id", "received_at", F.col("_metadata.file_modification_time").alias("landed_at"), "line"
    )
    records = (
        parse_lines(landed)
        .filter(F.col("kind") == "object")
        .select(
            delivery_key().alias("_key"),
            event_time("timestamp").alias("event_time"),
            "status_code",
            F.struct(F.current_timestamp().alias("taken_at"), "landed_at", "received_at", "batch_id").alias("delivery"),
        )
        .filter(F.col("event_time").isNotNull())
    )
    # The time a micro-batch was taken is the same for all its rows, so a
    # record is new exactly if its first and latest delivery share it.
    records = (
        records.groupBy("_key", "event_time", "status_code")
        .agg(F.min("delivery").alias("first"), F.max("delivery.taken_at").alias("latest"))
        .filter(F.col("first.taken_at") == F.col("latest"))
        .select("event_time", "status_code", "first.landed_at", "first.received_at", "first.batch_id")
    )

    # The largest event time so far, carried from one micro-batch to the next.
    # After a restart or a replay it is rebuilt once from the stored marks.
    known: dict[str, object] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        if known.get("epoch") == batch_id - 1:
            earlier = known["max"]
        else:
            marks = _read_epochs(spark, f"{out.output}/marks", "max_event_time timestamp_ntz")
            earlier = marks.filter(F.col("epoch") < batch_id).agg(F.max("max_event_time")).first()[0]
        batch = batch.cache()
        try:
            # One row per landed batch: the largest event time before it.
            before = Window.orderBy("landed_at", "received_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
            highest = F.greatest(F.max("high").over(before), F.lit(earlier).cast("timestamp_ntz"))
            bounds = (
                batch.groupBy("landed_at", "batch_id")
                .agg(F.max("event_time").alias("high"), F.min("received_at").alias("received_at"))
                .select("landed_at", "batch_id", (highest - F.expr(f"INTERVAL {lateness}")).alias("bound"))
            )
            same = batch["landed_at"].eqNullSafe(bounds["landed_at"]) & batch["batch_id"].eqNullSafe(bounds["batch_id"])
            late = F.coalesce(F.col("event_time") < F.col("bound"), F.lit(False))
            flagged = batch.join(F.broadcast(bounds), same).select("event_time", "status_code", late.alias("late"))
            win = F.window("event_time", window)
            # On-time error counts per window and late-record counts per status
            # code go into one output per micro-batch, told apart by `late`.
            counts = (
                flagged.filter(F.col("late") | F.coalesce(is_error("status_code"), F.lit(False)))
                .groupBy(
                    "late",
                    F.when(~F.col("late"), win.start).cast("timestamp_ntz").alias("window_start"),
                    F.when(~F.col("late"), win.end).cast("timestamp_ntz").alias("window_end"),
                    "status_code",
                )
                .agg(F.count(F.lit(1)).alias("count"))
            )
            counts.write.mode("overwrite").parquet(f"{out.output}/counts/epoch={batch_id}")
            batch_max = batch.agg(F.max("event_time")).first()[0]
            spark.createDataFrame([(batch_max,)], "max_event_time timestamp_ntz").write.mode("overwrite").parquet(
                f"{out.output}/marks/epoch={batch_id}"
            )
            candidates = [t for t in (earlier, batch_max) if t is not None]
            known["epoch"], known["max"] = batch_id, (max(candidates) if candidates else None)
        finally:
            batch.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    with few_state_partitions(spark):
        q = (
            records.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", out.checkpoint)
            .trigger(**trigger)
            .start()
        )
    if available_now:
        _run([q])
    return q


def read_error_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final error counts per window and status code, summed over micro-batches."""
    parts = _read_epochs(
        spark,
        f"{out_dir}/counts",
        "late boolean, window_start timestamp_ntz, window_end timestamp_ntz, status_code string, count bigint",
    )
    return (
        parts.filter(~F.col("late"))
        .groupBy("window_start", "window_end", "status_code")
        .agg(F.sum("count").cast("long").alias("count"))
    )


def read_late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The side output: late records (errors or not) per status code."""
    parts = _read_epochs(
        spark,
        f"{out_dir}/counts",
        "late boolean, window_start timestamp_ntz, window_end timestamp_ntz, status_code string, count bigint",
    )
    return parts.filter(F.col("late")).groupBy("status_code").agg(F.sum("count").cast("long").alias("late_records"))
