"""Session-level helpers: shared work folders and spreading work."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's `spark.checkpoint.dir` (or the checkpoint folder set on
    the SparkContext). Jobs that cut lineage or keep progress write below it,
    so a lost executor never takes their state with it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(for example on HDFS or object storage)"
        )
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path below the shared folder, for one run."""
    return f"{shared_dir(spark)}/weblogs-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """`df` written as Parquet below the shared folder, and read again.

    That cuts a job's lineage: a lost executor then costs the running stage
    only, and several readers share what was computed once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least `min_partitions` tasks for CPU-heavy per-row work.

    Text features and scoring cost far more per row than reading does, so an
    input with fewer splits than the cluster has cores (a small or unsplittable
    file) would leave cores idle. Only then are the rows dealt round-robin
    into `min_partitions` (default: the default parallelism); an input that
    already has enough splits, as any large table does, is returned as is
    without a shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
