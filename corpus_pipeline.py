"""The corpus pipeline: from raw documents to packed training rows.

Each stage takes all that its predecessor kept, as `documents` rows, and is
written as a Parquet table before the next one starts. All stages but the
last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.llm import decontamination, features, jobs, mixing, near_duplicates, packing, quality_rules
from weblogs.session import stored
from weblogs.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. The classifier learns from the labelled documents among `docs`."""
    known = features.labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality")
    scored = quality_rules.with_quality(docs, quality_rules.fit_quality(known), prefix="rules_")
    return scored.filter("rules_kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, whose shingles overlap by 80% or more."""
    return near_duplicates.without_near_duplicates(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark items make up 5% or more."""
    found = decontamination.with_hits(docs, read_table(spark, sf_dir, "benchmark"), prefix="benchmark_")
    return found.filter(~F.col("benchmark_contaminated")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mixed(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the ids into rows for training."""
    return packing.packed(docs, jobs.vocabulary())


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
