"""Corpus jobs over a folder of Parquet tables, each a function of `(spark, data_dir)`.

Every job reads whole tables (`documents`, `pages`, `benchmark`, `labels`)
and returns one small row per document or page. The operators behind them
live in the other modules of this package and also return texts, spans and
files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblogs.llm import class_model, collocations, decontamination, features, language, mixing, near_duplicates, packing, positive_unlabelled, quality_rules, repeats, warc
from weblogs.llm import shards as sharding
from weblogs.session import new_work_dir, stored
from weblogs.sources.tables import read_table


def held_out() -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    known = features.labelled_texts(docs, read_table(spark, data_dir, "labels").filter(~held_out()), "quality")
    scored = quality_rules.with_quality(docs, quality_rules.fit_quality(known))
    return scored.select("doc_id", *quality_rules.FIELDS, "base_failed", "kept", "probability")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the group's first."""
    found = near_duplicates.with_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def find_benchmark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, which ones, and whether that contaminates it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and its source's target."""
    taken = mixing.with_taken(read_table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "quota")


def vocabulary() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that `TOKENIZER_DIR` names."""
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, packed into rows for training."""
    return packing.packed(read_table(spark, data_dir, "documents"), vocabulary())


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good text, learned from good examples and the corpus itself."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").filter(~held_out() & (F.col("quality") == 1))
    known = docs.filter(~held_out())
    samples = positive_unlabelled.good_and_unlabelled(known, good)
    scored = positive_unlabelled.with_score(docs, *positive_unlabelled.fit_positive_unlabelled(samples, corpus=known))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document's text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.with_language(docs, *language.fit_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and describe each capture."""
    path = new_work_dir(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    found = warc.captures(stored(warc.read_records(spark, path).drop("payload"), "records"))
    return found.select(
        "metadata.page_id",
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.col("original").alias("refers_to"),
        "response.uri",
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """Write the documents to shards, and say where each one went."""
    names = [f"{i:05d}" for i in range(shards)]
    return sharding.sharded(read_table(spark, data_dir, "documents"), "doc_id", names).select("doc_id", "slot", "shard")


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages found elsewhere, and a digest of what is left."""
    found = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a language model learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = class_model.fit(docs.filter(~kept_back))
    scored = class_model.with_scores(docs, model)
    return scored.select("doc_id", kept_back.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
