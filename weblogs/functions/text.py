"""Text features of log records, as native column expressions.

A record becomes text in one of two forms: `record_text` writes each non-NULL
field as its name and value separated by spaces, and `record_json` writes a
JSON object. Tokens are maximal runs of two or more Unicode letters, digits
or underscores in the lowercased text, so an address such as `10.0.1.7`
yields only `10` and a field name such as `user_role` stays one token. Terms
are the tokens left after stop-word removal followed by each adjacent pair
of them joined by one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblogs.functions.columns import col_or_name
from weblogs.schema import REQUEST_FIELDS

# Maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _quote(name: str) -> str:
    return f"`{name}`"


def record_text(fields: list[str] | None = None) -> Column:
    """`name value` for each non-NULL field, in the given order, joined by spaces."""
    parts = [
        F.when(F.col(f).isNotNull(), F.concat(F.lit(f + " "), F.col(f).cast("string")))
        for f in (fields or REQUEST_FIELDS)
    ]
    return F.concat_ws(" ", *parts)


def record_text_sql(fields: list[str] | None = None) -> str:
    """`record_text` as a Spark SQL expression, for SQL-defined pipeline stages."""
    parts = [
        f"CASE WHEN {_quote(f)} IS NOT NULL THEN concat('{f} ', CAST({_quote(f)} AS STRING)) END"
        for f in (fields or REQUEST_FIELDS)
    ]
    return "concat_ws(' ', " + ", ".join(parts) + ")"


def record_json(fields: list[str] | None = None) -> Column:
    """A JSON object of the non-NULL fields in the given order; non-ASCII text stays as is."""
    return F.to_json(F.struct(*[F.col(f) for f in (fields or REQUEST_FIELDS)]))


def tokenize(text: Column | str) -> Column:
    """Tokens of the lowercased text, in order, repeats kept; NULL text has none."""
    t = F.lower(F.coalesce(col_or_name(text), F.lit("")))
    return F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0)


def tokenize_sql(text_sql: str) -> str:
    """`tokenize` as a Spark SQL expression."""
    pattern = TOKEN_PATTERN.replace("\\", "\\\\")
    return f"regexp_extract_all(lower(coalesce({text_sql}, '')), '{pattern}', 0)"


def remove_stop_words(tokens: Column | str, stop_words: list[str]) -> Column:
    """Tokens without any exact stop-word match, keeping order and repeats."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.filter(col_or_name(tokens), lambda t: ~F.array_contains(stops, t))


def bigrams(tokens: Column | str) -> Column:
    """Each adjacent token pair joined by one space; fewer than two tokens give none."""
    t = col_or_name(tokens)
    pairs = F.greatest(F.size(t) - 1, F.lit(0))
    return F.zip_with(F.slice(t, 1, pairs), F.slice(t, 2, pairs), lambda a, b: F.concat(a, F.lit(" "), b))


def with_bigrams(tokens: Column | str) -> Column:
    """Unigram and bigram terms: the tokens, then their adjacent pairs."""
    t = col_or_name(tokens)
    return F.concat(t, bigrams(t))


def with_bigrams_sql(tokens: str) -> str:
    """`with_bigrams` as a Spark SQL expression over an array column."""
    n = f"greatest(size({tokens}) - 1, 0)"
    return (
        f"concat({tokens}, zip_with(slice({tokens}, 1, {n}), slice({tokens}, 2, {n}), "
        "(a, b) -> concat(a, ' ', b)))"
    )


def pinned(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Add `alias`, a copy of `column` that later expressions read but never recompute.

    Spark inlines column definitions into later projections, and a value
    used many times inside lambdas would then be recomputed per element. A
    one-element `explode` is a generator, which projections are never
    collapsed through, so the value is computed once per row.
    """
    return df.select("*", F.explode(F.array(F.col(column))).alias(alias))


def term_frequencies(df: DataFrame, terms: str, out: str = "term_freqs") -> DataFrame:
    """Add `out`: the distinct terms of each row with their counts, `array<struct<term, tf>>`.

    The terms are sorted once into a column; runs of equal terms are then
    found by pairing run starts with run ends, so each row costs O(n log n)
    with no explode or shuffle. (Inside a lambda Spark would re-evaluate a
    non-materialized array for every element.)
    """
    s = F.col("_sorted_terms")
    n = F.size(s)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    starts = F.filter(idx, lambda i: (i <= n) & ((i == 1) | (F.try_element_at(s, i) != F.try_element_at(s, i - 1))))
    ends = F.filter(idx, lambda i: (i <= n) & ((i == n) | (F.try_element_at(s, i) != F.try_element_at(s, i + 1))))
    pairs = F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(F.try_element_at(s, a).alias("term"), (b - a + 1).cast("long").alias("tf")),
    )
    sorted_terms = pinned(df.withColumn("_unsorted_terms", F.array_sort(F.col(terms))), "_unsorted_terms", "_sorted_terms")
    return sorted_terms.withColumn(out, pairs).drop("_sorted_terms", "_unsorted_terms")
