"""Mixing sources to target weights by Sainte-Laguë apportionment, with DataFrame functions only.

The mix has as many words as the corpus. Sources share them by weight, but no
source supplies more than three times what it has; what it cannot supply is
shared among the others by weight. The words are cut into equal blocks, and
each output shard gives its blocks to sources by the highest quotients
`target / (2 * blocks so far + 1)`, which leaves every source a whole number
of blocks in every shard. Blocks are so small that the smallest target takes
many, so every source meets its target, however small it is beside the others.

A source's documents stand in the order of a seeded hash. The source's blocks
are taken from the start of that order, beginning again at its end, so a
document is taken up to three times, and one document per source is cut where
the last block ends. The order's cut is found by counting words in ever finer
ranges of the hash; documents are never sorted or moved for it.

Words are runs of characters other than ASCII white space. Null and empty
texts have none and are never taken. A null source is a source like others.
Rows equal in id and text share a place in the order; where the cut meets
them, each gives an equal part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.session import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Blocks of the smallest target in a shard. Every source is then within 0.1% of its target, before rounding to words.
LEAST_BLOCKS = 1000
# Each narrowing step splits a range of hashes into 2**12.
RANGE_BITS = (52, 40)


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def place(seed: int) -> Column:
    """A document's place in its source's order."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def targets(sizes: DataFrame) -> DataFrame:
    """Add `target` to rows of `(source, source_size)`: the words that the mix wants of each source.

    Sources weigh 1, 2, 3, 1, ... in code-point order, null last. With
    sources in the order in which they reach their limit, the first one that
    an equal share per weight does not exhaust fixes that share for all.
    """
    weighed = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    limit = weighed.withColumn("most", MAX_REPEATS * F.col("source_size")).withColumn("full_at", F.col("most") / F.col("weight"))
    ordered = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = limit.withColumn("share", left / F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
    share = share.withColumn("share", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything))
    return share.select("source", "source_size", F.least("most", F.col("weight") * F.col("share")).cast("double").alias("target"))


def quotas(wanted: DataFrame, least_blocks: int = LEAST_BLOCKS) -> DataFrame:
    """Add `quota`, each source's blocks in one shard, and `words`, what all its blocks hold.

    A shard has as many blocks as give the smallest target `least_blocks`.
    With `n` sources and `b` blocks, a quota is within half a block and the
    part `n / (2 * b)` of the even share `target / total * b`. Only the blocks
    in that range are contested, about four per source at any `b`.
    """
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    sized = wanted.withColumn("total", total).withColumn("blocks", F.coalesce(F.ceil(least_blocks * F.col("total") / smallest), F.lit(0)))
    even = F.coalesce(F.try_divide(F.col("target") * F.col("blocks"), F.col("total")), F.lit(0.0))
    spread = F.coalesce(F.try_divide(even * F.count("*").over(everything), 2 * F.col("blocks")), F.lit(0.0)) + 1.5
    sized = sized.withColumn("sure", F.greatest(F.floor(even - spread), F.lit(0))).withColumn("most", F.ceil(even + spread))
    contested = F.col("blocks") - F.sum("sure").over(everything)
    claims = sized.withColumn("contested", contested).withColumn("turn", F.explode(F.sequence("sure", "most")))
    claims = claims.withColumn("quotient", F.col("target") / (2 * F.col("turn") + 1))
    won = F.row_number().over(Window.orderBy(F.desc("quotient"), F.asc_nulls_last("source"))) <= F.col("contested")
    given = claims.withColumn("won", won).groupBy("source", "source_size", "target", "total", "blocks", "sure").agg(F.count_if("won").alias("more"))
    given = given.withColumn("quota", F.col("sure") + F.col("more"))
    held = F.coalesce(F.round(F.try_divide(F.col("quota").cast("double") * F.col("total"), F.col("blocks"))), F.lit(0.0))
    words = F.least(held, MAX_REPEATS * F.col("source_size")).cast("bigint")
    return given.select("source", "source_size", "target", "quota", words.alias("words"))


def cuts(sized: DataFrame) -> DataFrame:
    """Where each source's order is cut, from rows of `(source, size, place)`.

    Documents before `cut` are taken `copies + 1` times and those behind it
    `copies` times; the ones at `cut`, with `cut_size` words together, give
    `rest` words more.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = quotas(targets(sizes))
    plan = plan.withColumn("copies", F.coalesce(F.expr("words div nullif(source_size, 0)"), F.lit(0)))
    plan = stored(plan.withColumn("rest", F.col("words") - F.col("copies") * F.col("source_size")).drop("words"), "quotas")
    found = plan.select(F.col("source").alias("of"), "rest")
    inside = sized
    for shift in (*RANGE_BITS, 0):
        counted = inside.groupBy("source", F.shiftright("place", shift).alias("range")).agg(F.sum("size").alias("held"))
        before = F.sum("held").over(Window.partitionBy("source").orderBy("range")) - F.col("held")
        at = counted.withColumn("before", before).join(found.select("of", "rest"), F.expr("source <=> of"))
        at = at.filter("before <= rest and rest < before + held")
        found = stored(at.select("of", (F.col("rest") - F.col("before")).alias("rest"), "range", "held"), "ranges")
        inside = inside.join(found.select("of", "range"), F.expr(f"source <=> of and shiftright(place, {shift}) = range")).drop("of", "range")
    end = found.select("of", F.col("range").alias("cut"), "rest", F.col("held").alias("cut_size"))
    return stored(plan.drop("rest").join(end, F.expr("source <=> of"), "left").drop("of"), "cuts")


def with_taken(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: `doc_id, source, size, source_size, target, quota, taken`, the last in words with repeats."""
    sized = stored(docs.select("doc_id", "source", n_words().alias("size"), place(seed).alias("place")), "sizes")
    plan = cuts(sized).withColumnRenamed("source", "of")
    size = F.col("size")
    more = F.when(F.col("place") < F.col("cut"), size).when(F.col("place") == F.col("cut"), F.round(size * F.col("rest") / F.col("cut_size"))).otherwise(0)
    taken = (size * F.col("copies") + more).cast("bigint")
    joined = sized.join(plan, F.expr("source <=> of"))
    return joined.select("doc_id", "source", "size", "source_size", "target", "quota", taken.alias("taken"))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of `docs`, each as often as it is taken, the one at a source's cut with its first words only."""
    sized = stored(docs.select("source", n_words().alias("size"), place(seed).alias("place")), "sizes")
    plan = cuts(sized).select(F.col("source").alias("_of"), F.struct("copies", "cut", "rest", "cut_size").alias("_plan"))
    placed = docs.withColumn("_place", place(seed)).join(plan, F.expr("source <=> _of")).drop("_of")
    whole = F.col("_plan.copies") + F.when(F.col("_place") < F.col("_plan.cut"), 1).otherwise(0)
    part = F.round(n_words() * F.col("_plan.rest") / F.col("_plan.cut_size")).cast("int")
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.when(F.col("_place") == F.col("_plan.cut"), F.array_join(F.slice(pieces, F.lit(1), part), ""))
    parts = F.concat(F.array_repeat("text", whole.cast("int")), F.array_repeat(start, F.when(start != "", 1).otherwise(0)))
    taken = placed.filter(n_words() > 0).withColumn("text", F.explode(parts))
    return taken.select(*docs.columns)
