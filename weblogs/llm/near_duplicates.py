"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, connected groups.

Documents are linked when their sets of five-word shingles overlap by at
least 85% of the union, or another share that the caller names. Groups are the
connected components of those links.

Equal shingle sets form one class, so exact copies, however many, cost one
signature row. Signature bands put similar classes into common buckets. The
classes of a small bucket are compared with each other. Those of a large one
are compared with the class nearest to the middle of all, which joins a group of
near copies without pairing its members.

Two classes that this one does not join can still be linked. Both then differ
from the middle in some of the same shingles, and in how many follows from
their sizes. Classes are therefore matched by the rarest shingles in which they
differ from it (prefix filtering), which finds every
such link. Every candidate is confirmed on the full sets. Lower shares take more
bands, 25 for 85% and 37 for 80%, so that a link is missed by all of them in
fewer than one of two million cases.

Null, empty and blank texts have no shingles and are linked with nothing.
Texts, not ids, are compared, so repeated and null ids do no harm; a group is
named by its smallest id that is not null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.llm.bytetext import mix, shingle_set, texts
from weblogs.session import stored

ROWS = 5
# How often all bands may miss a link.
MISSED = 5e-7
# Buckets of up to this many classes are compared in full.
SMALL_BUCKET = 32


def band_count(percent: int) -> int:
    """The bands that find links of `percent` overlap, but for the share `MISSED`."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min(percent, 99) / 100) ** ROWS)))


def superminhash(elements: np.ndarray, slots: int) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Each element walks its own random permutation of the slots and offers
    slot number `j` of its walk a random value in `[j, j + 1)`; a slot keeps
    the smallest offer. Once all slots hold less than `j + 1`, later offers
    cannot win and the walk ends, for all but tiny sets after a few steps.
    """
    signature = np.full(slots, np.inf)
    state, each, walk = elements, np.arange(len(elements)), None
    for j in range(slots if len(elements) else 0):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        offer = j + (state >> np.uint64(24)) * 2.0**-40
        pick = j + (((state & np.uint64(0xFFFFFF)) * np.uint64(slots - j)) >> np.uint64(24)).astype(np.int64)
        if j == 0:
            slot = first = pick
        else:
            if walk is None:
                walk = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
                walk[each, first], walk[:, 0] = 0, first
            slot = walk[each, pick]
            walk[each, pick] = walk[:, j]
        np.minimum.at(signature, slot, offer)
        if signature.max() < j + 1:
            break
    return signature


def band_keys(signature: np.ndarray, slot_codes: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band."""
    return mix(mix(signature.view(np.uint64) + slot_codes).reshape(-1, ROWS).sum(axis=1, dtype=np.uint64))


def _sketches(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    slots = ROWS * bands
    slot_codes = mix(np.arange(1, slots + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, folds, keys = [], [], [], []
            for data in texts(batch.column("text")):
                elements = shingle_set(data)
                sizes.append(len(elements))
                sums.append(elements.sum(dtype=np.uint64))
                folds.append(mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                keys.append(band_keys(superminhash(elements, slots), slot_codes) if len(elements) else elements)
            ends = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "text_key")),
                    pa.array(sizes, pa.int64()),
                    *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, folds)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "keys"],
            )

    return sketch


def sketches(docs: DataFrame, percent: int) -> DataFrame:
    """Per document: shingle count, a 128-bit fingerprint of the shingle set, and its bucket keys."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        _sketches(band_count(percent)), f"doc_id {kind}, text_key bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"
    )


def buckets(classes: DataFrame) -> DataFrame:
    """`(key, node, n_shingles, size)`: the classes of each bucket that holds several."""
    entries = classes.select("node", "n_shingles", F.explode("keys").alias("key"))
    sizes = entries.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    return stored(entries.join(sizes, "key"), "buckets")


def hub_meetings(shared: DataFrame) -> DataFrame:
    """Distinct `(hub, node, n_node)`: each class of a large bucket, itself included, with the bucket's hub, and its size."""
    large = shared.filter(F.col("size") > SMALL_BUCKET)
    reach = large.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = large.join(reach, "node").groupBy("key").agg(F.max_by("node", F.struct("reach", "node")).alias("hub"))
    return large.join(hubs, "key").select("hub", "node", F.col("n_shingles").alias("n_node")).distinct()


def candidate_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs `(a, b)` within small buckets, close enough in size to be linked."""
    small = shared.filter(F.col("size") <= SMALL_BUCKET)
    within = small.alias("x").join(small.alias("y"), "key").filter("x.node < y.node")
    near = within.filter(f"{percent} * greatest(x.n_shingles, y.n_shingles) <= 100 * least(x.n_shingles, y.n_shingles)")
    return near.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _either(x: str, y: str) -> Column:
    return F.concat(F.array_except(x, y), F.array_except(y, x))


def around_centres(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The classes that met a hub, by how they differ from the centre of their group, and which are linked with its middle class.

    The centre holds the shingles that more than half of the classes hold. It
    need not be a class itself. Let `d` be the shingles in which a class differs from it,
    and `excess` be `(100 + percent) * |d| - (100 - percent) * n_node`. Classes `x`
    and `y` are linked when they share at least `(excess_x + excess_y) / (2 *
    (100 + percent))` of those. The middle class has the least excess, `least`.

    Returns `(hub, node, n_node, d, excess, least, middle, apart)`, where `apart` tells
    that the class is not linked with `middle`.
    """
    hub = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("h"))
    both = meetings.join(hub, "hub").join(sets, "node")
    both = stored(both.select("hub", "node", "n_node", _either("shingles", "h").alias("from_hub")), "differences")
    members = both.groupBy("hub").agg(F.count("*").alias("members"))
    counts = both.select("hub", F.explode("from_hub").alias("shingle")).groupBy("hub", "shingle").agg(F.count("*").alias("rows"))
    usual = counts.join(members, "hub").filter("2 * rows > members").groupBy("hub").agg(F.collect_list("shingle").alias("usual"))
    moved = both.join(usual, "hub", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    moved = moved.select("hub", "node", "n_node", _either("from_hub", "usual").alias("d"))
    moved = stored(moved.withColumn("excess", (100 + percent) * F.size("d") - (100 - percent) * F.col("n_node")), "differences")
    middle = moved.groupBy("hub").agg(F.min_by(F.struct("node", "n_node", "d", "excess"), F.struct("excess", "node")).alias("m"))
    differ = F.size("d") + F.size("m.d") - 2 * F.size(F.array_intersect("d", "m.d"))
    apart = (100 + percent) * differ > (100 - percent) * (F.col("n_node") + F.col("m.n_node"))
    return stored(moved.join(middle, "hub").select(*moved.columns, F.col("m.excess").alias("least"), F.col("m.node").alias("middle"), apart.alias("apart")), "centred")


def pairs_beside_middles(centred: DataFrame, groups: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of classes that met the same hub, are in different groups so far, and can still be linked.

    `groups` has `(a, b)` as `connected` returns them. One of the two is not
    linked with the middle class, so its excess is above `-least`, and no excess is below
    `least`. That bounds from below how many differences a class shares with its
    partner, so the rarest ones suffice to find it. The first difference that two
    classes share also leaves enough behind it in both.
    """
    twice = 2 * (100 + percent)
    n = F.size("d")

    def depth(excess: Column) -> Column:
        return n + 1 - F.greatest(F.ceil(excess / twice), F.lit(1))

    named = centred.join(groups.select(F.col("a").alias("root"), F.col("b").alias("node")), "node", "left")
    other = named.select(
        "hub",
        "node",
        "n_node",
        F.coalesce("root", "node").alias("root"),
        "apart",
        "excess",
        n.alias("n"),
        depth(F.col("excess") - F.col("least")).alias("to_apart"),
        depth(F.col("excess") + F.col("least")).alias("to_joined"),
        F.explode("d").alias("shingle"),
    )
    other = stored(other, "differences")
    counts = other.groupBy("hub", "shingle").agg(F.count("*").alias("rows"), F.max("apart").alias("any_apart"))
    place = F.row_number().over(Window.partitionBy("hub", "node").orderBy("rows", "shingle"))
    ranked = other.join(counts, ["hub", "shingle"]).withColumn("place", place).filter("rows > 1 and any_apart")
    ranked = stored(ranked.filter("place <= to_apart or (apart and place <= to_joined)").drop("rows", "any_apart"), "ranked")
    matched = F.expr(
        "x.root <> y.root and y.place <= y.to_apart and if(y.apart, x.node < y.node and x.place <= x.to_apart, x.place <= x.to_joined)"
        f" and {twice} * (least(x.n - x.place, y.n - y.place) + 1) >= x.excess + y.excess"
        f" and {percent} * greatest(x.n_node, y.n_node) <= 100 * least(x.n_node, y.n_node)"
    )
    met = ranked.filter("apart").alias("x").join(ranked.alias("y"), ["hub", "shingle"]).filter(matched)
    pairs = met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    return pairs.join(compared, ["a", "b"], "left_anti")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(data).view(np.int64) for data in texts(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])


def shingle_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """`(node, shingles)`: the full set of each class in `nodes`.

    The table of classes to look up grows with the corpus, so it is joined by
    a shuffle at any size and never sent to every task.
    """
    involved = stored(nodes.distinct().join(classes.select("node", "text_key"), "node"), "involved")
    found = docs.select("text", F.xxhash64("text").alias("text_key")).join(involved.hint("merge"), "text_key").dropDuplicates(["node"])
    return stored(found.select("node", "text").mapInArrow(_sets, "node bigint, shingles array<bigint>"), "shingles")


def confirmed_links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least `percent` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    overlap = pairs.join(left, "a").join(right, "b").select("a", "b", F.size("x").alias("x"), F.size("y").alias("y"), F.size(F.array_intersect("x", "y")).alias("both"))
    return overlap.filter(F.lit(100) * F.col("both") >= percent * (F.col("x") + F.col("y") - F.col("both"))).select("a", "b")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    joined = [(root(x), x) for x in list(parent) if root(x) != x]
    yield pa.RecordBatch.from_arrays([pa.array([j[i] for j in joined], pa.int64()) for i in (0, 1)], names=["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """`(a, b)`: for each linked node `b` but the smallest of its group, that smallest node `a`.

    Each task first joins its own links by union-find, which leaves one link
    per node. Two star steps then alternate until nothing changes: every node
    hands its larger neighbours, then its smaller ones, to the smallest node
    it knows. No step needs a whole group in one place.
    """
    edges, before = stored(links.mapInArrow(_forest, "a bigint, b bigint"), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        least = edges.groupBy("b").agg(F.min("a").alias("m"))
        moved = edges.join(least, "b").select("m", F.explode(F.array("a", "b")).alias("b"))
        edges = stored(moved.filter("b > m").select(F.col("m").alias("a"), "b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now


def with_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: `doc_id, text_key, n_shingles, set_a, set_b, component_id, root`.

    `component_id` is the smallest id of the document's group, itself
    included, and `root` the group's own number, null without shingles. Equal
    texts have equal `text_key`.
    """
    sketched = stored(sketches(docs, percent), "sketches")
    some = sketched.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
    classes = some.agg(F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("keys").alias("keys"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    shared = buckets(classes)
    meetings = stored(hub_meetings(shared), "meetings")
    pairs = stored(candidate_pairs(shared, percent), "pairs")
    sets = shingle_sets(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(meetings.select("node")))
    centred = around_centres(meetings, sets, percent)
    middles = centred.filter("not apart and node <> middle").select(F.least("node", "middle").alias("a"), F.greatest("node", "middle").alias("b"))
    roots = connected(confirmed_links(sets, pairs, percent).unionByName(middles))
    rest = stored(pairs_beside_middles(centred, roots, pairs, percent), "pairs")
    roots = connected(roots.unionByName(confirmed_links(sets, rest, percent)))
    named = classes.select("set_a", "set_b", "node", "doc_id").join(roots.select(F.col("a").alias("root"), F.col("b").alias("node")), "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = named.join(names, "root").select("set_a", "set_b", "component_id", "root")
    found = sketched.drop("keys").join(groups, ["set_a", "set_b"], "left")
    return found.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of `docs` with one document of each group: the one with the smallest id.

    Documents without words all stay. Of rows that repeat id and text, one stays.
    """
    groups = stored(with_groups(docs, percent), "groups")
    first = groups.filter("n_shingles > 0 and doc_id <=> component_id").groupBy("root", "doc_id").agg(F.min("text_key").alias("text_key"))
    row = [F.xxhash64("doc_id", "_text").alias("_a"), F.xxhash64("_text", "doc_id").alias("_b")]
    chosen = first.withColumnRenamed("text_key", "_text").select(*row)
    keyed = docs.withColumn("_text", F.xxhash64("text")).select("*", *row)
    has_word = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    stay = keyed.filter(has_word).join(chosen.hint("merge"), ["_a", "_b"]).dropDuplicates(["_a", "_b"])
    return stay.select(*docs.columns).unionByName(keyed.filter(~has_word).select(*docs.columns))
