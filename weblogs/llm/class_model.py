"""A class-based bigram language model: how probable each text is, given what words tend to follow which.

Every word belongs to one class. A word's probability is that of its class
after the class before it, times its own share of that class. Classes are found
by exchange clustering: in each of `ROUNDS` rounds, words move to the class in
which they and their neighbours are most probable.

The `CLUSTERED` most frequent words move alone; all others move with the words
that end alike, and so words never seen before have a class too. A text ends
with an end mark, which also stands before each text.

Counts cover the whole corpus. Tasks hold the counts of the `KNOWN` most
frequent words; those of rarer words, however many there are, are joined.

A word seen `c` times counts `c + DELTA`, and each group of endings holds one
unseen word, so each class's probabilities sum to 1. Null and empty texts
consist of an end mark. With nothing to learn from, all words are unseen.
Repeated rows and null ids are scored like others, and rows that tie in
frequency are taken by their code. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.bytetext import LOWER, runs
from weblogs.session import stored
from weblogs.llm.words import GAP, WORD_BYTES, slices, summed, word_codes, word_counts

KNOWN = 1 << 17
CLUSTERED = 1 << 13
ENDING_BITS = 11
CLASSES = 64
ROUNDS = 12
DELTA = 0.1
# Item 0 is the end mark, then come the clustered words, then the groups of endings.
ITEMS = 1 + CLUSTERED + (1 << ENDING_BITS)
# Stands for the end mark among the codes of words.
END = np.uint64(0)
# Pairs that a task gathers before it sends them on.
HELD = 1 << 21


def ending_items(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each word by its last three bytes."""
    packed = np.zeros(len(starts), np.uint32)
    for back in (1, 2, 3):
        packed = packed * np.uint32(257) + np.where(ends - back >= starts, low[np.maximum(ends - back, 0)], 0).astype(np.uint32)
    return 1 + CLUSTERED + ((packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - ENDING_BITS)).astype(np.int64)


@dataclass
class Lexicon:
    """The most frequent words: sorted codes, their counts, and their items (0 for those that move with their ending)."""

    codes: np.ndarray
    counts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> Lexicon:
        top = words.select("code", "n").orderBy(F.desc("n"), "code").limit(KNOWN).toArrow()
        codes, counts = top.column("code").to_numpy().view(np.uint64), top.column("n").to_numpy()
        items = np.where(np.arange(len(codes)) < CLUSTERED, np.arange(1, len(codes) + 1), 0)
        order = np.argsort(codes)
        return cls(codes[order], counts[order], items[order])

    def places(self, codes: np.ndarray) -> np.ndarray:
        """Where each word stands in the lexicon, or -1."""
        if not len(self.codes):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, at, -1)

    def items_at(self, places: np.ndarray, endings: np.ndarray) -> np.ndarray:
        own = self.items[places] if len(self.items) else np.zeros(len(places), int)
        return np.where((places >= 0) & (own > 0), own, endings)


@dataclass
class Tokens:
    """The distinct words of some joined texts, and the texts as sequences of them; number 0 is the end mark."""

    sequence: np.ndarray
    text: np.ndarray
    codes: np.ndarray
    items: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, count: int, lexicon: Lexicon) -> Tokens:
        low = LOWER[data]
        starts, ends = runs(WORD_BYTES[low])
        codes, first, number = np.unique(word_codes(low, starts, ends), return_index=True, return_inverse=True)
        text = np.cumsum(low == GAP)[starts] if len(starts) else np.zeros(0, int)
        at = np.searchsorted(text, np.arange(count), side="right")
        places = lexicon.places(codes)
        items = lexicon.items_at(places, ending_items(low, starts[first], ends[first]))
        return cls(np.insert(number + 1, at, 0), np.insert(text, at, np.arange(count)), np.append(END, codes), np.append(0, items), np.append(-1, places))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The item before each token, and its own."""
        items = self.items[self.sequence]
        return np.append(0, items[:-1]), items


def neighbours(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How often another item stands after each (side `2 * item`) or before it (side `2 * item + 1`).

    All sides, others and counts of an item lie in one partition, packed as arrays of many at once,
    since every round of clustering reads them all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            pairs, n = summed(*map(np.concatenate, zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array((pairs // ITEMS).astype(np.int32)), pa.array((pairs % ITEMS).astype(np.int32)), pa.array(n)], names=["first", "second", "n"])

        for batch in batches:
            for rows, data in slices(batch):
                before, items = Tokens.of(data, rows.stop - rows.start, shared.value).pairs()
                held.append(summed(before * ITEMS + items))
                size += len(held[-1][0])
                if size >= HELD:
                    yield sent()
                    held, size = [], 0
        if held:
            yield sent()

    found = docs.select("text").mapInArrow(count, "first int, second int, n bigint").groupBy("first", "second").agg(F.sum("n").alias("n"))
    sides = F.array(
        F.struct((F.col("first") * 2).alias("side"), F.col("second").alias("other")),
        F.struct((F.col("second") * 2 + 1).alias("side"), F.col("first").alias("other")),
    )
    each = found.select(F.explode(sides).alias("s"), "n").select("s.*", "n")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= HELD:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = pa.Table.from_batches(held)
        return pa.RecordBatch.from_pydict({c: pa.array([columns.column(c).to_numpy().tobytes()], pa.binary()) for c in columns.column_names})

    by_item = each.repartition(F.expr("side div 2"))
    return stored(by_item.mapInArrow(pack, "side binary, other binary, n binary"), "neighbours")


def smoothed(transitions: np.ndarray) -> np.ndarray:
    """The probability of each class after each; the more classes follow one, the more it is drawn to their overall shares."""
    share = (transitions.sum(axis=0) + 1.0) / (transitions.sum() + len(transitions))
    kinds = np.maximum((transitions > 0).sum(axis=1, keepdims=True), 1)
    return (transitions + kinds * share) / (transitions.sum(axis=1, keepdims=True) + kinds)


def exchanged(pairs: DataFrame, classes: np.ndarray, transitions: np.ndarray | None = None, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """One round: the best class of every other item given its neighbours', and how often classes follow each other then.

    Neighbours that moved at once could swap classes for ever, so items take
    turns. Without `transitions`, they stay where they are and are only counted.
    """
    shared = pairs.sparkSession.sparkContext.broadcast((classes, transitions))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, transitions = shared.value
        near = np.zeros(2 * ITEMS * CLASSES)
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("side", "other", "n"))):
                side, other, n = (np.frombuffer(x.as_py(), kind) for x, kind in zip(row, (np.int32, np.int32, np.int64)))
                near += np.bincount(side.astype(np.int64) * CLASSES + classes[other], n, len(near))
        after, ahead = near.reshape(ITEMS, 2, CLASSES).transpose(1, 0, 2)
        here = np.flatnonzero(after.sum(axis=1) + ahead.sum(axis=1))
        best = classes[here]
        if transitions is not None:
            log = np.log(smoothed(transitions))
            total = ahead[here].sum(axis=1, keepdims=True)
            gain = after[here] @ log.T + ahead[here] @ log - total * np.log(transitions.sum(axis=0) + 1.0)
            best = np.where((here > 0) & (here % 2 == turn), gain.argmax(axis=1), best)
        follows = np.zeros((CLASSES, CLASSES))
        np.add.at(follows, best, after[here])
        cells = np.flatnonzero(follows)
        keys = np.concatenate([here, ITEMS + cells])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate([best, follows.ravel()[cells]]).astype(np.int64))], names=["key", "value"])

    found = pairs.mapInArrow(move, "key bigint, value bigint").groupBy("key").agg(F.sum("value").alias("value")).toArrow()
    keys, values = found.column("key").to_numpy(), found.column("value").to_numpy()
    result, follows = classes.copy(), np.zeros(CLASSES * CLASSES)
    result[keys[keys < ITEMS]] = values[keys < ITEMS]
    follows[keys[keys >= ITEMS] - ITEMS] = values[keys >= ITEMS]
    return result, follows.reshape(CLASSES, CLASSES)


def clustered(pairs: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """A class for each item, and how often classes follow each other; the most frequent words start a class each."""
    classes = np.arange(ITEMS) % CLASSES
    _, transitions = exchanged(pairs, classes)
    for i in range(rounds):
        classes, transitions = exchanged(pairs, classes, transitions, i % 2)
    return classes, exchanged(pairs, classes)[1]


def class_sizes(words: DataFrame, lexicon: Lexicon, classes: np.ndarray, ends: int) -> np.ndarray:
    """What the words of each class count together, unseen ones included."""
    shared = words.sparkSession.sparkContext.broadcast(lexicon)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ITEMS)
        for batch in batches:
            offset = 0
            for rows, low in slices(batch.rename_columns(["text", "code", "n"])):
                starts, stops = runs(low != GAP)
                own = slice(offset, offset := offset + len(starts))
                codes, n = (batch.column(c).to_numpy()[own] for c in ("code", "n"))
                items = shared.value.items_at(shared.value.places(codes.view(np.uint64)), ending_items(low, starts, stops))
                total += np.bincount(items, n + DELTA, ITEMS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["item", "size"])

    found = words.select("word", "code", "n").mapInArrow(weigh, "item bigint, size double").groupBy("item").agg(F.sum("size").alias("size")).toArrow()
    sizes = np.zeros(ITEMS)
    sizes[found.column("item").to_numpy()] = found.column("size").to_numpy()
    sizes[0] = ends + DELTA
    sizes[1 + CLUSTERED :] += DELTA
    return np.bincount(classes, sizes, CLASSES)


@dataclass
class ClassModel:
    """What scoring needs: `words` is a table of all counts, the rest is of fixed size."""

    words: DataFrame
    lexicon: Lexicon
    ends: int
    tokens: int
    distinct: int
    classes: np.ndarray
    log_follow: np.ndarray


def fit(docs: DataFrame) -> ClassModel:
    """Learn from the `text` of all given documents."""
    words = stored(word_counts(docs), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.count()
    lexicon = Lexicon.of(words)
    classes, transitions = clustered(neighbours(docs, lexicon))
    sizes = class_sizes(words, lexicon, classes, ends)
    log_follow = np.log10(smoothed(transitions)) - np.log10(np.maximum(sizes, DELTA))
    return ClassModel(words, lexicon, ends, total + ends, distinct + (ends > 0), classes, log_follow)


def with_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per document: `doc_id, n_tokens, n_known, base_score, score`.

    Scores are log10 probabilities of the whole text, `base_score` by the
    frequency of each word alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.ends, model.classes, model.log_follow))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, ends, classes, log_follow = shared.value
        for batch in batches:
            for rows, data in slices(batch):
                count = rows.stop - rows.start
                tokens = Tokens.of(data, count, lexicon)
                seen = np.append(lexicon.counts, 0)[tokens.places]
                seen[0] = ends
                before, items = tokens.pairs()
                log_seen = np.where(tokens.places >= 0, np.log10(seen + DELTA), 0.0)
                log_seen[0] = np.log10(ends + DELTA)
                rare = (tokens.places < 0) & (tokens.codes != END)
                distinct = len(tokens.codes)
                found, times = summed((tokens.text * distinct + tokens.sequence)[rare[tokens.sequence]])
                offsets = np.searchsorted(found // distinct, np.arange(count + 1)).astype(np.int32)
                own = [
                    np.bincount(tokens.text, minlength=count),
                    np.bincount(tokens.text, seen[tokens.sequence] > 0, count).astype(np.int64),
                    np.bincount(tokens.text, log_seen[tokens.sequence], count),
                    np.bincount(tokens.text, log_follow[classes[before], classes[items]], count),
                ]
                lists = [tokens.codes[found % distinct].view(np.int64), times]
                part = batch.slice(rows.start, count)
                arrays = [part.column("doc_id"), part.column("row"), *map(pa.array, own), *(pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["doc_id", "row", "n_tokens", "n_known", "log_seen", "log_classes", "codes", "times"]
    kinds = [docs.schema["doc_id"].dataType.simpleString(), "bigint", "bigint", "bigint", "double", "double", "array<bigint>", "array<bigint>"]
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    found = stored(rows.mapInArrow(score, ", ".join(map(" ".join, zip(names, kinds)))), "scores")

    rare = found.select("row", F.explode(F.arrays_zip("codes", "times")).alias("w")).select("row", "w.codes", "w.times")
    counts = model.words.select(F.col("code").alias("codes"), "n")
    known = rare.join(counts, "codes", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + DELTA)).alias("more_seen"),
    )
    all_seen = F.col("log_seen") + F.coalesce("more_seen", F.lit(0.0))
    each = float(np.log10(model.tokens + DELTA * (model.distinct + 1)))
    return found.drop("codes", "times").join(known, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (all_seen - F.col("n_tokens") * each).alias("base_score"),
        (all_seen + F.col("log_classes")).alias("score"),
    )
