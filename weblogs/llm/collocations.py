"""Phrases whose words belong together, mined from a whole corpus for each language.

A phrase of two to four words is a candidate if it occurs at least `least`
times. Cut in two, it scores high where its parts seldom occur without each
other; its weakest cut counts. Candidates that mostly occur inside one longer
candidate are dropped in favour of that one.

Tasks count their share of the text in acyclic automata (`CountAutomaton`). The
automata are cut by the first two words of their phrases, so that each range of
phrases is added up by one task, and a very common word is spread over many
ranges. The parts of candidates are looked up in the summed automata.

A phrase cannot occur more often than its parts. So words are counted first,
then pairs of frequent words, then longer phrases made of frequent pairs. The
lists of frequent words and pairs travel as filters of fixed size.

Null texts have no words and null languages are `und`. Words are what lies
between spaces and tabs, A-Z lower-cased; a phrase never crosses punctuation, a
line break or the end of a text. Ties go to the more frequent phrase, then to
the smaller one by bytes. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblogs.llm.automata import CountAutomaton
from weblogs.llm.bytetext import LOWER, byte_set, mix, runs
from weblogs.session import stored
from weblogs.llm.words import GAP, KeyFilter, chunks, word_codes, word_counts

LONGEST = 4
UNKNOWN = "und"
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r" + bytes([GAP]))
WORD_BYTES = ~byte_set(b" \t") & ~BREAKS

# Words of the corpus for each range of phrases, and phrases that a task gathers before it sends them on.
WORDS_PER_RANGE = 2_000_000
HELD = 1 << 20

GRAMS_DDL = "lang string, part int, gram array<bigint>, n bigint"


def part_of(gram: np.ndarray, parts: int) -> np.ndarray:
    """The range that a phrase belongs to, by its first two words."""
    second = gram[:, 1].view(np.int64) if gram.shape[1] > 1 else np.int64(0)
    return (np.ascontiguousarray(gram[:, 0]).view(np.int64) ^ (second >> 1)) % parts


def part_column(gram: Column, parts: int) -> Column:
    second = F.coalesce(F.get(gram, F.lit(1)), F.lit(0).cast("bigint"))
    return F.pmod(F.get(gram, F.lit(0)).bitwiseXOR(F.shiftright(second, 1)), F.lit(parts)).cast("int")


def pair_keys(codes: np.ndarray) -> np.ndarray:
    return mix(codes[:-1] * np.uint64(0xD6E8FEB86659FD93) + codes[1:])


def _phrases(data: np.ndarray, words: KeyFilter, pairs: KeyFilter | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of frequent words; or, given the frequent pairs, the phrases of three and more words made of them."""
    low = LOWER[data]
    starts, ends = runs(WORD_BYTES[low])
    if len(starts) < 2:
        return
    codes = word_codes(low, starts, ends)
    piece = np.cumsum(BREAKS[low])[starts]
    usual = words(codes)
    linked = (piece[1:] == piece[:-1]) & usual[1:] & usual[:-1]
    if pairs:
        linked[linked] = pairs(pair_keys(codes)[linked])
    at = np.flatnonzero(linked)
    for length in range(2, LONGEST + 1 if pairs else 3):
        if length > 2:
            at = at[at + length - 1 < len(codes)]
            at = at[linked[at + length - 2]]
        if not pairs or length > 2:
            yield np.stack([codes[at + i] for i in range(length)] + [np.zeros(len(at), np.uint64)] * (LONGEST - length), axis=1), np.ones(len(at), np.int64)


def counted(docs: DataFrame, least: int, parts: int, words: KeyFilter, pairs: KeyFilter | None = None) -> DataFrame:
    """`(lang, part, gram, n)` of the phrases that occur `least` times or more."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def sent(lang: str, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        grams, counts = map(np.concatenate, zip(*held))
        part = part_of(grams, parts)
        order = np.argsort(part, kind="stable")
        part, grams, counts = part[order], grams[order], counts[order]
        edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
        for i, j in zip(edges, edges[1:]):
            automaton = CountAutomaton.of(grams[i:j], counts[i:j]).to_bytes()
            yield pa.RecordBatch.from_pydict({"lang": [lang], "part": pa.array([part[i]], pa.int32()), "automaton": pa.array([automaton], pa.binary())})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = shared.value
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size = 0
        for lang, data, _ in chunks(batches, "lang"):
            for grams, counts in _phrases(data, words, pairs):
                if len(grams):
                    held.setdefault(lang, []).append((grams, counts))
                    size += len(grams)
            if size >= HELD:
                for value, found in held.items():
                    yield from sent(value, found)
                held, size = {}, 0
        for value, found in held.items():
            yield from sent(value, found)

    def add_up(key: tuple[pa.Scalar, ...], automata: pa.Table) -> pa.Table:
        total = CountAutomaton.union([CountAutomaton.from_bytes(a.as_py()) for a in automata.column("automaton")])
        grams, n = total.sequences(least)
        sizes = (grams != 0).sum(axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(grams[grams != 0].view(np.int64)))
        lang, part = (pa.repeat(k, len(n)) for k in key)
        return pa.table({"lang": lang, "part": part, "gram": lists, "n": n})

    found = docs.select("lang", "text").mapInArrow(gather, "lang string, part int, automaton binary")
    return found.groupBy("lang", "part").applyInArrow(add_up, GRAMS_DDL)


def part_counts(wanted: DataFrame, frequent: DataFrame) -> DataFrame:
    """`(lang, gram, n)` for wanted grams `(lang, part, gram)`, looked up in the automaton of each range."""

    def rows(lists: pa.Table) -> np.ndarray:
        column = lists.column("gram").combine_chunks()
        sizes = np.diff(column.offsets.to_numpy())
        grams = np.zeros((len(column), LONGEST), np.uint64)
        grams[np.arange(LONGEST) < sizes[:, None]] = column.flatten().to_numpy().view(np.uint64)
        return grams

    def look_up(queries: pa.Table, counts: pa.Table) -> pa.Table:
        automaton = CountAutomaton.of(rows(counts), counts.column("n").to_numpy())
        return pa.table({"lang": queries.column("lang"), "gram": queries.column("gram"), "n": automaton.counts(rows(queries))})

    by = ("lang", "part")
    return wanted.groupBy(*by).cogroup(frequent.groupBy(*by)).applyInArrow(look_up, "lang string, gram array<bigint>, n bigint")


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> tuple[DataFrame, int]:
    """`(lang, part, gram, n)` of all words and phrases that occur `least` times or more, and the number of ranges."""
    parts = 1 + (words.agg(F.sum("n")).first()[0] or 0) // WORDS_PER_RANGE
    usual = words.filter(F.col("n") >= least)
    single = F.array("code")
    singles = usual.select("lang", part_column(single, parts).alias("part"), single.alias("gram"), "n")
    in_words = KeyFilter(usual, "code")
    pairs = stored(counted(docs, least, parts, in_words), "pairs")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("gram").flatten().to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_pydict({"key": pair_keys(codes)[::2].view(np.int64)})

    in_pairs = KeyFilter(pairs.select("gram").mapInArrow(keys, "key bigint"), "key")
    longer = counted(docs, least, parts, in_words, in_pairs)
    return stored(singles.unionByName(pairs).unionByName(longer), "phrases"), parts


def exact(column: str) -> Column:
    """A count as a decimal, whose products do not overflow."""
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The `top` best phrases of each language: `lang, rank, phrase, a, l, r, n, score`.

    `a` counts the phrase, `l` and `r` the two parts of its weakest cut, `n`
    all words of the language. The score is `2,000,000 * a / (l + r)`, rounded
    down. A candidate is dropped if `inside_percent` of its occurrences or more
    may lie inside one longer candidate.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    words = stored(word_counts(docs, WORD_BYTES, "lang"), "words")
    frequent, parts = frequent_phrases(docs, words, least)
    phrases = frequent.filter(F.size("gram") > 1).select("lang", "gram", F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(gram) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(gram, 1, k)").alias("first"), F.expr("slice(gram, k + 1, size(gram) - k)").alias("rest"))
    ends = cuts.select("lang", F.explode(F.array("first", "rest")).alias("gram")).distinct()
    counts = stored(part_counts(ends.withColumn("part", part_column(F.col("gram"), parts)), frequent), "part-counts")
    for end, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("gram").alias(end), F.col("n").alias(name)), ["lang", end])
    score = F.expr("cast(cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + cast(r as decimal(19,0))) as bigint)")
    scored = cuts.groupBy("lang", "gram", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = "flatten(transform(sequence(2, size(gram) - 1), m -> transform(sequence(1, size(gram) - m + 1), i -> slice(gram, i, m))))"
    inner = phrases.filter(F.size("gram") > 2).select("lang", F.explode(F.expr(spans)).alias("gram"), "a")
    longest = inner.groupBy("lang", "gram").agg(F.max("a").alias("inside"))
    alone = scored.join(longest, ["lang", "gram"], "left").filter(
        F.col("inside").isNull() | (exact("inside") * 100 < exact("a") * inside_percent)
    )

    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = alone.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top).select("lang", "gram", "a", "cut")
    best = stored(best, "best")
    spelled = best.select("lang", "gram", F.posexplode("gram").alias("i", "code")).join(words.select("lang", "code", "word"), ["lang", "code"])
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ")
    named = best.join(spelled.groupBy("lang", "gram").agg(phrase.alias("phrase")), ["lang", "gram"])
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = named.join(totals, "lang").withColumn("rank", rank.cast("bigint")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
