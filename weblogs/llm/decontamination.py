"""Benchmark decontamination: find benchmark phrases in a corpus with FM-indexes.

A phrase is a window of 13 consecutive words of a benchmark item, or all of a
shorter item. Each shard of documents is indexed once and searched for all
phrases together; a document word inside any occurrence is a hit, and
adjoining hits merge into spans to remove. A document is contaminated when
hits make up at least 5% of its words.

Words are runs of digits, ASCII letters (A-Z lower-cased) and characters
beyond ASCII. Stretches of words that no item uses cannot hold a phrase and
are left out of the index. Null texts have no words; items without words find
nothing. Repeated item ids count once; an item with a null id hits, but is not
listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weblogs.llm.bytetext import LOWER, SpanHasher, byte_set, runs, texts
from weblogs.llm.fm_index import FMIndex
from weblogs.session import stored

WINDOW = 13
IN_WORD = byte_set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
# Benchmark text searched for in one pass over the documents, and words indexed together.
BLOCK_BYTES = 4 << 20
SHARD_WORDS = 1 << 20

FOUND = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: bigint, end: bigint>>"


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts, ends = runs(IN_WORD[data])
    return starts, ends, SpanHasher(LOWER[data])(starts, ends)


class Phrases:
    """The distinct phrases of a block of benchmark items, as numbers of the block's own words."""

    def __init__(self, ids: list[str | None], column: pa.Array):
        hashes = [_words(data)[2] for data in texts(column)]
        self.vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
        rows, owners = [np.zeros((0, WINDOW), np.int32)], [np.zeros(0, np.int64)]
        for item, words in enumerate(hashes):
            if len(words):
                number = np.searchsorted(self.vocabulary, words).astype(np.int32) + 1
                size = min(WINDOW, len(number))
                windows = np.zeros((len(number) - size + 1, WINDOW), np.int32)
                windows[:, :size] = np.lib.stride_tricks.sliding_window_view(number, size)[:, ::-1]
                rows.append(windows)
                owners.append(np.full(len(windows), item))
        self.backward, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        order = np.argsort(phrase, kind="stable")
        self.owners = np.concatenate(owners)[order]
        self.owner_ends = np.cumsum(np.bincount(phrase, minlength=len(self.backward)))
        self.lengths = np.count_nonzero(self.backward, axis=1)
        self.shortest = int(self.lengths.min(initial=WINDOW))
        self.ids = ids

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1; 0 for words that no item uses."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.int32)


def _search(shard: list[tuple[int, int, np.ndarray]], phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Document number, first words, lengths and phrases of all occurrences, by document.

    `shard` holds stretches of word numbers with their document and place in it.
    """
    if not shard:
        return
    gap = np.zeros(1, np.int32)
    tokens = np.concatenate([x for _, _, words in shard for x in (words, gap)])
    phrase, position = FMIndex(tokens).find(phrases.backward)
    begins = np.cumsum([0] + [len(words) + 1 for _, _, words in shard[:-1]])
    stretch = np.searchsorted(begins, position, side="right") - 1
    docs, places = (np.array([x[i] for x in shard]) for i in (0, 1))
    order = np.argsort(docs[stretch], kind="stable")
    phrase, doc = phrase[order], docs[stretch][order]
    first = (position - begins[stretch] + places[stretch])[order]
    cuts = np.flatnonzero(np.diff(doc)) + 1
    for own, at, which in zip(np.split(doc, cuts), np.split(first, cuts), np.split(phrase, cuts)):
        if len(own):
            yield int(own[0]), at, phrases.lengths[which], which


def _mark_batch(column: pa.Array, phrases: Phrases, earlier: list | None) -> list[dict]:
    rows, spans, shard, held = [], [], [], 0

    def flush() -> None:
        for doc, first, length, which in _search(shard, phrases):
            change = np.zeros(rows[doc]["n_words"] + 1, np.int32)
            np.add.at(change, first, 1)
            np.add.at(change, first + length, -1)
            begin, end = runs(np.cumsum(change[:-1]) > 0)
            starts, ends = spans[doc]
            rows[doc]["spans"] += [{"start": int(starts[b]), "end": int(ends[e - 1])} for b, e in zip(begin, end)]
            which = np.unique(which)
            items = np.unique(np.concatenate([phrases.owners[phrases.owner_ends[w - 1] if w else 0 : phrases.owner_ends[w]] for w in which]))
            rows[doc]["items"] |= {phrases.ids[i] for i in items.tolist()} - {None}
            spans[doc] = starts, ends
        shard.clear()

    for doc, data in enumerate(texts(column)):
        starts, ends, hashes = _words(data)
        number = phrases.number(hashes)
        rows.append({"n_words": len(starts), "items": set(), "spans": []})
        spans.append((starts, ends))
        for begin, end in zip(*runs(number > 0)):
            if end - begin >= phrases.shortest:
                shard.append((doc, int(begin), number[begin:end]))
                held += end - begin + 1
        if held >= SHARD_WORDS:
            flush()
            held = 0
    flush()
    for doc, row in enumerate(rows):
        if earlier:
            row["items"] |= set(earlier[doc]["items"])
            row["spans"] = _merged(row["spans"] + earlier[doc]["spans"])
        starts = spans[doc][0]
        row["n_hit"] = sum(int(np.searchsorted(starts, s["end"]) - np.searchsorted(starts, s["start"])) for s in row["spans"])
        row["items"] = sorted(row["items"])
    return rows


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark's phrases, in blocks of about `BLOCK_BYTES` of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        yield Phrases(rows.column("item_id").to_pylist(), rows.column("text"))


def with_hits(docs: DataFrame, benchmark: DataFrame, prefix: str = "") -> DataFrame:
    """Add `n_words`, `n_hit`, `items`, `spans` (byte offsets to remove) and `contaminated` to each row of `docs`.

    A benchmark of more than one block takes one pass over the documents per
    block, each adding to what the earlier ones found. `prefix` is put before
    the added names when the table has such columns already.
    """
    added = StructType.fromDDL(FOUND)
    names = [prefix + f.name for f in added]
    for field, name in zip(added.fields, names):
        field.name = name
    schema = StructType(docs.schema.fields + added.fields)
    arrow = {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
    }
    found = docs
    for block in phrase_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def mark(batches: Iterator[pa.RecordBatch], shared=shared, again=found is not docs) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                earlier = [dict(zip(("items", "spans"), x)) for x in zip(*(batch.column(prefix + c).to_pylist() for c in ("items", "spans")))] if again else None
                rows = _mark_batch(batch.column("text"), shared.value, earlier)
                columns = batch.columns[: batch.num_columns - len(names) * again]
                columns += [pa.array([r[c] for r in rows], kind) for c, kind in arrow.items()]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        found = (found if found is docs else stored(found, "hits")).mapInArrow(mark, schema)
    hit, words = F.col(f"`{prefix}n_hit`"), F.col(f"`{prefix}n_words`")
    return found.withColumn(prefix + "contaminated", (hit > 0) & (20 * hit >= words))
