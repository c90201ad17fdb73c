"""Repeated passages: remove every byte covered by a 200-byte string that also starts elsewhere.

Strings are compared by rank, a 128-bit hash of their bytes. Equal ranks mean
equal strings and need no sorting or numbering; Spark brings them together.

Strings are ranked in blocks of neighbouring starts: 100 first, then 10, then
1. Every 200-byte string has an anchor inside, the start of the 16-byte string
with the smallest hash among its first 100 places, and blocks are counted from
there, so equal strings lie at the same place of their blocks. Each block has
two ranks: the inner one covers the bytes that all its strings share, the outer
one all bytes that any of them covers.

* Where the inner rank occurs once, no string of the block occurs again.
* Where both ranks occur again, every string of the block does.
* Only blocks near the ends of a repeat stay open. One example of each is cut
  into smaller blocks, which are ranked in turn.

Texts are UTF-8 bytes, matches never cross documents, and repeats are judged
on the input. Null and short texts lose nothing. Rows are told apart by their
place in the table, so repeated and null ids do no harm.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.bytetext import SpanHasher, mix, runs, texts
from weblogs.session import stored

LENGTH = 200
GRAM = 16
# Starts in a block, level by level. The first is also how far an anchor can lie from a string's start.
WIDTHS = (100, 10, 1)

BLOCKS = {"inner": pa.int64(), "outer": pa.int64(), "row": pa.int64(), "low": pa.int32(), "first": pa.int32(), "last": pa.int32()}
BLOCKS_DDL = "inner bigint, outer bigint, row bigint, low int, first int, last int"


def anchored(data: np.ndarray, width: int = WIDTHS[0]) -> tuple[np.ndarray, ...]:
    """One block per anchor: its lowest possible start, and the first and last start that has this anchor."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - GRAM + 1)
    low = (SpanHasher(data)(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span = 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if rest := width - span:
        low = np.minimum(low[:-rest], low[rest:])
    anchor = (low[: n - LENGTH + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[first] - width + 1, first, np.append(first[1:], len(anchor)) - 1


def divided(low: np.ndarray, first: np.ndarray, last: np.ndarray, width: int, into: int) -> tuple[np.ndarray, ...]:
    """Blocks of `width` starts cut into blocks of `into`, without those that hold no start of their own."""
    lows = low[:, None] + np.arange(0, width, into)
    firsts, lasts = np.maximum(first[:, None], lows), np.minimum(last[:, None], lows + into - 1)
    some = firsts <= lasts
    return lows[some], firsts[some], lasts[some]


def ranked(data: np.ndarray, low: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The inner and outer rank of blocks; the outer one also tells where the text's limits cut a block."""
    start, end = np.maximum(low, 0), np.minimum(low + width - 1 + LENGTH, len(data))
    return SpanHasher(data)(low + width - 1, low + LENGTH), SpanHasher(data, 1)(start, end) + mix((start - low).astype(np.uint64))


def _batch(found: list[list[np.ndarray]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)]
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(kind) for c, kind in zip(columns, BLOCKS.values())]
    return pa.RecordBatch.from_arrays(arrays, names=list(BLOCKS))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array([zlib.compress(data, 1) for data in texts(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), packed], names=["doc_id", "row", "packed"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(zlib.decompress(x.as_py()), np.uint8) for x in batch.column("packed"))


def _places(batch: pa.RecordBatch, *names: str) -> Iterator[list[np.ndarray]]:
    """Per row, the named fields of its list of places; nothing for a null list."""
    for places in batch.column("places"):
        yield [places.values.field(name).to_numpy().astype(np.int64) if places.is_valid else np.zeros(0, np.int64) for name in names]


def _blocks(level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ranks the blocks of a level: all anchors' blocks at first, then parts of the blocks still open."""
    width = WIDTHS[level]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            places = _places(batch, "low", "first", "last") if level else repeat(None)
            for row, data, place in zip(batch.column("row").to_pylist(), _unpacked(batch), places):
                low, first, last = divided(*place, WIDTHS[level - 1], width) if level else anchored(data)
                found.append([*ranked(data, low, width), np.full(len(low), row), low, first, last])
                held += len(low)
                if held > 1 << 16:
                    yield _batch(found)
                    found, held = [], 0
            if found:
                yield _batch(found)

    return run


def judged(blocks: DataFrame) -> DataFrame:
    """`(row, low, first, last, again, open)` of the blocks whose inner rank occurs more than once."""
    shared = blocks.groupBy("inner").agg(F.count("*").alias("n")).filter("n > 1").select("inner")
    left = stored(blocks.join(shared.hint("merge"), "inner"), "blocks")
    place = F.struct("row", "low")
    alike = left.groupBy("inner", "outer").agg(F.count("*").alias("n"), F.min(place).alias("example"))
    mixed = alike.groupBy("inner").agg((F.count("*") > 1).alias("mixed"))
    found = left.join(alike.join(mixed, "inner").hint("merge"), ["inner", "outer"])
    again, is_open = F.col("n") > 1, F.col("mixed") & (F.col("example") == place)
    return stored(found.select("row", "low", "first", "last", again.alias("again"), is_open.alias("open")).filter("again or open"), "judged")


def repeated_starts(packed: DataFrame) -> DataFrame:
    """`(row, first, last)`: ranges of places where a repeated 200-byte string starts."""
    found = [judged(packed.select("row", "packed").mapInArrow(_blocks(0), BLOCKS_DDL))]
    for level in range(1, len(WIDTHS)):
        places = found[-1].filter("open").groupBy("row").agg(F.collect_list(F.struct("low", "first", "last")).alias("places"))
        texts_left = packed.join(places.hint("merge"), "row").select("row", "packed", "places")
        found.append(judged(stored(texts_left.mapInArrow(_blocks(level), BLOCKS_DDL), "ranks")))
    return reduce(DataFrame.unionByName, [f.filter("again").select("row", "first", "last") for f in found])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: `doc_id, n_bytes, spans` (removed byte ranges) and `kept`, the bytes that stay."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    packed = stored(rows.mapInArrow(_pack, f"doc_id {kind}, row bigint, packed binary"), "packed")
    places = repeated_starts(packed).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for data, (first, last) in zip(_unpacked(batch), _places(batch, "first", "last")):
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, first, 1)
                np.add.at(change, last + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes.append(len(data))
                spans.append([{"start": s, "end": e} for s, e in zip(*(x.tolist() for x in runs(gone)))])
                kept.append(data[~gone].tobytes())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    joined = packed.join(places.hint("merge"), "row", "left").select("doc_id", "packed", "places")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")
