"""Words of many texts at once, as 64-bit codes, and how often each word occurs.

Texts are joined into chunks of a few megabytes, so that NumPy's cost per call
is shared by thousands of words and memory does not depend on how many texts a
batch holds. Equal words have equal codes in every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblogs.llm.bytetext import LOWER, NOT_SPACE, SpanHasher, byte_set, runs, texts

# Never part of UTF-8, so it can stand between texts.
GAP = 0xFF
CHUNK = 2 << 20
# Longer words are hashed one by one: sums of powers modulo 2**64 collide on crafted words of 1,024 letters.
LONG_WORD = 512

WORD_BYTES = NOT_SPACE & ~byte_set(bytes([GAP]))


def chunks(batches: Iterator[pa.RecordBatch], key: str | None = None) -> Iterator[tuple[str | None, np.ndarray, int]]:
    """Texts joined by `GAP`, those of one value of column `key` together, with the number of texts."""
    held: dict[str | None, list[np.ndarray]] = {}
    size = 0

    def joined() -> Iterator[tuple[str | None, np.ndarray, int]]:
        for value, parts in held.items():
            yield value, np.frombuffer(bytes([GAP]).join(parts), np.uint8), len(parts)

    for batch in batches:
        values = batch.column(key).to_pylist() if key else [None] * len(batch)
        for value, data in zip(values, texts(batch.column("text"))):
            held.setdefault(value, []).append(data)
            size += len(data)
            if size >= CHUNK:
                yield from joined()
                held, size = {}, 0
    yield from joined()


def slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
    """The rows of a batch in runs of up to `CHUNK` bytes, each with its texts joined by `GAP`."""
    held: list[np.ndarray] = []
    first = size = 0
    for i, data in enumerate(texts(batch.column("text")), 1):
        held.append(data)
        size += len(data)
        if size >= CHUNK or i == len(batch):
            yield slice(first, i), np.frombuffer(bytes([GAP]).join(held), np.uint8)
            held, first, size = [], i, 0


def word_codes(low: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for each word of a text whose A-Z are lower-case already; never 0."""
    codes = SpanHasher(low)(starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        codes[i] = int.from_bytes(hashlib.blake2b(low[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return np.maximum(codes, np.uint64(1))


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans as an array of strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]).cast(pa.string())


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs, or the sum of its counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def word_counts(docs: DataFrame, word_bytes: np.ndarray = WORD_BYTES, key: str | None = None) -> DataFrame:
    """`([key,] word, code, n)`: how often each word occurs, A-Z lower-cased; for each value of column `key` if one is given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, data, _ in chunks(batches, key):
            low = LOWER[data]
            starts, ends = runs(word_bytes[low])
            codes, first, n = np.unique(word_codes(low, starts, ends), return_index=True, return_counts=True)
            columns = [cut_out(low, starts[first], ends[first]), pa.array(codes.view(np.int64)), pa.array(n, pa.int64())]
            if key:
                columns.insert(0, pa.array([value] * len(codes), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "n"])

    names = [key, "word", "code"] if key else ["word", "code"]
    ddl = ", ".join(f"{n} {'bigint' if n == 'code' else 'string'}" for n in names)
    found = docs.select("text", *names[:-2]).mapInArrow(count, f"{ddl}, n bigint")
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


class KeyFilter:
    """Tells which 64-bit keys may be in a set, from a table of fixed size.

    It never rejects a member. On a set that outgrows the table it lets more
    and more others pass, which costs time and changes no result.
    """

    BITS = 25

    def __init__(self, keys: DataFrame, column: str):
        place = keys.select(F.shiftrightunsigned(column, 64 - self.BITS).alias("place"))
        cells = place.selectExpr("cast(place div 64 as int) as cell", "shiftleft(1L, cast(place % 64 as int)) as bit")
        found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.table = np.zeros(1 << (self.BITS - 6), np.uint64)
        self.table[found.column("cell").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - self.BITS)
        return (self.table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0

