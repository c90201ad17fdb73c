"""Whole texts as byte arrays: words, hashes of spans and shingles, with NumPy.

Spark hands texts to Python in Arrow batches. These helpers view each text
as a `uint8` array of its UTF-8 bytes and work on whole arrays, never on
single characters. White space, digits and ASCII letters are single bytes in
UTF-8, so splitting bytes splits characters correctly. A null text counts as
an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 booleans, true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


NOT_SPACE = ~byte_set(WHITE_SPACE)

# Maps each byte to itself, and A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, size=(2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_INVERSE = tuple(pow(b, -1, 1 << 64) for b in _BASE)
_powers: dict[tuple[int, bool], np.ndarray] = {}


def _power_table(which: int, inverse: bool, n: int) -> np.ndarray:
    """`base ** i` modulo 2**64 for i from 0 to n at least; kept and grown between texts."""
    table = _powers.get((which, inverse))
    if table is None or len(table) <= n:
        size = max(1 << 17, 1 << int(n + 1).bit_length())
        factors = np.full(size, (_INVERSE if inverse else _BASE)[which], dtype=np.uint64)
        factors[0] = 1
        table = _powers[which, inverse] = np.multiply.accumulate(factors)
    return table


_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)
_SHIFTS = np.array([30, 27, 31], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> _SHIFTS[0])
    for factor, shift in zip(_FACTORS, _SHIFTS[1:]):
        x *= factor
        x ^= x >> shift
    return x


class SpanHasher:
    """Hashes any spans of one text in constant time each, equal bytes to equal hashes.

    `which` selects one of two independent functions; together they make 128 bits.
    """

    def __init__(self, data: np.ndarray, which: int = 0):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[which][data] * _power_table(which, False, len(data))[: len(data)], out=self.sums[1:])
        self.inverse = _power_table(which, True, len(data))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of a string column, without copying; null gives no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, values = column.buffers()
    if not len(column):
        return
    ends = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].tolist()
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    for start, end in zip(ends, ends[1:]):
        yield data[start:end]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the maximal runs of true values."""
    padded = np.zeros(len(mask) + 2, dtype=bool)
    padded[1:-1] = mask
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every `n` consecutive words, given the words' hashes; none for fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, n, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + count]
    return mix(total)


def shingle_set(data: np.ndarray, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's `n`-word shingles, A-Z lower-cased, split at white space.

    A text of fewer than `n` words has its whole word sequence as the one
    shingle; a text without words has none.
    """
    starts, ends = runs(NOT_SPACE[data])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    return np.unique(combine(SpanHasher(LOWER[data])(starts, ends), min(n, len(starts))))
