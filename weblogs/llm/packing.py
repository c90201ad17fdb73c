"""Token ids of whole texts, packed into rows of one length for training.

Each text is tokenized and closed with an end token. Texts longer than a row
are split into full rows and a remainder, losing nothing; the pieces are then
packed best-fit decreasing: longest first, each into the row with the least
room that still holds it. A segment tree over the amounts of free room finds
that row. Packing runs inside each task over a bounded number of tokens, so no
text is moved between machines.

A packed row is binary, ready for `numpy.frombuffer`: the ids, filled up with
the end token, and the positions, which restart at 0 with each segment. Ids take
16 bits each, or 32 if the vocabulary needs them (`id_type`). `cu_seqlens` holds the segments' limits, from 0, and `doc_ids` and
`parts` say which piece of which document each segment is. Null and empty
texts have no tokens and appear in no row. Repeated rows are packed like others;
of rows with equal room, the one changed last is filled first.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

ROW_TOKENS = 2048
# Tokens packed together by one task.
PACK_TOKENS = 1 << 22

# How the vocabulary's own training split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What `\s` means there.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = 10_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base64 tokens and their ranks, one pair per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def id_type(ranks: dict[bytes, int]) -> np.dtype:
    """The smallest type that holds all ids, with the end token after the last."""
    return np.dtype("u2" if max(ranks.values()) < 0xFFFF else "u4")


def encoded(encoding: tiktoken.Encoding, text: str, long_run: int = LONG_RUN) -> list[int]:
    """The ids of a text that may hold white space of any length.

    The split pattern gives up on very long white space. Such a run is one
    piece, but for its last character if text follows, and is encoded directly.
    """
    ids, at = [], 0
    for run in re.finditer(f"[{WHITE_SPACE}]{{{long_run},}}", text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


class FreeRoom:
    """Rows by their free room, in a segment tree that counts them."""

    def __init__(self, most: int):
        self.width = 1 << most.bit_length()
        self.count = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(self.width)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.width
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least `size`, and that room."""
        node = size + self.width
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.width
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: list[int], most: int) -> list[list[int]]:
    """Pack pieces of up to `most` tokens; returns the pieces of each row."""
    rows: list[list[int]] = []
    room = FreeRoom(most)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = room.take(sizes[piece])
        if found is None:
            rows.append([])
            found = len(rows) - 1, most
        rows[found[0]].append(piece)
        if found[1] > sizes[piece]:
            room.add(found[0], found[1] - sizes[piece])
    return rows


def packed(docs: DataFrame, ranks: dict[bytes, int], row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Packed rows of the documents' tokens: `ids, positions, cu_seqlens, doc_ids, parts`."""
    kind_of_id = id_type(ranks)
    width = kind_of_id.itemsize
    end = np.array([max(ranks.values()) + 1], dtype=kind_of_id).tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    steps = np.arange(row_tokens, dtype="u2" if row_tokens <= 1 << 16 else "u4")

    def pack(pieces: list[tuple[object, int, bytes]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        rows = best_fit([len(p[2]) // width for p in pieces], row_tokens)
        for start in range(0, len(rows), 512):
            out = []
            for row in rows[start : start + 512]:
                parts = [pieces[i] for i in row]
                lengths = [len(p[2]) // width for p in parts]
                rest = row_tokens - sum(lengths)
                ids = b"".join(p[2] for p in parts) + end * rest
                positions = b"".join(steps[:n].tobytes() for n in (*lengths, rest))
                out.append((ids, positions, np.cumsum([0, *lengths]).tolist(), [p[0] for p in parts], [p[1] for p in parts]))
            kinds = pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(kind), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, k) for values, k in zip(zip(*out), kinds)], names=["ids", "positions", "cu_seqlens", "doc_ids", "parts"]
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        pieces, held, kind = [], 0, pa.null()
        for batch in batches:
            kind = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if not (text := text.as_py()):
                    continue
                ids = np.array(encoded(encoding, text), dtype=kind_of_id).tobytes() + end
                pieces += [(doc_id, i, ids[at : at + width * row_tokens]) for i, at in enumerate(range(0, len(ids), width * row_tokens))]
                held += len(ids) // width
                if held >= PACK_TOKENS:
                    yield from pack(pieces, kind)
                    pieces, held = [], 0
        if pieces:
            yield from pack(pieces, kind)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"ids binary, positions binary, cu_seqlens array<int>, doc_ids array<{doc_id}>, parts array<int>"
    )
