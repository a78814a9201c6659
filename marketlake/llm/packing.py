"""Packing documents into training sequences of fixed length with little padding.

Each task encodes its own documents and packs them in groups of a few thousand sequences, so
no text or token moves between machines. A document longer than a sequence is cut into full
sequences first. The remainders are placed by falling length, each into the open sequence with
the least room that still fits; a tree over the possible amounts of room finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketlake.llm.tokens import encoder

GROUP_TOKENS = 1 << 22
SPLICED_CHARACTERS = 1 << 20  # remembered words encode a text faster than chunks with offsets do
COLUMNS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


class RoomTree:
    """Open sequences by their room; a node tells whether any leaf below it has one."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]
        self.some = [False] * (2 * self.leaves)

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.some[node]:
            self.some[node] = True
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """The sequence with the least room of at least `least`, and that room."""
        node = least + self.leaves
        while not self.some[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.some[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.some[node] = False
            while node > 1 and not (self.some[node] or self.some[node ^ 1]):
                node >>= 1
                self.some[node] = False
        return sequence, room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, longest first, and the number of sequences."""
    sequences, offsets, count, tree = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0, RoomTree(size)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length) if length < size else None
        if not found:
            found, count = (count, size), count + 1
        sequences[i], offsets[i] = found[0], size - found[1]
        if found[1] > length:
            tree.add(found[1] - length, found[0])
    return sequences, offsets, count


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: `doc_id`, its `start` among the document's tokens, `length`, the
    `ids` (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id` and `offset` there.

    Every document ends with `end_id`; a null text is that id alone. Repeated rows are packed
    each. Only `doc_id` and `text` are read, so other columns cannot clash. Sequence ids are
    unique over all tasks; the free end of a sequence is the caller's to pad.
    """
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, base = encoder(tokenizer, SPLICED_CHARACTERS), TaskContext.get().partitionId() << 33
        docs_of: list[pa.Array] = []
        ids: list[bytes] = []
        waiting = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal base, waiting
            totals = np.array([len(own) // 4 for own in ids], np.int64)
            pieces = -(-totals // size)
            row = np.repeat(np.arange(len(ids)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(totals[row] - start, size)
            sequence, offset, count = best_fit(length, size)
            cut = [ids[r][4 * a : 4 * (a + n)] for r, a, n in zip(row.tolist(), start.tolist(), length.tolist())]
            arrays = [pa.concat_arrays(docs_of).take(pa.array(row)), pa.array(start), pa.array(length), pa.array(cut, pa.binary()), pa.array(totals[row]), pa.array(sequence + base), pa.array(offset)]
            base += count
            docs_of.clear(), ids.clear()
            waiting = 0
            whole = pa.RecordBatch.from_arrays(arrays, ["doc_id", *COLUMNS])
            yield from (whole.slice(at, 4096) for at in range(0, len(row), 4096))

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                texts = [text or "" for text in batch.column("text").slice(at, 256).to_pylist()]
                new = [found + end for found in own.encode_all(texts)]
                docs_of.append(batch.column("doc_id").slice(at, 256))
                ids += new
                waiting += sum(map(len, new)) // 4
                if waiting >= GROUP_TOKENS:
                    yield from placed()
        if ids:
            yield from placed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(packed, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
