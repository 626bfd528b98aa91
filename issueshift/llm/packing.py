"""Packing of tokenized documents into training windows of one length.

Best-fit decreasing: documents longer than a window are first cut into full windows; what is
left of each is placed, longest first, into the open window with the least room that still holds
it.  A segment tree over the room left finds that window in a fixed number of steps.

Each task packs the documents that it reads, a bounded number of tokens at a time, so nothing is
shuffled, and a lost task packs the same documents again into the same windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import json_encoder

#: Sequence numbers of one task; task t starts at t times this.
SEQUENCES_PER_TASK = 1 << 40


class OpenWindows:
    """Open windows by the room that they have left."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._size)  # node i covers nodes 2i and 2i + 1
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, value: int) -> None:
        node = room + self._size
        self._any[node] = value
        while node > 1:
            node >>= 1
            self._any[node] = self._any[2 * node] | self._any[2 * node + 1]

    def add(self, window: int, room: int) -> None:
        if not self._by_room[room]:
            self._mark(room, 1)
        self._by_room[room].append(window)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (window, room) with the least room of at least ``length``."""
        node = length + self._size
        while not self._any[node]:
            while node & 1:  # go up until there is a right neighbour
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self._size:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        room = node - self._size
        window = self._by_room[room].pop()
        if not self._by_room[room]:
            self._mark(room, 0)
        return window, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of every piece (none longer than ``capacity``), and how many windows."""
    window, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_windows, used = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_windows.take(length)
        if found is None:
            found, used = (used, capacity), used + 1
        window[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            open_windows.add(found[0], found[1] - length)
    return window, offset, used


def pack_documents(documents: DataFrame, tokenizer: bytes, window: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", tokens_at_once: int = 1 << 22) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them into windows.

    One row per piece: ``id_col``, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (its
    place there; the pieces of a sequence leave no gap).  Null and empty texts are packed as their
    end id alone; repeated rows are packed each.  Other columns are not read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        for batch in batches:
            for row, ids, bounds in json_encoder(tokenizer).encode(batch["_text"]):
                held.append((batch["_id"].slice(row, len(bounds) - 1), *_with_end(ids, bounds, end_id)))
                if sum(len(x[1]) for x in held) >= tokens_at_once:
                    (out, next_sequence), held = _packed(held, window, next_sequence), []
                    yield from out
        if held:
            out, held = _packed(held, window, next_sequence)[0], []
            yield from out

    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("_id", id_col)


def _with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


def _packed(held: list, window: int, first_sequence: int) -> tuple[Iterator[pa.RecordBatch], int]:
    """The pieces of the texts held, in batches made as they are read, and the next sequence number."""
    keys = pa.concat_arrays([k for k, _, _ in held])
    ids = np.concatenate([i for _, i, _ in held])
    shift = np.cumsum([0, *(len(i) for _, i, _ in held[:-1])])
    starts = np.concatenate([b[:-1] + s for (_, _, b), s in zip(held, shift)])
    tokens = np.diff(np.append(starts, len(ids)))
    pieces = -(-tokens // window)  # every document has an end id, so one at least
    doc = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    length = np.minimum(tokens[doc] - start, window)
    sequence, offset, used = best_fit_decreasing(length, window)

    def batches() -> Iterator[pa.RecordBatch]:
        for a in range(0, len(doc), 1024):  # bounds the size of a batch
            part = slice(a, a + 1024)
            d, s, n = doc[part], start[part], length[part]
            take = np.repeat(starts[d] + s - (np.cumsum(n) - n), n) + np.arange(n.sum())
            ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32) * 4
            values = pa.Array.from_buffers(pa.binary(), len(d), [
                None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids[take], dtype="<u4"))])
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(d)), pa.array(s), pa.array(n), values, pa.array(tokens[d]),
                 pa.array(first_sequence + sequence[part]), pa.array(offset[part])],
                ["_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return batches(), first_sequence + used
