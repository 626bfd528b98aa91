"""Removal of passages that repeat across documents.

A window of consecutive words is a repeat if the same words also start earlier in the corpus.
Counting every window exactly would shuffle the corpus several times over, so a count-min sketch
goes first.  Each task counts anchors: the shorter word run with the smallest hash in a window
stands for it, and equal windows have equal anchors, so an anchor is never counted less often than
a window that it stands for.  The tasks' sketches are merged slice by slice.  The sketch can only
overestimate; windows that it estimates at one are unique for certain.  A second pass groups the
others exactly by the fingerprint of all their words.

The sketch has a fixed size.  On a larger corpus it passes more windows on to the exact grouping,
which costs time but never a repeat; ``cells_log2`` sets the trade.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .joins import lookup
from .words import Words, distinct, mix, words

#: Words in an anchor, at most.
ANCHOR_WORDS = 8
#: Rows of the sketch, each with a hash of its own.
ROWS = 2
SLICE_LOG2 = 20


def _sliding(values: np.ndarray, width: int, combine, fill: int) -> np.ndarray:
    """``combine`` over values i .. i + width - 1, for every i; ``fill`` beyond the end."""
    out, span = values, 1
    while span < width:
        step = min(span, width - span)
        out, span = combine(out, np.concatenate([out[step:], np.full(min(step, len(out)), fill, dtype=out.dtype)])), span + step
    return out


def window_anchors(run: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first word, fingerprint, anchor) of each window of ``size`` words, and all anchors of the
    run: one entry per place in the text that is the anchor of a window."""
    short = min(ANCHOR_WORDS, size)
    first, codes = run.windows(size)
    at, parts = run.windows(short)
    top = np.iinfo(np.uint64).max
    dense = np.full(len(run.code), top, dtype=np.uint64)
    dense[at] = parts
    reach = size - short + 1
    least = _sliding(dense, reach, np.minimum, top)
    chosen = np.zeros_like(dense)
    chosen[first] = least[first]
    # A place is an anchor if a window that covers it has its value as the least.
    best = _sliding(chosen[::-1], reach, np.maximum, 0)[::-1]
    return first, codes, least[first], dense[(best == dense) & (dense != top)]


def _cells(anchors: np.ndarray, row: int, cells_log2: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row + 1)) >> np.uint64(64 - cells_log2)).astype(np.int64)


def repeated_cells(texts: DataFrame, size: int, cells_log2: int) -> list[np.ndarray]:
    """Per sketch row, a bitmap of the cells that were counted twice or more."""
    slice_log2 = min(SLICE_LOG2, cells_log2)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_anchors(run, size)[3] for run in words(batch["_text"])]
            for row in range(ROWS):
                cells = np.sort(_cells(np.concatenate(found) if found else np.zeros(0, np.uint64), row, cells_log2))
                twice = np.concatenate([[False, False], cells[2:] == cells[:-2]])[:len(cells)]
                cells = cells[~twice]  # a count of two says all
                slices = cells >> slice_log2
                edges = np.flatnonzero(np.diff(slices, prepend=-1))
                inside = (cells & ((1 << slice_log2) - 1)).astype("<u4")
                parts = [p.tobytes() for p in np.split(inside, edges[1:])] if len(cells) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(parts), row, np.int32)), pa.array(slices[edges].astype(np.int32)), pa.array(parts, pa.binary())],
                    ["row", "slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, key = np.zeros(1 << slice_log2, dtype=np.uint8), None
        for batch in batches:
            key = key or (batch["row"][0].as_py(), batch["slice"][0].as_py())
            for part in batch["cells"]:
                cells, n = np.unique(np.frombuffer(part.as_py(), dtype="<u4"), return_counts=True)
                counts[cells] = np.minimum(counts[cells] + n, 2)
        yield pa.RecordBatch.from_pydict({"row": pa.array([key[0]], pa.int32()), "slice": pa.array([key[1]], pa.int32()),
                                          "bits": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    merged = (texts.select("_text").mapInArrow(sketch, "row int, slice int, cells binary")
              .groupBy("row", "slice").applyInArrow(merge, "row int, slice int, bits binary"))
    out = [np.zeros((1 << cells_log2) // 8, dtype=np.uint8) for _ in range(ROWS)]
    width = (1 << slice_log2) // 8
    for row, number, bits in merged.toLocalIterator():  # as large as the sketch, whatever the corpus
        out[row][number * width:(number + 1) * width] = np.frombuffer(bits, dtype=np.uint8)
    return out


def repeated_windows(texts: DataFrame, size: int, cells_log2: int) -> DataFrame:
    """(``_id``, ``_at``, ``_n``): ``_n`` windows in a row, the first at word ``_at``, whose words all
    also start earlier."""
    bitmaps = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts, size, cells_log2))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["_id"].to_numpy()
            for run in words(batch["_text"]):
                first, codes, anchors, _ = window_anchors(run, size)
                maybe = np.ones(len(first), dtype=bool)
                for row, bits in enumerate(bitmaps.value):
                    cell = _cells(anchors, row, cells_log2)
                    maybe &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                first, codes = first[maybe], codes[maybe]
                text = np.searchsorted(run.bounds, first, side="right") - 1
                doc, at = ids[run.first_text + text], first - run.bounds[text]
                # Of equal windows met here only the first can be the first of all.  It is grouped
                # with those of other tasks; the others are repeats already and travel as runs.
                order = np.lexsort((at, doc, codes))
                begins = np.diff(codes[order], prepend=~codes[order[:1]]) != 0
                lead = order[np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))]
                known = np.zeros(len(order), dtype=bool)
                known[order] = (doc[order] != doc[lead]) | (at[order] != at[lead])
                sure, open_ = np.flatnonzero(known), np.flatnonzero(~known)
                heads = np.flatnonzero(np.diff(first[sure], prepend=-2) != 1) if len(sure) else sure
                heads = np.union1d(heads, np.flatnonzero(np.diff(text[sure], prepend=-1))) if len(sure) else sure
                rows = np.concatenate([open_, sure[heads]])
                count = np.concatenate([np.ones(len(open_), np.int64), np.diff(np.append(heads, len(sure)))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[rows].view(np.int64)), pa.array(np.arange(len(rows)) >= len(open_)),
                     pa.array(doc[rows]), pa.array(at[rows].astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["_window", "_known", "_id", "_at", "_n"])

    found = texts.mapInArrow(candidates, "_window long, _known boolean, _id long, _at int, _n int")
    # A known run needs no group; a key of its own spreads it.
    group = Window.partitionBy("_known", F.when(F.col("_known"), F.xxhash64("_id", "_at")).otherwise(F.col("_window")))
    return (found.withColumn("_rank", F.rank().over(group.orderBy("_id", "_at")))
            .filter("_known or _rank > 1").select("_id", "_at", "_n"))


def _covered(size: int):
    """Per document: where runs of repeated words begin and end."""
    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for found in batch["_found"]:
                at, n = (found.values.field(k).to_numpy() for k in ("_at", "_n"))
                order = np.argsort(at, kind="stable")
                at, end = at[order], np.maximum.accumulate((at + n + size - 1)[order])
                apart = np.flatnonzero(at[1:] > end[:-1])
                begins.append(at[np.concatenate([[0], apart + 1])])
                ends.append(end[np.concatenate([apart, [len(at) - 1]])])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(begins, kind), pa.array(ends, kind)], ["_id", "_from", "_to"])
    return run_batches


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their covered words; a kept word keeps the white space after it."""
    for batch in batches:
        spans = []
        for name in ("_from", "_to"):
            lists = batch[name]
            spans.append((np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]), lists.flatten().to_numpy()))
        for run in words(batch["_text"]):
            texts = slice(run.first_text, run.first_text + run.n_texts)
            turns = np.zeros(len(run.code) + 1, dtype=np.int64)
            for (bounds, values), by in zip(spans, (1, -1)):
                n = np.diff(bounds)[texts]
                at = values[bounds[texts.start]:bounds[texts.stop]]
                np.add.at(turns, np.repeat(run.bounds[:-1], n) + at, by)
            gone = np.cumsum(turns[:-1]) > 0
            starts = run.start.copy()
            filled = np.diff(run.bounds) > 0
            starts[run.bounds[:-1][filled]] = run.text_bounds[:-1][filled]  # white space before the first word
            edges = distinct(np.concatenate([run.text_bounds, starts]))
            dropped = np.zeros(len(edges), dtype=bool)
            dropped[np.searchsorted(edges, starts[gone])] = True
            keep = np.repeat(~dropped[:-1], np.diff(edges))
            offsets = np.concatenate([[0], np.cumsum(keep)])[run.text_bounds].astype(np.int64)
            text = pa.Array.from_buffers(pa.large_string(), run.n_texts, [
                None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(run.data[keep]))])
            missing = batch["_text"].slice(run.first_text, run.n_texts).is_null()
            sums = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [batch["_row"].slice(run.first_text, run.n_texts),
                 pc.if_else(missing, pa.scalar(None, pa.string()), text.cast(pa.string())),
                 pa.array(np.diff(run.bounds)), pa.array(np.diff(sums[run.bounds]))], ["_row", "_text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, window_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   cells_log2: int = 27) -> DataFrame:
    """Cut every word that lies in a window of ``window_words`` words which also starts earlier.

    Earlier means a smaller ``id_col``, or the same document and an earlier word; windows are judged
    on the texts as given.  Returns the documents with all their columns, ``text_col`` without the
    repeated words, and ``n_words`` (before) and ``n_removed``; input columns of these two names are
    replaced.  Null texts stay null.  Rows that repeat an id are one document: they are not repeats
    of each other.  Texts of rows without an id are neither cut nor compared.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).filter("_id is not null")
    repeats = repeated_windows(texts, window_words, cells_log2)
    covered = materialize(repeats.groupBy("_id").agg(F.collect_list(F.struct("_at", "_n")).alias("_found"))
                          .mapInArrow(_covered(window_words), "_id long, _from array<int>, _to array<int>"))
    others = [c for c in documents.columns if c not in (text_col, "n_words", "n_removed")]
    rows = documents.select(F.struct(*others).alias("_row"), F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    schema = (T.StructType().add("_row", rows.schema["_row"].dataType).add("_text", "string")
              .add("n_words", "long").add("n_removed", "long"))
    cut = lookup(rows, covered, "_id", "left").select("_row", "_text", "_from", "_to").mapInArrow(_cut, schema)
    order = [F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c)
             for c in documents.columns if c not in ("n_words", "n_removed")]
    return cut.select(*order, "n_words", "n_removed")
