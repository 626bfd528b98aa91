"""Token ids as compressed binary files, and their reader.

File format (all numbers little-endian).  A file holds the ids of whole documents in ascending
order of their key, cut into blocks of ``BLOCK`` ids:

    magic ``PFOR1`` and 3 zero bytes; uint64 number of ids; uint64 number of documents
    per document: int64 key, uint32 number of ids
    per block: uint64 byte position of its data, counted from the end of this index;
               uint32 minimum; uint16 number of exceptions; uint8 width; one zero byte
    per block: ids minus the minimum, packed at the block's width;
               then per exception: uint16 place in the block, uint32 id minus the minimum

The width holds nine tenths of a block's ids; larger ones are exceptions and stand as zero among
the packed ids.  The positions let a reader open any block alone.  File names are in key order
and end in the number of ids, so where a file starts in the whole is known from a listing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import json_encoder
from .packing import _with_end
from .words import CHUNK_BYTES

MAGIC = b"PFOR1\0\0\0"
BLOCK = 1024
PERCENTILE = 90

_DOC = np.dtype([("key", "<i8"), ("n", "<u4")])
_INDEX = np.dtype([("at", "<u8"), ("low", "<u4"), ("exceptions", "<u2"), ("width", "u1"), ("zero", "u1")])
_EXCEPTION = np.dtype([("place", "<u2"), ("value", "<u4")])


def write_blocks(keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """One file: documents ``keys`` with ``counts`` ids each, which ``ids`` holds in order."""
    docs = np.zeros(len(keys), dtype=_DOC)
    docs["key"], docs["n"] = keys, counts
    n_blocks = -(-len(ids) // BLOCK)
    full = np.zeros((n_blocks, BLOCK), dtype=np.uint32)
    full.reshape(-1)[:len(ids)] = ids
    full.reshape(-1)[len(ids):] = ids[-1] if len(ids) else 0
    index = np.zeros(n_blocks, dtype=_INDEX)
    index["low"] = full.min(axis=1) if n_blocks else 0
    rest = full - index["low"][:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)  # 0 for 0, else floor(log2) + 1
    width = np.partition(bits, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100] if n_blocks else bits[:, 0]
    large = bits > width[:, None]
    index["width"], index["exceptions"] = width, large.sum(axis=1)
    sizes = width.astype(np.int64) * (BLOCK // 8) + index["exceptions"] * _EXCEPTION.itemsize
    index["at"] = np.cumsum(sizes) - sizes
    body = np.zeros(int(sizes.sum()), dtype=np.uint8)
    block, place = np.nonzero(large)
    found = np.zeros(len(block), dtype=_EXCEPTION)
    found["place"], found["value"] = place, rest[block, place]
    rest[large] = 0
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        for some in np.array_split(own, -(-len(own) // 1024)):
            columns = np.unpackbits(rest[some].astype(">u4").view(np.uint8).reshape(len(some), BLOCK, 4), axis=2)
            packed = np.packbits(columns[:, :, 32 - w:].reshape(len(some), -1), axis=1)
            body[index["at"][some].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    raw = found.view(np.uint8).reshape(len(found), _EXCEPTION.itemsize)
    count = index["exceptions"].astype(np.int64)
    first = np.cumsum(count) - count
    at = (index["at"].astype(np.int64) + width.astype(np.int64) * (BLOCK // 8))[block] \
        + (np.arange(len(block)) - first[block]) * _EXCEPTION.itemsize
    body[at[:, None] + np.arange(_EXCEPTION.itemsize)] = raw
    head = np.array([len(ids), len(keys)], dtype="<u8")
    return b"".join([MAGIC, head.tobytes(), docs.tobytes(), index.tobytes(), body.tobytes()])


def read_blocks(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, id counts and ids of one file."""
    if data[:len(MAGIC)] != MAGIC:
        raise ValueError("not a token file")
    n_ids, n_docs = np.frombuffer(data, dtype="<u8", count=2, offset=8).tolist()
    docs = np.frombuffer(data, dtype=_DOC, count=n_docs, offset=24)
    n_blocks = -(-n_ids // BLOCK)
    index = np.frombuffer(data, dtype=_INDEX, count=n_blocks, offset=24 + docs.nbytes)
    body = np.frombuffer(data, dtype=np.uint8, offset=24 + docs.nbytes + index.nbytes)
    out = np.zeros((n_blocks, BLOCK), dtype=np.uint32)
    at = index["at"].astype(np.int64)
    for w in np.unique(index["width"][index["width"] > 0]).tolist():
        own = np.flatnonzero(index["width"] == w)
        for some in np.array_split(own, -(-len(own) // 1024)):
            packed = body[at[some][:, None] + np.arange(w * BLOCK // 8)]
            columns = np.zeros((len(some), BLOCK, 32), dtype=np.uint8)
            columns[:, :, 32 - w:] = np.unpackbits(packed, axis=1).reshape(len(some), BLOCK, w)
            out[some] = np.packbits(columns, axis=2).reshape(len(some), -1).view(">u4")
    count = index["exceptions"].astype(np.int64)
    block = np.repeat(np.arange(n_blocks), count)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    begin = (at + index["width"].astype(np.int64) * (BLOCK // 8))[block] + nth * _EXCEPTION.itemsize
    found = np.ascontiguousarray(body[begin[:, None] + np.arange(_EXCEPTION.itemsize)]).view(_EXCEPTION).reshape(-1)
    out[block, found["place"]] = found["value"]
    return docs["key"], docs["n"].astype(np.int64), (out + index["low"][:, None]).reshape(-1)[:n_ids]


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if re.match(r"[A-Za-z][\w+.-]*:/", folder) else f"file://{folder}")


def write_token_files(documents: DataFrame, folder: str, tokenizer: bytes, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", ids_per_file: int = 1 << 23) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and write them in ascending key order.

    ``folder`` must be one that every executor reaches.  Documents are range-partitioned on
    their key; each task writes its files under temporary names and renames them when they are
    whole, so a repeated task replaces a file with the same content.  Returns one row per file:
    ``path``, ``first_key``, ``n_documents``, ``n_ids``.  Null and empty texts are written as
    their end id alone, repeated rows each.  A null key is refused.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        task, written, held = TaskContext.get().partitionId(), 0, []

        def flush() -> pa.RecordBatch:
            keys, counts, ids = (np.concatenate(x) for x in zip(*held))
            path = f"{base}/part-{task:09d}-{written:06d}-{len(ids)}.tokens"
            part = f"{path}.{uuid.uuid4().hex}.part"
            with system.open_output_stream(part) as out:
                out.write(write_blocks(keys, counts, ids))
            system.move(part, path)
            return pa.RecordBatch.from_pydict({"path": [path], "first_key": [int(keys[0])],
                                               "n_documents": [len(keys)], "n_ids": [len(ids)]})

        for batch in batches:
            keys = batch["_key"].to_numpy(zero_copy_only=False)
            for row, ids, bounds in json_encoder(tokenizer).encode(batch["_text"], min(CHUNK_BYTES, ids_per_file)):
                ids, bounds = _with_end(ids, bounds, end_id)
                held.append((keys[row:row + len(bounds) - 1], np.diff(bounds), ids))
                if sum(len(x[2]) for x in held) >= ids_per_file:
                    yield flush()
                    written, held = written + 1, []
        if held:
            yield flush()

    rows = documents.select(F.coalesce(F.col(id_col).cast("long"), F.raise_error(F.lit("a document has no key"))).alias("_key"),
                            F.col(text_col).alias("_text"))
    return (rows.repartitionByRange("_key").sortWithinPartitions("_key", "_text")
            .mapInArrow(write, "path string, first_key long, n_documents long, n_ids long"))


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files in ``folder``: its key, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"]):
                keys, counts, ids = read_blocks(data.as_py())
                ends = np.concatenate([[0], np.cumsum(counts)])
                for a in range(0, len(keys), 4096):  # bounds the size of a batch
                    b = min(a + 4096, len(keys))
                    values = pa.Array.from_buffers(pa.binary(), b - a, [
                        None, pa.py_buffer(((ends[a:b + 1] - ends[a]) * 4).astype(np.int32)),
                        pa.py_buffer(np.ascontiguousarray(ids[ends[a]:ends[b]], dtype="<u4"))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(path, b - a), pa.array(keys[a:b]), pa.array(ends[a:b]), pa.array(counts[a:b]), values],
                        ["path", "_key", "_in_file", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder).select("path", "content")
    # One row per file, from the listing alone.
    n_ids = F.regexp_extract("path", r"-(\d+)\.tokens$", 1).cast("long")
    before = files.select("path", (F.sum(n_ids).over(Window.orderBy("path")) - n_ids).alias("_before"))
    rows = files.mapInArrow(sizes, "path string, _key long, _in_file long, n_tokens long, ids binary")
    return (rows.join(F.broadcast(before), "path")
            .select(F.col("_key").alias(id_col), (F.col("_before") + F.col("_in_file")).alias("start"), "n_tokens", "ids"))
