"""Approximate nearest neighbours by shifted space-filling curves.

Each of several Hilbert curves orders all vectors by a random projection to a few dimensions, with
its grid shifted by a random amount.  Spark range-partitions the vectors along the curves and cuts
them into blocks of equal size.  Vectors that are near each other are near on one curve or another,
so a query is compared with the blocks around its own place on every curve, on the original
vectors, and the best of all curves are merged.

How far to look on either side is measured, not guessed: a bounded sample of queries is searched
against every vector, and the reach is set so that a given share of their true neighbours lies
within it.  On clustered vectors a small part of the curves is enough; on vectors without any
structure the reach grows until the recall is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_keys
from ..session import materialize
from .hilbert import curve_positions
from .samples import smallest_hashes

#: Dimensions and bits per dimension of a curve.
DIMENSIONS, BITS = 6, 5
#: Vectors in a block.
BLOCK = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(``_id``, ``_vector``) of the vectors that take part: neither null nor zero, with finite
    components only, and of the most frequent length."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), vector.alias("_vector")).filter(
        F.col("_id").isNotNull() & F.forall("_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("_vector", lambda x: x != 0))
    length = rows.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("_vector") == (length["n"] if length else 0))


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors in single precision, divided by the length of the longest."""
    return (vectors / np.linalg.norm(vectors, axis=1).max()).astype(np.float32)


def _best(scaled: np.ndarray, ids: np.ndarray, queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best vectors for each query, equal ones by id.

    Products in single precision sift the vectors.  All that could be among the best within the
    rounding error, however many, are ranked by exact products.
    """
    sifted = (queries / np.linalg.norm(queries, axis=1)[:, None]).astype(np.float32) @ scaled.T
    sifted[ids[None, :] == query_ids[:, None]] = -np.inf
    kth = max(len(ids) - k, 0)
    error = (vectors.shape[1] + 4) * 2.0 ** -24  # of a product of vectors of length 1 at most
    least = np.partition(sifted, kth, axis=1)[:, kth].astype(np.float64) - 2 * error
    row, at = np.nonzero(~(sifted < least[:, None]))
    other = ids[at] != query_ids[row]
    row, at = row[other], at[other]
    exact, step = np.empty(len(row)), max((1 << 21) // vectors.shape[1], 1)  # bounds the copied vectors
    for i in range(0, len(row), step):
        exact[i:i + step] = np.einsum("nd,nd->n", vectors[at[i:i + step]], queries[row[i:i + step]])
    order = np.lexsort((ids[at], -exact, row))
    row, at, exact = row[order], at[order], exact[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    bounds = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[first], minlength=len(queries)))]).astype(np.int32))
    lists = pa.StructArray.from_arrays([pa.array(exact[first]), pa.array(ids[at[first]])], ["score", "vec_id"])
    return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.ListArray.from_arrays(bounds, lists)], ["query_id", "found"])


FOUND = "query_id long, found array<struct<score: double, vec_id: long>>"


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query over all blocks: (query_id, rank, vec_id, score)."""
    best = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found"))),
                                lambda a, b: F.when(a["score"] != b["score"], F.signum(b["score"] - a["score"]).cast("int"))
                                .otherwise(F.signum((a["vec_id"] - b["vec_id"]).cast("double")).cast("int"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def _curves(sample: np.ndarray, curves: int, seed: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per curve: projection, the cuts of each projected dimension, and shifts in cells."""
    rng, n = np.random.default_rng(seed), sample.shape[1]
    out = []
    for _ in range(curves):
        projection = np.linalg.qr(rng.standard_normal((n, n)))[0][:, :DIMENSIONS]
        shares = (np.arange(1, 1 << BITS) - rng.random()) / (1 << BITS)  # the shift
        out.append((projection, np.quantile(sample @ projection, np.clip(shares, 0, 1), axis=0)))
    return out


def _ordered(rows: DataFrame, curves: int, sample_rows: int, seed: int) -> DataFrame:
    """Every vector once per curve, with its place there: (``_curve``, ``_place``, ``_id``, ``_vector``)."""
    sample = smallest_hashes(rows, sample_rows, "_id", seed).select("_vector").toArrow()
    fitted = _curves(_matrix(sample["_vector"].combine_chunks()), curves, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["_vector"])
            for i, (projection, cuts) in enumerate(fitted):
                projected = matrix @ projection
                cells = np.stack([np.searchsorted(cuts[:, d], projected[:, d]) for d in range(projected.shape[1])], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(matrix), i, np.int32)), pa.array(curve_positions(cells, BITS)), batch["_id"], batch["_vector"]],
                    ["_curve", "_key", "_id", "_vector"])

    keyed = rows.mapInArrow(place, "_curve int, _key long, _id long, _vector array<double>")
    # Equal keys, as copies of a vector have, are told apart by id, so they spread over blocks.
    return assign_keys(keyed, ["_curve", "_key", "_id"], offset=-1, name="_place").drop("_key")


def _reach(ordered: DataFrame, rows: DataFrame, total: int, k: int, recall: float, queries: int, seed: int) -> int:
    """Places to look at on either side of a query, measured on ``queries`` sampled ones."""
    sample = smallest_hashes(rows, queries, "_id", seed + 1).toArrow()
    ids, matrix = sample["_id"].to_numpy(), _matrix(sample["_vector"].combine_chunks())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["_vector"])
            yield _best(_scaled(vectors), batch["_id"].to_numpy(), matrix, vectors, ids, k)

    truth = _merged(rows.mapInArrow(scan, FOUND), k).select("query_id", "vec_id").toPandas()  # queries times k rows
    wanted = ordered.sparkSession.createDataFrame([(int(i),) for i in {*truth["query_id"], *truth["vec_id"]}], "_id long")
    at = ordered.select("_curve", "_place", "_id").join(F.broadcast(wanted), "_id").toPandas()
    if at.empty:
        return 0
    places = at.drop_duplicates(["_id", "_curve"]).pivot(index="_id", columns="_curve", values="_place")
    apart = np.abs(places.loc[truth["query_id"]].to_numpy() - places.loc[truth["vec_id"]].to_numpy()).min(axis=1)
    return int(np.quantile(apart, recall, method="higher"))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       curves: int = 4, recall: float = 0.97, fit_rows: int = 20_000, fit_queries: int = 200, seed: int = 0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``queries`` selects.

    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (in double precision, on the vectors as
    given); ties go to the smaller id, and a query is never its own neighbour.  ``queries`` is a
    condition on the column ``_id``.  The curves are fitted on at most ``fit_rows`` vectors and their
    reach on ``fit_queries`` searches of all vectors, for an expected share ``recall`` of true
    neighbours.  Vectors that are null, zero, or hold a null or non-finite component take no part.
    """
    rows = materialize(usable_vectors(vectors, id_col, vector_col))
    total = rows.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ordered = materialize(_ordered(rows, curves, fit_rows, seed))
    reach = _reach(ordered, rows, total, k, recall, fit_queries, seed)

    block = lambda place: F.floor((place - F.col("_curve") * total) / BLOCK).cast("int")
    low, high = F.col("_curve") * total, (F.col("_curve") + 1) * total - 1
    stored = ordered.select("_curve", block(F.col("_place")).alias("_block"), F.lit(0).alias("_kind"), "_id", "_vector")
    asked = ordered.filter(queries).select("_curve", F.explode(F.sequence(
        block(F.greatest(F.col("_place") - reach, low)), block(F.least(F.col("_place") + reach, high)))).alias("_block"),
        F.lit(1).alias("_kind"), "_id", "_vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by block, its vectors first and then any number of queries."""
        held, key, is_open = [], None, False
        for batch in batches:
            marks = np.stack([batch[c].to_numpy() for c in ("_curve", "_block", "_kind")], axis=1)
            edges = [0, *(np.flatnonzero((np.diff(marks, axis=0) != 0).any(axis=1)) + 1).tolist(), len(marks)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                ids, matrix = batch["_id"].to_numpy()[a:b], _matrix(batch["_vector"].slice(a, b - a))
                if marks[a, 2] == 0:
                    if key != tuple(marks[a, :2]):
                        held, key = [], tuple(marks[a, :2])
                    held, is_open = [*held, (ids, matrix)], True
                    continue
                if is_open:
                    held, is_open = [tuple(np.concatenate(x) for x in zip(*held))], False
                    scaled = _scaled(held[0][1])
                for c in range(0, len(ids), 512):
                    yield _best(scaled, held[0][0], matrix[c:c + 512], held[0][1], ids[c:c + 512], k)

    # Blocks have one size, whatever the vectors, so the tasks are even.
    sorted_rows = (stored.union(asked).repartition("_curve", "_block").sortWithinPartitions("_curve", "_block", "_kind"))
    return _merged(sorted_rows.mapInArrow(search, FOUND), k)
