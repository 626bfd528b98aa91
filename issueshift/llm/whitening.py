"""Whitening of embeddings: centred vectors on their leading principal components, each scaled to
variance one.

The components come from a Jacobi-Davidson iteration.  The covariance matrix is never formed: it is
applied to a few directions at a time by one pass over the vectors, whose partial sums Spark adds up.
A small search space gives approximate components (Rayleigh-Ritz).  For each that isn't exact yet a
correction equation, projected away from all of them, is solved by a few steps of MINRES, and the
solutions widen the search space.  Components whose residual is down to rounding error are locked:
they stay, and no more work is spent on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

Product = Callable[[np.ndarray], np.ndarray]


def _minres(apply: Product, shifts: np.ndarray, known: np.ndarray, residuals: np.ndarray, steps: int) -> np.ndarray:
    """For each column r of ``residuals``, the t in a Krylov space of ``steps`` dimensions that comes
    closest to solving ``(A - shift) t = -r`` outside the columns of ``known``.  All equations share
    the products, so each step is one pass over the data."""
    def outside(x: np.ndarray) -> np.ndarray:
        x = x - known @ (known.T @ x)
        return x - known @ (known.T @ x)

    start = outside(-residuals)
    size = np.linalg.norm(start, axis=0)
    basis = [start / np.where(size > 0, size, 1)]
    images = []
    for _ in range(steps):
        image = outside(apply(basis[-1]) - basis[-1] * shifts)
        images.append(image)
        following = image.copy()
        for _ in range(2):
            for vector in basis:
                following -= vector * (vector * following).sum(axis=0)
        length = np.linalg.norm(following, axis=0)
        basis.append(following / np.where(length > 1e-12 * np.linalg.norm(image, axis=0), length, np.inf))
    out = np.empty_like(residuals)
    for i in range(residuals.shape[1]):
        krylov = np.stack([b[:, i] for b in basis[:-1]], axis=1)
        weights = np.linalg.lstsq(np.stack([x[:, i] for x in images], axis=1), start[:, i], rcond=None)[0]
        out[:, i] = krylov @ weights
    return outside(out)


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The directions that ``block`` adds to the orthonormal columns of ``against``."""
    size = np.linalg.norm(block, axis=0)
    block = block[:, size > 0] / size[size > 0]
    for _ in range(2):
        block = block - against @ (against.T @ block)
        left, values, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, values > 1e-10]
    return block


def leading_components(apply: Product, dimensions: int, wanted: int, inner_steps: int = 3, widest: int = 8,
                       rounds: int = 100, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric
    positive semidefinite matrix that is known by its products only.

    The search space starts with twice as many random directions as are wanted and shrinks back to
    the best ones beyond ``widest`` times as many.
    """
    wanted = min(wanted, dimensions)
    random = np.random.default_rng(seed)
    space = _orthonormal(random.standard_normal((dimensions, min(dimensions, 2 * wanted))), np.zeros((dimensions, 0)))
    images = apply(space)
    best = np.inf
    for _ in range(rounds):
        values, turn = np.linalg.eigh((space.T @ images + images.T @ space) / 2)
        order = np.argsort(-values)
        values, turn = values[order], turn[:, order]
        vectors, products = space @ turn[:, :wanted], images @ turn[:, :wanted]
        residuals = products - vectors * values[:wanted]
        size = np.linalg.norm(residuals, axis=0)
        exact = 16 * np.finfo(float).eps * np.sqrt(dimensions) * max(values[0], np.finfo(float).tiny)
        # Rounding in the products themselves may stop the residuals a little above that.
        stuck = size.max() <= 100 * exact and size.max() > best / 2
        if size.max() <= exact or stuck or space.shape[1] == dimensions:
            return values[:wanted], vectors
        best = min(best, size.max())
        if space.shape[1] > widest * wanted:
            keep = turn[:, :2 * wanted]
            space, images = space @ keep, images @ keep
        open_ = size > exact
        corrections = _minres(apply, values[:wanted][open_], vectors, residuals[:, open_], inner_steps)
        added = _orthonormal(corrections, space)
        if not added.shape[1]:  # nothing new came out: look elsewhere
            added = _orthonormal(random.standard_normal((dimensions, wanted)), space)
        space, images = np.hstack([space, added]), np.hstack([images, apply(added)])
    raise ArithmeticError(f"components did not settle in {rounds} rounds; largest residual {size.max():.3g}")


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, their sum in each dimension (whole numbers), and what the fit found."""
    count: int
    sums: np.ndarray
    values: np.ndarray       # eigenvalues, falling
    vectors: np.ndarray      # unit eigenvectors, one a column
    variance: float          # trace of the covariance matrix

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.count, self.sums)


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``x`` minus the mean; the difference is taken in whole numbers, so nothing cancels."""
    return (x * count - sums) / count


def _rows(column: pa.Array) -> np.ndarray:
    """A column of equally long whole-number vectors as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``terms(block of vectors)``, a flat array, over all blocks."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = terms(_rows(batch["_x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "part"])

    found = vectors.select("_x").mapInArrow(partial, f"at int, part {kind}").groupBy("at").agg(F.sum("part").alias("whole"))
    return np.array([whole for _, whole in sorted(found.collect())])  # one number per entry, whatever the rows


def sound_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``_id`` and ``_x`` of the rows whose vector is neither null nor empty, holds no null, and has
    the most common length (the shorter one in a tie)."""
    rows = embeddings.select(F.col(id_col).alias("_id"), F.col(vector_col).cast("array<bigint>").alias("_x"))
    rows = rows.filter((F.size("_x") > 0) & ~F.exists("_x", F.isnull))
    lengths = rows.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.filter(F.size("_x") == (lengths["length"] if lengths else 0))


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all rows of ``sound_vectors``; None without rows.

    Components whose variance is nothing but rounding error are left out.
    """
    first = vectors.select("_x").first()
    if first is None:
        return None
    dimensions = len(first["_x"])
    totals = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    count, sums = int(totals[-1]), totals[:-1]

    def apply(directions: np.ndarray) -> np.ndarray:
        def terms(x: np.ndarray) -> np.ndarray:
            c = _centred(x, count, sums)
            return (c.T @ (c @ directions)).ravel()
        return _summed(vectors, terms).reshape(directions.shape) / count

    variance = float(_summed(vectors, lambda x: np.array([(_centred(x, count, sums) ** 2).sum()]))[0]) / count
    values, found = leading_components(apply, dimensions, components)
    real = values > 1e-12 * variance
    return Whitening(count, sums, values[real], found[:, real], variance)


def _square_sums(x: np.ndarray, count: int, sums: np.ndarray) -> list[int]:
    """Per vector, the sum of ``(count * x - sum) ** 2`` over its dimensions, exact at any size."""
    apart = x * count - sums
    if len(apart) and float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2 ** 62:
        apart = apart.astype(object)
    return [int(v) for v in (apart * apart).sum(axis=1)]


def whiten(embeddings: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of whole-number vectors, one row per vector and component.

    Columns: ``id_col``; ``component``, from 1 by falling variance; ``n``, the vectors fitted;
    ``deviation`` (decimal), the exact sum over dimensions of ``(n * x - sum of x) ** 2``;
    ``whitened``; ``explained``, the component's share of all variance; ``identity_error``, by how
    much the covariance matrix of all whitened coordinates differs from the identity, at most.

    Null and empty vectors, vectors with nulls, and those of another than the most common length are
    left out.  Repeated rows and ids count as often as they occur.  Vectors that are all equal have no
    components and give no rows.  Other columns are not read.
    """
    kind = embeddings.schema[id_col].dataType.simpleString()
    schema = (f"_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    vectors = materialize(sound_vectors(embeddings, id_col, vector_col))
    fit = fit_whitening(vectors, components)
    if fit is None or not len(fit.values):
        return embeddings.sparkSession.createDataFrame([], schema).withColumnRenamed("_id", id_col)
    scaled, k = fit.vectors / np.sqrt(fit.values), len(fit.values)

    def moments(x: np.ndarray) -> np.ndarray:
        z = fit.centred(x) @ scaled
        return np.append((z.T @ z).ravel(), z.sum(axis=0))

    sums = _summed(vectors, moments) / fit.count
    covariance = sums[:k * k].reshape(k, k) - np.outer(sums[k * k:], sums[k * k:])
    error = float(np.abs(covariance - np.eye(k)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, rows = _rows(batch["_x"]), len(batch)
            take = pa.array(np.repeat(np.arange(rows), k))
            yield pa.RecordBatch.from_arrays([
                batch["_id"].take(take), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, fit.count)),
                pa.array(_square_sums(x, fit.count, fit.sums), pa.decimal128(38, 0)).take(take),
                pa.array((fit.centred(x) @ scaled).ravel()), pa.array(np.tile(fit.values / fit.variance, rows)),
                pa.array(np.full(rows * k, error))],
                ["_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(coordinates, schema).withColumnRenamed("_id", id_col)
