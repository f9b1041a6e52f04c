"""Embedding whitening: components of unit variance, by Jacobi-Davidson.

The covariance is never built. It only acts on blocks of vectors, through one
pass over the data per product: each task centres its rows and multiplies. The
search space grows by corrections, which solve a projected equation with a few
steps of MINRES. Rayleigh-Ritz on the space gives the leading eigenvectors;
those whose residual is down to double precision are locked, largest first,
until all wanted ones are.

Entries become whole numbers first, so sums and deviations are exact and do not
depend on how the data is dealt out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
#: Larger entries have no exact whole number that leaves room for sums.
LARGEST = 2.0**40
#: Vectors beyond the wanted ones in the first search space, and MINRES steps per correction.
EXTRA, INNER_STEPS = 8, 5
#: Residuals relative to the largest eigenvalue, and variances that count as none.
PRECISION, NO_VARIANCE = 1e-13, 1e-12
MOST_ROUNDS = 200
#: Tasks that add up the sums of all others.
ADDERS = 4
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and x: 64 times each entry, rounded down, plus a million.

    Leaves out vectors that are null, hold a null, non-finite or enormous entry,
    or differ in length from most.
    """
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    whole = F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE) + F.lit(OFFSET))
    rows = vectors.filter(usable).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("x"))
    common = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.filter(F.size("x") == (common["n"] if common else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], dtype: type = np.float64) -> np.ndarray:
    """The sum of ``part`` over all batches of x, added up in the tasks, then in a few of them."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for one in parts:
            total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(dtype).tobytes()])], names=["part"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(part(_matrix(batch)).ravel() for batch in batches if batch.num_rows)

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(one, dtype) for batch in batches for one in batch.column("part").to_pylist())

    parts = rows.select("x").mapInArrow(first, "part binary").repartition(ADDERS).mapInArrow(second, "part binary")
    return np.sum([np.frombuffer(row["part"], dtype) for row in parts.collect()], axis=0)


class Centre:
    """The exact mean of the fitted vectors, as whole part and rest, to keep products small."""

    def __init__(self, count: int, sums: np.ndarray):
        self.count = count
        self.base, self.rest = sums // count, sums % count

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """count * x - sums, in whole numbers."""
        return self.count * (x - self.base) - self.rest

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.count


def minres(apply: Callable[[np.ndarray], np.ndarray], goal: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``goal``, a t with apply(t) close to it; ``apply`` is symmetric on every column."""
    size = np.linalg.norm(goal, axis=0)
    now, last = goal / np.maximum(size, 1e-300), np.zeros_like(goal)
    way = older_way = found = np.zeros_like(goal)
    cosine, sine = np.full(goal.shape[1], -1.0), np.zeros(goal.shape[1])
    above = beyond = between = np.zeros(goal.shape[1])
    left = size
    for _ in range(steps):
        image = apply(now)
        diagonal = (now * image).sum(axis=0)
        image = image - diagonal * now - between * last
        between = np.linalg.norm(image, axis=0)
        # One more plane rotation keeps the small tridiagonal matrix triangular.
        earlier, upper, corner = beyond, cosine * above + sine * diagonal, sine * above - cosine * diagonal
        beyond, above = sine * between, -cosine * between
        pivot = np.maximum(np.hypot(corner, between), 1e-300)
        cosine, sine = corner / pivot, between / pivot
        older_way, way = way, (now - earlier * older_way - upper * way) / pivot
        found = found + cosine * left * way
        left = sine * left
        last, now = now, image / np.maximum(between, 1e-300)
    return found


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``basis``."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, seed: int = 7
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors, of a symmetric matrix known by its products only."""
    wanted = min(wanted, dims)
    most = min(dims, 4 * (wanted + EXTRA))
    random = np.random.default_rng(seed)
    locked = np.zeros((dims, 0))
    basis = orthonormal(random.standard_normal((dims, min(dims, wanted + EXTRA))), locked)
    image, top = product(basis), 0.0
    for _ in range(MOST_ROUNDS):
        open_ = wanted - locked.shape[1]
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image[:, :open_] - basis[:, :open_] * values[:open_]
        residual -= locked @ (locked.T @ residual)
        top = max(top, values[0])
        exact = np.linalg.norm(residual, axis=0) <= PRECISION * top
        # Only a run from the largest on is locked, so that none is passed over.
        done = open_ if exact.all() else int(exact.argmin())
        locked = np.hstack([locked, basis[:, :done]])
        if done == open_:
            break
        basis, image = basis[:, done:], image[:, done:]
        near, shifts, goal = basis[:, : open_ - done], values[done:open_], -residual[:, done:]
        if basis.shape[1] + goal.shape[1] > most:
            basis, image = basis[:, : open_ - done + EXTRA], image[:, : open_ - done + EXTRA]
        known = np.hstack([locked, near])

        def projected(t: np.ndarray) -> np.ndarray:
            t = t - known @ (known.T @ t)
            t = product(t) - shifts * t
            return t - known @ (known.T @ t)

        held = np.hstack([locked, basis])
        if held.shape[1] < dims:
            new = orthonormal(minres(projected, goal, INNER_STEPS), held)[:, : dims - held.shape[1]]
            basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
        else:
            # The space is whole: products of its own, nearly final vectors are the most exact.
            basis = orthonormal(basis, locked)
            image = product(basis)
    else:
        raise RuntimeError(f"only {locked.shape[1]} of {wanted} components converged")
    small = locked.T @ product(locked)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector on the leading components, each scaled to unit variance.

    ``deviation`` is the exact sum of (n * x - sums)^2, null beyond the range of
    a long; ``explained`` is the component's share of all variance, and
    ``identity_error`` the largest difference between the result's covariance
    and the identity. Components without variance can't be scaled and are left
    out, so equal vectors, or a single one, give no rows; neither does an empty
    table. Repeated rows count each. Other columns are not read.
    """
    rows = stored(whole_vectors(vectors), "whole-vectors")
    nothing = rows.sparkSession.createDataFrame([], WHITENED)
    if rows.isEmpty():
        return nothing
    counted = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
    centre, dims = Centre(int(counted[-1]), counted[:-1]), len(counted) - 1

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            rows = centre.centred(x)
            return rows.T @ (rows @ block)

        return summed(rows, part).reshape(block.shape) / centre.count

    trace = float((summed(rows, lambda x: (centre.centred(x) ** 2).sum(axis=0)) / centre.count).sum())
    if not trace:
        return nothing
    values, directions = leading_eigenvectors(product, dims, components)
    varied = values > NO_VARIANCE * values[0]
    scaled = directions[:, varied] / np.sqrt(values[varied])
    shares, count = values[varied] / trace, int(varied.sum())

    def moments(x: np.ndarray) -> np.ndarray:
        white = centre.centred(x) @ scaled
        return np.vstack([white.T @ white, white.sum(axis=0)])

    seen = summed(rows, moments).reshape(count + 1, count) / centre.count
    error = float(np.abs(seen[:-1] - np.outer(seen[-1], seen[-1]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            deviations = centre.deviations(x)
            fits = (deviations.astype(float) ** 2).sum(axis=1) < 2.0**63
            exact = pa.array((deviations**2).sum(axis=1), mask=~fits)
            every = np.repeat(np.arange(len(x)), count)
            columns = [
                batch.column("vec_id").take(pa.array(every)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(every), centre.count)),
                exact.take(pa.array(every)),
                pa.array((centre.centred(x) @ scaled).ravel()),
                pa.array(np.tile(shares, len(x))),
                pa.array(np.full(len(every), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, WHITENED)
