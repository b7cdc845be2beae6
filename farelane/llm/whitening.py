"""Whiten embedding vectors: project them on the main directions of their spread, each scaled to unit variance.

The covariance is summed by Spark.  Its eigenvectors are solved in single precision and then
refined to double precision by matrix products alone (Ogita and Aishima's iteration).
Directions with nearly equal variance, which that iteration cannot tell apart, are solved
again within the space that they span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows turned into one matrix at a time.
ROWS = 4096

#: Refinements end when this many in a row bring the eigenvectors no nearer, or after the most allowed.
PATIENCE, MOST_REFINEMENTS = 3, 30

#: Share of the largest variance below which a direction has none but rounding errors.
NO_VARIANCE = 1e-13


def refine_eigenvectors(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and orthonormal eigenvectors of symmetric ``a`` in its own precision, from a rough ``x``."""
    a, x = np.asarray(a, np.float64), np.asarray(x, np.float64)
    size, best, error, waited = np.linalg.norm(a), (np.zeros(len(a)), x), math.inf, 0
    for _ in range(MOST_REFINEMENTS):
        r = np.eye(len(a)) - x.T @ x
        s = x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        now = np.linalg.norm(off) / max(size, np.finfo(float).tiny) + np.linalg.norm(r)
        # The error can grow at first: where variances differ little, rough vectors take long steps.
        waited = 0 if now < error else waited + 1
        if waited == PATIENCE:
            break
        if now < error:
            best, error = (values, x), now
        # Values closer than the errors left in them, or than rounding lets a quotient bear, count as equal.
        apart = max(2 * (np.linalg.norm(off) + size * np.linalg.norm(r)), size * math.sqrt(np.finfo(float).eps))
        gap = values - values[:, None]
        close = np.abs(gap) <= apart
        x = x + x @ np.where(close, r / 2, (s + r * values) / np.where(close, 1, gap))
        x = _solve_clusters(a, x, values, apart)
    values, x = best
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _solve_clusters(a: np.ndarray, x: np.ndarray, values: np.ndarray, apart: float) -> np.ndarray:
    """Turn the vectors of each run of close values into eigenvectors within the space that they span."""
    order = np.argsort(values)
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > apart) + 1):
        if len(run) > 1:
            # Less their mean value, the differences within the run keep all their digits.
            basis, _ = np.linalg.qr(x[:, run])
            inner = basis.T @ (a @ basis - values[run].mean() * basis)
            x[:, run] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return x


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            vectors = part.column("vector")
            yield part, vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass
class Whitening:
    """What ``fit_whitening`` learns from ``n`` rows.

    ``centre`` holds the whole numbers next to their mean, ``rest`` the sum of their distances from it;
    ``variances`` and ``directions`` (as columns) go by falling variance.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``id, whitened, squared_deviation`` for rows of ``usable_vectors``.

        ``whitened`` has a number for each direction, null where the fit rows have no variance.
        ``squared_deviation`` is the squared length of n times the vector less the sum of the fit rows:
        exact for whole numbers, null for others or where a long cannot hold it.
        """
        n, centre, rest = self.n, self.centre, self.rest
        has_variance = self.variances > NO_VARIANCE * max(self.variances, default=0)
        scaled = self.directions / np.sqrt(np.where(has_variance, self.variances, 1))

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, x in _matrices(batches):
                near = x - centre
                out = (near - rest / n) @ scaled
                starts = pa.array(np.arange(len(x) + 1) * out.shape[1], pa.int32())
                missing = np.broadcast_to(~has_variance, out.shape).ravel()
                yield pa.record_batch({
                    "id": part.column("id"),
                    "whitened": pa.ListArray.from_arrays(starts, pa.array(out.ravel(), mask=missing)),
                    "squared_deviation": _squared_deviation(near, n, rest),
                })

        return vectors.mapInArrow(each, f"id {vectors.schema['id'].dataType.simpleString()}, whitened array<double>, squared_deviation long")


def _squared_deviation(near: np.ndarray, n: int, rest: np.ndarray) -> pa.Array:
    """The sum of squares of ``n * near - rest`` for each row, in whole numbers."""
    if not (np.array_equal(near, np.rint(near)) and np.array_equal(rest, np.rint(rest))):
        return pa.nulls(len(near), pa.int64())
    largest = np.abs(near).max(initial=0) * n + np.abs(rest).max(initial=0)
    if largest**2 * near.shape[1] < 2**62:
        whole = near.astype(np.int64) * n - rest.astype(np.int64)
        return pa.array((whole * whole).sum(axis=1))
    to_int = np.frompyfunc(int, 1, 1)
    whole = to_int(near) * n - to_int(rest)
    return pa.array([v if v < 2**63 else None for v in (whole * whole).sum(axis=1)], pa.int64())


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` (doubles) of rows whose vector is there and holds only finite numbers.

    Vectors of another width than most rows have are left out too, as are empty ones.
    """
    vector = df[vector_col].cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = df.select(df[id_col].alias("id"), vector.alias("vector")).where(finite & (F.size(vector) > 0))
    width = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    return rows.where(F.size("vector") == (width["width"] if width else 0))


def _summed(vectors: DataFrame, amounts) -> np.ndarray:
    """The sum over all rows of what ``amounts`` makes of a matrix of them; Spark adds up the parts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            part = amounts(x).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": pa.array(np.arange(len(total)), pa.int64()), "amount": pa.array(total.astype(np.float64))})

    sums = vectors.mapInArrow(each, "place long, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    return sums.column("amount").to_numpy()[np.argsort(sums.column("place").to_numpy())]


def _moments(vectors: DataFrame, centre: np.ndarray | float = 0.0) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number of rows, sum of their distances from ``centre``, and covariance; None without rows."""

    def products(x: np.ndarray) -> np.ndarray:
        known = np.column_stack([np.ones(len(x)), x - centre])
        return known.T @ known

    sums = _summed(vectors, products)
    if not len(sums):
        return None
    sums = sums.reshape(math.isqrt(len(sums)), -1)
    n, rest = sums[0, 0], sums[0, 1:]
    return int(n), rest, sums[1:, 1:] / n - np.outer(rest / n, rest / n)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn from all rows of ``usable_vectors`` up to ``components`` directions, those of most variance first.

    Covariances divide by the number of rows.  Products are taken of distances from the whole
    numbers next to the mean: for whole numbers all sums are exact, whatever the order of tasks.
    No more than the square of a vector's width comes to the driver.
    """
    sums = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    centre = np.rint(sums[:-1] / sums[-1])
    n, rest, covariance = _moments(vectors, centre)
    rough = np.linalg.eigh(covariance.astype(np.float32))[1]
    variances, directions = refine_eigenvectors(covariance, rough)
    return Whitening(n, centre, rest, np.maximum(variances[:components], 0), directions[:, :components], float(np.trace(covariance)))


def identity_error(whitened: DataFrame) -> float | None:
    """How far the covariance of ``whitened`` rows is from the identity, at most, in any entry; null without variance."""
    found = _moments(whitened.select("id", F.filter("whitened", lambda v: v.isNotNull()).alias("vector")))
    return None if found is None or not len(found[1]) else float(np.abs(found[2] - np.eye(len(found[1]))).max())
