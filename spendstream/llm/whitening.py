"""Whiten embeddings: project them on their principal components, each scaled to variance one.

Vectors are first made whole numbers, so sums over them are exact and don't
depend on the order of tasks. Tasks add up products of centred vectors; what
reaches Spark's driver is one matrix, whose size depends on the width of the
vectors alone. It is factored there: a pivoted Cholesky decomposition gives a
triangular factor, and one-sided Jacobi rotations make its columns orthogonal.
Their squared lengths are the eigenvalues, their directions the components.
Working on the factor instead of the matrix keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstream.llm.batches import append_columns, prepare, tidy


# Passes over all pairs of columns; they converge quadratically, after about ten.
SWEEPS = 60


@dataclass
class Whitening:
    """Count and sums of the vectors it was fitted on, and their components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray  # one column each
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n * x - S``: whole numbers, exact below 2**63."""
        return vectors * self.n - self.sums

    def project(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return self.centred(vectors) / self.n @ (self.components / np.sqrt(self.eigenvalues))[:, :count]


def shifted_whole_numbers(vector: Column, scale: int, shift: int) -> Column:
    """``floor(scale * x) + shift`` of each component.

    Null if the vector has a null or non-finite component, or one so large that
    its whole number has more than 40 bits.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(1 << 40) / scale))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix`` and as many columns as its rank; rows in the matrix's own order."""
    rest = matrix.astype(np.float64).copy()
    limit = max(np.diag(rest).max(initial=0.0), 0.0) * len(rest) * np.finfo(np.float64).eps
    columns = []
    for _ in range(len(rest)):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= limit:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi); disjoint pairs turn at once."""
    columns = factor.copy()
    count = columns.shape[1]
    seats = np.arange(count + count % 2)  # with an odd number, one column sits out each turn
    slack = 4 * np.finfo(np.float64).eps * len(columns) ** 0.5
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            left, right = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            both = (left < count) & (right < count)
            left, right = left[both], right[both]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            slanted = np.abs(ab) > slack * np.sqrt(aa * bb)
            if slanted.any():
                turned = True
                zeta = (bb - aa) / (2 * np.where(slanted, ab, 1.0))
                tangent = np.where(slanted, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
                cosine = 1 / np.hypot(1.0, tangent)
                columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if not turned:
            break
    return columns


def _sum_products(vectors: DataFrame, width: int, rows: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the ``width`` columns of ``rows(x)`` over all vectors ``x``; per task, then per entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width + 1, width))
        for batch in batches:
            own = rows(matrix_of(batch.column("vector")))
            products[:width] += own.T @ own
            products[width] += own.sum(axis=0)
        where = np.arange(products.size, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(where), pa.array(products.ravel())], names=["at", "value"])

    entries = vectors.select("vector").mapInArrow(tidy(add), "at long, value double")
    result = np.zeros((width + 1, width))
    for at, value in entries.groupBy("at").agg(F.sum("value")).collect():
        result.flat[at] = value
    return result[width], result[:width]


def matrix_of(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on the column ``vector`` (array<long>, all of one width, not null); None without rows."""
    prepare(vectors.sparkSession)
    sums = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x"), F.count("x")).sort("at").collect()
    if not sums:
        return None
    n, total = sums[0][2], np.array([row[1] for row in sums], dtype=np.int64)
    # Whole numbers next to the mean: products of what is left stay exact, and little remains to be corrected.
    near = np.round(total / n).astype(np.int64)
    left, products = _sum_products(vectors, len(total), lambda x: (x - near).astype(np.float64))
    covariance = (products - np.outer(left, left) / n) / n
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return Whitening(n, total, values[order], columns[:, order] / np.sqrt(values[order]), float(np.trace(covariance)))


def whiten(table: DataFrame, count: int) -> DataFrame:
    """Whiten ``vector`` (array<long>) of every row on its first ``count`` components.

    Rows with a null or empty vector are dropped, as are vectors of another width
    than most have (of two equally common ones, the smaller counts). Adds, replacing columns of the same names:

    * ``n``, the number of vectors, and ``deviation``, the exact squared length of ``n * x - S`` with ``S`` the sum of all vectors;
    * ``whitened`` and ``explained``, per component the projection and the component's share of the variance;
    * ``identity_error``, how far the covariance of all ``whitened`` is from the identity, at most.

    There are fewer components where the vectors span fewer dimensions, none if all are equal. ``vector`` is dropped.
    """
    widths = table.where(F.size("vector") > 0).groupBy(F.size("vector").alias("width")).count()
    common = widths.sort(F.desc("count"), "width").first()
    rows = table.where(F.size("vector") == (common.width if common else -1))
    model = fit_whitening(rows) or Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    count = min(count, len(model.eigenvalues))
    error = 0.0
    if count:
        mean, products = (x / model.n for x in _sum_products(rows, count, lambda x: model.project(x, count)))
        error = float(np.abs(products - np.outer(mean, mean) - np.eye(count)).max())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        x = matrix_of(batch.column("vector"))
        whitened = pa.array(model.project(x, count).ravel() if count else [], pa.float64())
        stops = pa.array(np.arange(len(x) + 1, dtype=np.int32) * count)
        return [_squared_lengths(model.centred(x)), pa.ListArray.from_arrays(stops, whitened)]

    done = append_columns(rows, "deviation decimal(38,0), whitened array<double>", compute, drop=("vector", "n", "explained", "identity_error"))
    explained = F.array(*map(F.lit, (model.eigenvalues[:count] / model.total).tolist())).cast("array<double>")
    return done.withColumns({"n": F.lit(model.n).cast("long"), "explained": explained, "identity_error": F.lit(error)})


def _squared_lengths(rows: np.ndarray) -> pa.Array:
    """Exact squared lengths of whole-numbered rows."""
    largest = int(np.abs(rows).max(initial=0))
    if largest**2 * rows.shape[1] >= 1 << 63:
        rows = rows.astype(object)
    lengths = (rows * rows).sum(axis=1)
    return pa.array([Decimal(int(x)) for x in lengths], pa.decimal128(38, 0))
