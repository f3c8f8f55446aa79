"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed over all vectors in two passes of small partial sums.
Its eigenvectors are found in single precision, which is fast, and corrected by
Ogita and Aishima's iteration: a few matrix products in extended precision, each
doubling the number of right digits. Eigenvectors whose eigenvalues are too close
for that are found anew within the space they span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
"""Entries become the integers floor(SCALE * entry) + SHIFT, so that sums are exact."""


# eigenvectors -------------------------------------------------------------------

def _correction(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues by Rayleigh quotients, the correction of `x`, and the gap below which it can't part eigenvectors.

    The entries of `a` are at most 1.
    """
    r = np.eye(x.shape[1], dtype=x.dtype) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    close = 1e-16 + 2 * (np.linalg.norm((s - np.diag(values)).astype(float), 2) + np.linalg.norm(a.astype(float), 2) * np.linalg.norm(r.astype(float), 2))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    e = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
    return values, e, close


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Groups of two or more neighbours among sorted eigenvalues that lie at most `close` apart."""
    groups = np.split(np.arange(len(values)), np.flatnonzero(np.abs(np.diff(values)) > close) + 1)
    return [group for group in groups if len(group) > 1]


def eigenvectors(covariance: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, as columns, to double precision."""
    a = covariance.astype(np.longdouble)
    size = np.abs(a).max(initial=0) or 1
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    values, e, close = _correction(a, x)
    for _ in range(rounds):
        x = x + x @ e
        x = x[:, np.argsort(-np.diag(x.T @ a @ x), kind="stable")]
        values, e, close = _correction(a, x)
        for group in _clusters(values, close):
            # Less their mean, the eigenvalues of the group differ enough to be told apart.
            basis = x[:, group]
            inner = basis.T @ (a @ basis) - values[group].mean() * (basis.T @ basis)
            x[:, group] = basis @ np.linalg.eigh(inner.astype(float))[1][:, ::-1]
            values, e, _ = _correction(a, x)
        if np.abs(e).max(initial=0) < 1e-16:
            break
    # Corrections between close eigenvalues carry rounding; this makes the axes orthogonal again.
    for _ in range(2):
        x = x + x @ (np.eye(len(x)) - x.T @ x) / 2
    return (values * size).astype(float), x.astype(float)


# passes over the vectors ----------------------------------------------------------

def _integers(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a column as integers: for each length, their rows and a matrix."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.values.slice(column.offsets[0].as_py(), int(sizes.sum()))
    entries = values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    usable = ~column.is_null().to_numpy(zero_copy_only=False) & (sizes > 0)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    usable &= bad[starts[1:]] == bad[starts[:-1]]
    for size in np.unique(sizes[usable]):
        rows = np.flatnonzero(usable & (sizes == size))
        found = entries[starts[rows][:, None] + np.arange(size)]
        yield rows, np.clip(np.floor(found * SCALE), -(2**52), 2**52).astype(np.int64) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vectors of each length."""
    total: dict[int, list] = {}
    for batch in batches:
        for rows, x in _integers(batch.column(1)):
            held = total.setdefault(x.shape[1], [0, np.zeros(x.shape[1], np.int64)])
            held[0] += len(rows)
            held[1] += x.sum(axis=0)
    for size, (n, sums) in total.items():
        columns = [np.full(size, size), np.arange(size), np.full(size, n), sums]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["size", "i", "n", "total"])


class _Whitener:
    """Vectors less their mean, and their components once `transform` is known."""

    def __init__(self, n: int, sums: np.ndarray, transform: np.ndarray | None = None):
        self.n, self.sums, self.transform = n, sums, transform
        self.middle = sums // n
        self.rest = (sums - n * self.middle) / n

    def chosen(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the fitted length, and their vectors less the integers below the mean: still exact."""
        for rows, x in _integers(batch.column(1)):
            if x.shape[1] == len(self.sums):
                return rows, x - self.middle
        return np.zeros(0, np.int64), np.zeros((0, len(self.sums)), np.int64)

    def components(self, x: np.ndarray) -> np.ndarray:
        return (x - self.rest) @ self.transform

    def products(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the products of each two dimensions, of components if there is a transform."""
        size = len(self.sums) if self.transform is None else self.transform.shape[1]
        total = np.zeros((size, size))
        for batch in batches:
            x = self.chosen(batch)[1]
            # Products of small integers add up without rounding.
            y = x.astype(float) if self.transform is None else self.components(x)
            total += y.T @ y
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int64()), pa.array(j, pa.int64()), pa.array(total[i, j])], names=["i", "j", "total"])

    def whiten(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = self.chosen(batch)
            rest = self.sums - self.n * self.middle
            far = x * self.n - rest
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((far * far).sum(axis=1), pa.int64(), mask=~fits)
            y = self.components(x)
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), deviation, whitened], names=["vec_id", "deviation", "whitened"])


def _product_matrix(vectors: DataFrame, whitener: _Whitener, size: int) -> np.ndarray:
    """Sums of products over all vectors. The Spark driver gets a number for each two dimensions."""
    rows = vectors.mapInArrow(whitener.products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    out = np.zeros((size, size))
    for i, j, total in rows:
        out[i, j] = out[j, i] = total
    return out


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """The first `most` whitened components of every vector.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Left out are
    vectors that are null, empty, or hold a null or non-finite entry, and those of
    another length than the commonest. A row per vector and component, numbered
    from 1 by falling variance: ``n`` (vectors), ``deviation`` (the exact sum of
    squares of n times the vector less the sum of all; null beyond a long),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the components' covariance is from the identity).
    Components without variance are left out, so equal vectors give no rows.
    """
    found = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sums = found.mapInArrow(_sums, "size long, i long, n long, total long").groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    fields = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(found.schema["vec_id"].dataType.simpleString())
    if not sums:
        return found.sparkSession.createDataFrame([], fields)
    n, size = max((row.n, row.size) for row in sums)
    total = np.array([row.total for row in sorted(sums, key=lambda row: row.i) if row.size == size], np.int64)

    centred = _Whitener(n, total)
    mean = centred.rest.astype(np.longdouble)
    covariance = _product_matrix(found, centred, size) / np.longdouble(n) - np.outer(mean, mean)
    values, axes = eigenvectors(covariance)
    kept = int((values[:most] > values.sum() * 1e-14).sum())
    if not kept:
        return found.sparkSession.createDataFrame([], fields)
    whitener = _Whitener(n, total, axes[:, :kept] / np.sqrt(values[:kept]))
    error = float(np.abs(_product_matrix(found, whitener, kept) / n - np.eye(kept)).max())

    rows = found.mapInArrow(whitener.whiten, "vec_id {}, deviation long, whitened array<double>".format(found.schema["vec_id"].dataType.simpleString()))
    shares = F.array(*map(F.lit, (values[:kept] / values.sum()).tolist()))
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("i")].alias("explained"), F.lit(error).alias("identity_error"),
    )
