"""Whitening of embeddings: centred, uncorrelated components of unit variance.

Spark sums the vectors and then the products of the centred ones, so that large means
don't eat up the digits of the covariance. The covariance has a row and a column per
dimension, whatever the number of vectors. Its components come from spectral divide and
conquer: the polar factor of the covariance less a shift has an eigenvalue of 1 for each
component above the shift and -1 below. That gives a projector on each of the two
invariant subspaces, which are split again until each holds one component. The polar
factor is found by dynamically weighted Halley iterations (QDWH), in six or seven steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, whose eigenvalues are the signs of those of ``a``."""
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(20):
        root = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        p = np.sqrt(1 + root) + 0.5 * np.sqrt(8 - 4 * root + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + root)))
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
        last, x = x, q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        x = (x + x.T) / 2
        low = min(low * (p + q * low ** 2) / (1 + r * low ** 2), 1.0)
        if 1 - low < 10 * EPS and np.linalg.norm(x - last) < np.cbrt(EPS):
            break
    return x


def principal_components(a: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Eigenvalues of a symmetric matrix in falling order, each with its unit eigenvector."""
    scale = np.linalg.norm(a)
    stack = [(a, np.eye(len(a)))]
    while stack:
        part, basis = stack.pop()
        size, mean = len(part), np.trace(part) / len(part)
        if np.linalg.norm(part - mean * np.eye(size)) <= size * EPS * scale:
            yield from ((mean, basis[:, i]) for i in range(size))
            continue
        # The mean always lies between two eigenvalues; the median splits more evenly, but may miss.
        for shift in (np.median(np.diag(part)), mean, mean + 1e-3 * np.linalg.norm(part - mean * np.eye(size)) / size):
            above = (polar_factor(part - shift * np.eye(size)) + np.eye(size)) / 2
            count = round(np.trace(above))
            if 0 < count < size and np.linalg.norm(above @ above - above) < 1e-8:
                break
        halves = []
        for projector, rank in ((above, count), (np.eye(size) - above, size - count)):
            own = np.random.default_rng(size).normal(size=(size, rank))
            for _ in range(2):
                own, _ = np.linalg.qr(projector @ own)
            halves.append((own.T @ part @ own, basis @ own))
        stack += reversed(halves)


def _usable(vector: Column) -> Column:
    """Vectors that aren't null or empty and hold neither nulls nor infinite or undefined entries."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _totals(rows: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors of the commonest length (the longest of several) and their sums by dimension."""
    kind = rows.schema["vector"].dataType.elementType.simpleString()

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            vectors = batch.column("vector")
            lengths = np.asarray(vectors.value_lengths())
            for size in np.unique(lengths).tolist():
                body = _matrix(vectors.take(pa.array(np.flatnonzero(lengths == size))), size)
                sums[size] = sums.get(size, 0) + body.sum(axis=0)
                counts[size] = counts.get(size, 0) + len(body)
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, counts[size])), pa.array(total)],
                names=["size", "i", "n", "total"])

    found = (rows.select("vector").mapInArrow(add, f"size long, i long, n long, total {kind}")
             .groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    best = found.agg(F.max(F.struct("n", "size"))).first()[0]
    if best is None:
        return 0, np.empty(0)
    return best["n"], np.array([r["total"] for r in found.where(F.col("size") == best["size"]).orderBy("i").collect()])


def _covariance(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance with divisor ``n``; each vector is centred before it is multiplied."""
    size = len(sums)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_matrix(batch.column("vector"), size) * n - sums) / n
            total += centred.T @ centred
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], names=["i", "j", "total"])

    found = rows.select("vector").mapInArrow(multiply, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total"))
    covariance = np.zeros((size, size))
    for i, j, total in found.collect():
        covariance[i, j] = total / n
    return covariance


@dataclass
class Whitening:
    """``axes`` has a unit vector per component, ``variances`` the variance along each, falling."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def usable(self, vector: Column) -> Column:
        return _usable(vector) & (F.size(vector) == len(self.sums))

    def whiten(self, vector: Column) -> Column:
        """The components of a usable vector as array<double>."""
        n, sums, scaled = self.n, self.sums, self.axes / np.sqrt(self.variances)

        def project(vectors: pd.Series) -> pd.Series:
            body = np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, len(sums)))
            return pd.Series(list((body * n - sums) / n @ scaled), dtype=object)
        return F.pandas_udf(project, T.ArrayType(T.DoubleType()))(vector)

    def deviation(self, vector: Column) -> Column:
        """Squared distance from the mean, times ``n`` squared; exact for whole numbers, an error beyond 64 bits."""
        away = F.zip_with(vector, F.lit(self.sums.tolist()), lambda x, s: self.n * x - s)
        zero = F.lit(0).cast("long") if self.sums.dtype.kind == "i" else F.lit(0.0)
        return F.aggregate(away, zero, lambda total, x: total + x * x)


def fit_whitening(vectors: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening:
    """Fit on all vectors; whole numbers are summed exactly.

    Vectors that are null or empty, hold null or non-finite entries, or have another length than most
    take no part. Components without variance can't be whitened and are left out, so constant vectors,
    a single one or none give no component. Repeated rows each count.
    """
    kind = vectors.schema[vector_col].dataType.elementType
    exact = isinstance(kind, T.IntegralType)
    rows = vectors.where(_usable(F.col(vector_col))).select(
        F.col(vector_col).cast("array<long>" if exact else "array<double>").alias("vector"))
    n, sums = _totals(rows)
    if not n:
        return Whitening(0, sums, np.empty((0, 0)), np.empty(0), 0.0)
    covariance = _covariance(rows.where(F.size("vector") == len(sums)), n, sums)
    trace = float(np.trace(covariance))
    found = [(e, v) for e, v in islice(principal_components(covariance), components) if e > len(sums) * EPS * trace]
    return Whitening(n, sums, np.array([v for _, v in found]).reshape(-1, len(sums)).T, np.array([e for e, _ in found]), trace)


def identity_error(whitened: DataFrame, name: str = "whitened") -> float:
    """The largest entry of the whitened vectors' covariance less the identity; 0 without components."""
    rows = whitened.select(F.col(name).alias("vector")).where(F.size("vector") > 0)
    n, sums = _totals(rows)
    return float(np.abs(_covariance(rows, n, sums) - np.eye(len(sums))).max()) if n else 0.0
