"""Whitening against the eigenvectors that NumPy finds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import whitening


def spectrum(values, seed=0):
    """A symmetric matrix with these eigenvalues."""
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return q * np.array(values) @ q.T


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [5, 5, 5, 1], [1, 0, 0, 0], [1e9, 1.0, 1e-3, 0], [-2, -1, 0, 1, 2], [1 + 1e-9, 1, 1 - 1e-9], [0, 0],
    list(np.linspace(1, 40, 40)), [0.5 ** k for k in range(40)]])
def test_components_equal_numpys(values):
    matrix = spectrum(values)
    found = list(whitening.principal_components(matrix))
    scale = max(np.abs(values))
    assert np.allclose([e for e, _ in found], sorted(values, reverse=True), atol=1e-13 * scale * len(values), rtol=0)
    axes = np.array([v for _, v in found])
    assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(axes.T * [e for e, _ in found] @ axes, matrix, atol=1e-13 * scale * len(values))


def test_whitened_vectors_far_from_zero(spark):
    draw = np.random.default_rng(4)
    body = (draw.normal(size=(1500, 10)) @ draw.normal(size=(10, 10)) * 300).astype(np.int64) + 100_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(body)] + [(2000, None, "x"), (2001, [None] * 10, "x"), (2002, [1, 2], "x"), (2003, [], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, whitened string").repartition(4)
    model = whitening.fit_whitening(vectors, components=4)
    n, total = len(body), body.sum(axis=0)
    assert model.n == n and model.sums.tolist() == total.tolist()
    centred = body - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12)
    x = F.col("embedding")
    found = vectors.where(model.usable(x)).select("vec_id", model.whiten(x).alias("white"), model.deviation(x).alias("away"))
    assert found.schema["away"].dataType.simpleString() == "bigint" and whitening.identity_error(found, "white") < 1e-10
    found = {r["vec_id"]: r for r in found.collect()}
    assert len(found) == n
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    white = np.array([found[i]["white"] for i in range(n)])
    assert np.allclose(white * np.sign(white[0] * expected[0]), expected, atol=1e-9)
    assert all(found[i]["away"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(body[i], total)) for i in range(n))


@pytest.mark.parametrize("rows, components", [([], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0])] * 3, 0), ([(1, [1.0, 2.0]), (2, [1.0, 4.0])], 1)])
def test_vectors_without_variance_have_no_components(spark, rows, components):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(vectors)
    x = F.col("embedding")
    found = vectors.where(model.usable(x)).select(model.whiten(x).alias("whitened"), model.deviation(x))
    assert [len(r["whitened"]) for r in found.collect()] == [components] * len(rows)
    assert whitening.identity_error(found) < 1e-12
