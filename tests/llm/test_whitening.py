"""Whitened vectors against numpy's eigenvectors, on numbers made up for the test."""

import numpy as np
import pytest

from spendstream.llm import whitening


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(4)
    spread = np.diag([3, 2, 1, 0.5, 0.2, 0.1, 0.05, 0.02, 0.01]) @ r.normal(size=(9, 9))
    return (r.normal(size=(500, 9)) @ spread + 5).astype(np.float32)


def table(spark, rows):
    # ``n`` clashes with a column that the operator adds.
    data = [(i, None if row is None else [None if x is None else float(x) for x in row], "old") for i, row in enumerate(rows)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, n string")
    return frame.select("vec_id", "n", whitening.shifted_whole_numbers(frame.embedding, 1024, 100_000).alias("vector"))


def test_equals_eigenvectors(spark, vectors):
    odd = [None, [], [1.0, 2.0], [float("nan")] * 9, [float("inf")] * 9, [None] * 9, [3e38] * 9]
    rows = {r.vec_id: r for r in whitening.whiten(table(spark, [*vectors, *odd, vectors[0]]), 4).collect()}
    last = len(vectors) + len(odd)
    assert set(rows) == {*range(len(vectors)), last} and rows[0][1:] == rows[last][1:]
    x = np.floor(vectors[[*range(len(vectors)), 0]].astype(np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ components / np.sqrt(values))[:, ::-1][:, :4]
    found = np.array([rows[i].whitened for i in range(len(vectors))] + [rows[last].whitened])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert np.allclose(found.T @ found / n, np.eye(4), atol=1e-9) and rows[0].identity_error < 1e-9
    assert np.allclose(rows[0].explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    for i in range(50):
        assert rows[i].n == n and rows[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))


def test_fewer_dimensions_than_components(spark):
    line = [[i, 2 * i, -i, 7] for i in range(10)]
    assert {len(r.whitened) for r in whitening.whiten(table(spark, line), 8).collect()} == {1}
    assert [r.whitened for r in whitening.whiten(table(spark, [[1, 2]] * 3), 8).collect()] == [[]] * 3
    assert whitening.whiten(table(spark, [None]), 8).count() == 0


def test_factors():
    r = np.random.default_rng(1)
    for size, rank in [(1, 1), (2, 2), (7, 3), (40, 40)]:
        half = r.normal(size=(size, rank)) * 10.0 ** r.integers(-3, 3, size=rank)
        matrix = half @ half.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
        turned = whitening.orthogonal_columns(factor)
        products = turned.T @ turned
        assert np.allclose(turned @ turned.T, matrix)
        lengths = np.sqrt(np.diag(products))
        assert np.abs(products / np.outer(lengths, lengths) - np.eye(rank)).max() < 1e-12


def test_lengths_beyond_64_bits():
    rows = np.array([[3_000_000_000, 4_000_000_000], [1, 2]])
    assert whitening._squared_lengths(rows).to_pylist() == [25 * 10**18, 5]
