"""Whitened embeddings against an eigendecomposition of the exact covariance."""

from fractions import Fraction

import numpy as np
import pytest

from apptrail.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, vector string, n int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "v", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_whitened_rows_match_the_exact_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.1, 3, 12) + 7).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0, 2.0]]
    rows = whitening.whiten(frame(spark, [*vectors, *odd, vectors[0]])).collect()
    x = np.floor(1024 * np.array([*vectors, vectors[0]], np.float32).astype(np.float64)).astype(int) + 100_000
    ids = [*range(300), 306]
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(got) == 301 * 8 and {r.n for r in rows} == {n}
    for c in range(8):
        want = centred @ axes[:, c] / np.sqrt(values[c])
        have = np.array([got[i, c + 1].whitened for i in ids])
        assert np.allclose(have, want * np.sign(have @ want), atol=1e-9)
        assert got[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
    for row, i in zip(x.tolist(), ids):
        assert got[i, 1].deviation == sum((n * v - s) ** 2 for v, s in zip(row, sums.tolist()))
    assert len({r.identity_error for r in rows}) == 1 and rows[0].identity_error < 1e-10


def test_vectors_without_variance(spark):
    assert whitening.whiten(frame(spark, [])).collect() == []
    assert whitening.whiten(frame(spark, [None, [1.0, 2.0]])).collect() == []
    assert whitening.whiten(frame(spark, [[1.0, 2.0]] * 3)).collect() == []
    flat = whitening.whiten(frame(spark, [[1.0, 2.0, 3.0], [2.0, 2.0, 3.0], [2.0, 2.0, 3.0]])).collect()
    assert {r.component for r in flat} == {1} and flat[0].explained == pytest.approx(1)


@pytest.mark.parametrize("values", [
    np.geomspace(1, 1e-6, 40), np.repeat([5.0, 2.0, 1.0], [7, 20, 3]), np.concatenate([1 + 1e-9 * np.arange(10), [0.5, 0.1, 0]]),
])
def test_eigenvectors_to_double_precision(values):
    """Also where eigenvalues are equal or differ by less than single precision shows."""
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (3 * np.eye(len(values)) - basis.T @ basis) / 2
    a = basis @ np.diag(values) @ basis.T
    found, vectors = whitening.eigenvectors(a)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-15 * values.max() * len(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15 * len(values)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-15 * values.max() * len(values)


def test_products_of_large_numbers_are_exact():
    x = np.array([[3 << 28, 1], [5, (1 << 29) + 1]])
    want = [[sum(Fraction(int(r[i])) * int(r[j]) for r in x) for j in range(2)] for i in range(2)]
    assert whitening.products(x).tolist() == want
