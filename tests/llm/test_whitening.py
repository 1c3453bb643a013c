"""Whitening against a full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from activity_lake.llm import whitening


def test_leading_eigenpairs():
    rng = np.random.default_rng(3)
    for trial in range(150):
        x = rng.integers(-5, 6, (rng.integers(1, 60), rng.integers(1, 30))) * rng.choice([1.0, 1e-3, 1e5])
        x = np.tile(x, (1, 2)) if trial % 5 == 0 else x
        x -= x.mean(axis=0)
        a = np.diag(rng.integers(1, 4, x.shape[1]).astype(float)) if trial % 7 == 0 else x.T @ x / len(x)  # also equal eigenvalues
        k = min(4, len(a))
        values, vectors = whitening.leading_eigenpairs(a, k)
        want = np.linalg.eigvalsh(a)[::-1][:k]
        size = max(abs(want).max(), 1e-300)
        assert np.allclose(values / size, want / size, atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(k), atol=1e-10)
        assert np.abs(a @ vectors.T - vectors.T * values).max() / size < 1e-12


def test_pivots_count_eigenvalues():
    rng = np.random.default_rng(4)
    a = rng.standard_normal((12, 12))
    a += a.T
    diagonal, off = whitening.tridiagonal(a)
    for shift in np.linspace(-8, 8, 40):
        assert whitening.count_above(diagonal, off, shift) == (np.linalg.eigvalsh(a) > shift).sum()


def test_whiten(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(c) for c in rng.standard_normal(6) * (3, 2, 1.5, 1, 0.7, 0.5)], "x") for i in range(400)]
    odd = [(900, None, "x"), (901, [0.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [float("nan")] * 6, None), (903, [float("-inf")] * 6, "x")]
    df = spark.createDataFrame([*rows, rows[0], (None, rows[1][1], "x"), *odd], "vec_id long, embedding array<float>, component string")
    got = whitening.whiten(df).collect()
    x = np.floor(256 * np.array([r[1] for r in [*rows, rows[0], rows[1]]], np.float32).astype(float)).astype(np.int64)
    ids = [r[0] for r in rows] + [0, None]
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = np.abs((x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    expected = sorted([(i, k + 1, int(((n * v - sums) ** 2).sum()), w[k]) for i, v, w in zip(ids, x, want) for k in range(4)], key=order)
    found = sorted([(r.vec_id, r.component, r.deviation, abs(r.whitened)) for r in got], key=order)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert np.allclose([f[3] for f in found], [e[3] for e in expected], atol=1e-9)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    assert np.allclose(sorted({r.explained for r in got})[::-1], values[::-1][:4] / values.sum())


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    one = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], schema)).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, None, 0.0), (2, 0, None, 0.0)]
    far = whitening.whiten(spark.createDataFrame([(1, [3e9]), (2, [-3e9])], schema)).collect()
    assert {r.deviation for r in far} == {None} and {abs(r.whitened) for r in far} == {1.0}
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))
