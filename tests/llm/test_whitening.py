"""Whitening against a plain eigenvalue decomposition. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from litterlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string, x int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "c", 2) for k, v in enumerate(vectors)], SCHEMA)


def check(rows, vectors, components):
    """Compare with the decomposition of the covariance matrix; returns the components."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in np.array(vectors, np.float32).tolist()])
    n, sums = len(x), x.sum(0)
    apart = x - sums / n
    variance, vectors = np.linalg.eigh(apart.T @ apart / n)
    variance, vectors = variance[::-1][:components], vectors[:, ::-1][:, :components]
    got = np.zeros((n, components))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - sums)
        assert r.explained == pytest.approx(variance[r.component - 1] / np.trace(apart.T @ apart / n))
    assert len(rows) == n * components
    return got, apart @ vectors / np.sqrt(variance)


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((60, 6)) * [5, 4, 3, 2, 1, 0.5] @ rng.standard_normal((6, 6))).tolist()
    found = whitening.whiten(table(spark, vectors), 4).collect()
    got, want = check(found, vectors, 4)
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9


def test_equal_deviations_are_all_found(spark):
    corners = [[(k >> d & 1) * 2.0 - 1 for d in range(4)] + [3.0] for k in range(16)]
    found = whitening.whiten(table(spark, corners)).collect()
    check(found, corners, 4)


def test_odd_vectors(spark):
    good = [[1.0, 2.0], [2.0, 1.0], [5.0, 5.0], [1.0, 2.0]]
    bad = [None, [], [None, 1.0], [float("nan"), 1.0], [1.0, float("inf")], [3e38, 1.0], [1.0, 2.0, 3.0]]
    found = whitening.whiten(table(spark, good + bad)).collect()
    check(found, good, 2)
    for vectors in ([], bad[:4], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        empty = whitening.whiten(table(spark, vectors))
        assert empty.count() == 0 and empty.columns[:3] == ["vec_id", "component", "n"]


def test_large_deviations_stay_exact():
    x = np.array([[10 ** 15, 5], [0, 7]])
    got = whitening._deviations(x, 2, x.sum(0)).to_pylist()
    assert got == [None, None]
    x = np.array([[10 ** 9, 5], [0, 7]])
    assert whitening._deviations(x, 2, x.sum(0)).to_pylist() == [10 ** 18 + 4] * 2
