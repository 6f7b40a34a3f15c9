"""Whitening against NumPy's own eigenvalues; all vectors are made up."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from claimlens.llm.queries import whiten_embeddings
from claimlens.llm.whitening import count_above, leading_eigenpairs, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (turn * np.array(values)) @ turn.T


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [7, 7, 7, 1, 1, 0, 0], [1], [0, 0], [3, 3 - 1e-7, 3 - 2e-7, 2], [1e-9, 1e9, 1]])
def test_eigenpairs_are_right_and_in_order(values):
    matrix = symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 4)
    want = [v for v in sorted(values, reverse=True) if v > max(values) * 1e-11][:4]
    assert np.allclose(found, want, rtol=1e-9, atol=1e-6 * max(values) * 1e-6)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)


def test_counts_hold_for_zero_diagonals():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert count_above(np.zeros((3, 3)), 0.0) == 0
    assert [count_above(np.diag([1.0, 2.0, 3.0]), s) for s in (0, 1.5, 2.5, 3.5)] == [3, 2, 1, 0]


def test_whitening_equals_a_dense_computation(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 5)) * [3, 2, 1, 0.5, 0]).astype(np.float32)
    rows = [(i, [float(c) for c in v], 0, "x") for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0, None), (900, rows[0][1], 0, None)]  # copies with equal ids
    odd = [None, [], [1.0] * 4, [None] * 5, [math.nan] + [0.0] * 4, [math.inf] + [0.0] * 4]
    rows += [(1000 + i, v, 0, None) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), components=3).toPandas()
    assert len(got) == 302 * 3 and set(got.vec_id) == {*range(300), 900}
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n = len(fit)
    spread = n * x - fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    first = got[got.vec_id < 300].sort_values(["component", "vec_id"])
    for c in (1, 2, 3):
        want = spread / n @ directions[:, -c] / math.sqrt(values[-c])
        mine = first[first.component == c]
        assert np.allclose(np.abs(mine.whitened), np.abs(want), atol=1e-8)
        assert np.allclose(mine.explained, values[-c] / np.trace(covariance), rtol=1e-9)
        assert list(mine.deviation) == list((spread**2).sum(axis=1))
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, 0, None)], [(1, [1.0, 2.0], 0, None)] * 3])
def test_without_variance_there_is_no_result(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_query_columns(spark, data_dir):
    got = whiten_embeddings(spark, os.path.join(data_dir, "odd"))
    assert got.dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
        ("explained", "double"), ("identity_error", "double"),
    ]
    assert got.agg({"identity_error": "max"}).first()[0] < 1e-9
