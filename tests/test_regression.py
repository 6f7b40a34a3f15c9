"""Normal-equation regression against NumPy, including rank-deficient designs."""

from __future__ import annotations

import numpy as np
import pytest

from claimlens.operators.regression import linear_regression, linear_regression_iterative
from tests import fixtures as X


def frames(spark, grid, targets):
    x = X.entries(spark, grid)
    y = spark.createDataFrame([(i, float(v)) for i, v in enumerate(targets)], "i bigint, v double")
    return x, y


def theta(df):
    return [r["theta"] for r in df.orderBy("j").collect()]


def test_exact_fit(spark):
    x, y = frames(spark, X.X, X.Y)
    assert np.allclose(theta(linear_regression(x, y)), [50, 50, 20, 50], atol=1e-6)


def test_unused_feature_gets_zero(spark):
    x, y = frames(spark, X.X, X.Y)
    assert np.allclose(theta(linear_regression(x, y, n_features=5)), [50, 50, 20, 50, 0], atol=1e-6)


def test_identical_features_share_weight(spark):
    grid = [row + [row[1]] for row in X.X]
    x, y = frames(spark, grid, X.Y)
    assert np.allclose(theta(linear_regression(x, y)), [50, 25, 20, 50, 25], atol=1e-6)


def test_row_without_target_acts_as_zero(spark):
    grid = X.X + [[1, 5, 5, 5]]
    x, _ = frames(spark, grid, X.Y)
    y = spark.createDataFrame([(i, float(v)) for i, v in enumerate(X.Y)], "i bigint, v double")
    want = np.linalg.lstsq(np.array(grid, dtype=float), np.array(X.Y + [0.0]), rcond=None)[0]
    assert np.allclose(theta(linear_regression(x, y)), want, atol=1e-6)


def test_feature_outside_range_fails(spark):
    x, y = frames(spark, X.X, X.Y)
    with pytest.raises(ValueError, match="outside"):
        linear_regression(x, y, n_features=3)


def test_iterative_matches_direct(spark):
    rng = np.random.default_rng(4)
    design = np.column_stack([np.ones(300), rng.normal(size=(300, 5))])
    design[:, 5] = design[:, 2]  # identical columns: minimum-norm answer needed
    target = design @ np.array([1.0, 2.0, -1.0, 0.5, 3.0, 0.0]) + rng.normal(scale=0.1, size=300)
    x, y = frames(spark, design.tolist(), target.tolist())
    direct = np.array(theta(linear_regression(x, y, n_features=7)))
    result = linear_regression_iterative(x, y, n_features=7).orderBy("j").collect()
    iterative = np.array([r["theta"] for r in result])
    assert np.allclose(iterative, direct, rtol=1e-4, atol=1e-4)
    assert iterative[6] == 0.0 and result[0]["iterations"] > 0
