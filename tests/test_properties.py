"""Properties that must hold for any input: sums add up, identities hold, partitioning does not matter."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimlens.operators import distributions as D
from claimlens.operators import kpis as K
from claimlens.operators import matrices as M
from claimlens.operators.regression import linear_regression

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

costs = st.lists(st.floats(min_value=-1e4, max_value=1e6, allow_nan=False, allow_infinity=False), min_size=1, max_size=60)
entries = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 5), st.integers(-9, 9).map(float)), min_size=1, max_size=80
)


def claims_frame(spark, values, providers=3):
    rows = [(f"c{n}", f"p{n % providers}" if n % 7 else None, v) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, "claim_id string, provider_id string, cost double")


def cells(df, value="v"):
    return {(r[0], r[1]): r[value] for r in df.collect()}


@SLOW
@given(values=costs)
def test_provider_totals_add_up_to_all_cost(spark, values):
    kpis = K.provider_kpis(claims_frame(spark, values)).collect()
    assert sum(r["claim_count"] for r in kpis) == len(values)
    assert math.isclose(sum(r["total_cost"] for r in kpis), sum(values), rel_tol=1e-9, abs_tol=1e-6)


@SLOW
@given(values=costs)
def test_histogram_counts_add_up(spark, values):
    hist = D.equal_width_histogram(claims_frame(spark, values)).collect()
    assert len(hist) == 30 and sum(r["frequency"] for r in hist) == len(values)


@SLOW
@given(data=entries)
def test_identity_product_returns_the_matrix(spark, data):
    a = spark.createDataFrame(data, "i bigint, j bigint, v double")
    eye = spark.createDataFrame([(k, k, 1.0) for k in range(6)], "i bigint, j bigint, v double")
    assert cells(M.matrix_multiply(a, eye)) == cells(M.combine_repeated_entries(a))


@SLOW
@given(data=entries, shift=st.integers(-5, 5))
def test_covariance_is_symmetric_and_shift_invariant(spark, data, shift):
    a = spark.createDataFrame(data, "i bigint, j bigint, v double")
    moved = spark.createDataFrame([(i, j, v + shift if j == 2 else v) for i, j, v in data], "i bigint, j bigint, v double")
    base, shifted = cells(M.covariance_matrix(a)), cells(M.covariance_matrix(moved))
    assert base.keys() == shifted.keys()
    for (p, q), v in base.items():
        if v is None:
            assert shifted[(p, q)] is None
            continue
        assert math.isclose(v, base[(q, p)], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(v, shifted[(p, q)], rel_tol=1e-9, abs_tol=1e-9)


@SLOW
@given(data=entries, parts=st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, data, parts):
    a = spark.createDataFrame(data, "i bigint, j bigint, v double")
    for op, key in ((M.gram_matrix, "value"), (M.covariance_matrix, "v")):
        one, many = cells(op(a.coalesce(1)), key), cells(op(a.repartition(parts)), key)
        assert one.keys() == many.keys()
        assert all((one[c] is None and many[c] is None) or math.isclose(one[c], many[c], rel_tol=1e-9, abs_tol=1e-9) for c in one)


def test_regression_residual_is_orthogonal_to_the_design(spark):
    rng = np.random.default_rng(11)
    design = np.column_stack([np.ones(200), rng.normal(size=(200, 3))])
    target = rng.normal(size=200)
    x = spark.createDataFrame([(i, j, float(design[i, j])) for i in range(200) for j in range(4)], "i bigint, j bigint, v double")
    y = spark.createDataFrame([(i, float(t)) for i, t in enumerate(target)], "i bigint, v double")
    theta = np.array([r["theta"] for r in linear_regression(x, y).orderBy("j").collect()])
    assert np.allclose(design.T @ (target - design @ theta), 0.0, atol=1e-8)
