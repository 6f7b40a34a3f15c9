"""Queries whose result SQL cannot state, checked against brute-force versions on the test tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import numpy as np
import pytest

from claimlens.catalog import claims, distributions, matrices, query_sql
from tests.compare import duckdb_rows

SQL = query_sql()


def jvm_text(v: float) -> str:
    """A double in JVM notation: shortest digits, a fraction part, E-notation outside [1e-3, 1e7)."""
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    if 1e-3 <= abs(v) < 1e7:
        text = repr(v)
        return text if "." in text else text + ".0"
    digits, exponent = f"{Decimal(repr(v)):E}".split("E")
    mantissa = digits.rstrip("0").rstrip(".") if "." in digits else digits
    if "." not in mantissa:
        mantissa += ".0"
    return f"{mantissa}E{int(exponent)}"


def test_jvm_text_rules():
    assert [jvm_text(v) for v in (1e7, 0.001, 1e-4, 12.25, -3.0, 123456.5)] == [
        "1.0E7", "0.001", "1.0E-4", "12.25", "-3.0", "123456.5",
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_text_matches_formatted_product(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = sorted(r["line"] for r in matrices.format_product_text(spark, tables).collect())
    _, rows = duckdb_rows(tables, SQL["matrix_multiply"])
    assert got == sorted(f"(({i},{k}),{jvm_text(v)})" for i, k, v in rows)


def test_covariance_text_reads_back_exactly(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = matrices.format_covariance_text(spark, tables).collect()
    _, want = duckdb_rows(tables, SQL["covariance_matrix"])
    expected = {(i, j): v for i, j, v in want}
    assert len(rows) == len(expected)
    for r in rows:
        i, j, v = r["line"].strip("()").split(",")
        assert (int(i), int(j)) == (r["i"], r["j"])
        assert float(v) == r["v"]
        assert math.isclose(r["v"], expected[(r["i"], r["j"])], rel_tol=1e-9, abs_tol=1e-9)


def _dense_problem(tables):
    _, x = duckdb_rows(tables, "SELECT i, j, sum(v) FROM design_entries WHERE v IS NOT NULL GROUP BY i, j")
    _, y = duckdb_rows(tables, "SELECT i, v FROM target_values")
    rows = sorted({i for i, _, _ in x})
    where = {i: n for n, i in enumerate(rows)}
    n_features = max(j for _, j, _ in x) + 1
    design = np.zeros((len(rows), n_features))
    for i, j, v in x:
        design[where[i], j] = v
    target = np.zeros(len(rows))
    for i, v in y:
        if i in where:
            target[where[i]] = v
    return design, target


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regressions_match_numpy_minimum_norm_solution(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    design, target = _dense_problem(tables)
    gram = design.T @ design
    want = np.linalg.pinv(gram, rcond=1e-9, hermitian=True) @ (design.T @ target)
    direct = np.array([r["theta"] for r in matrices.linear_regression(spark, tables).orderBy("j").collect()])
    assert np.allclose(direct, want, rtol=1e-6, atol=1e-6)
    iterative = matrices.linear_regression_iterative(spark, tables).orderBy("j").collect()
    assert np.allclose([r["theta"] for r in iterative], want, rtol=1e-4, atol=1e-4)


def _ranks(sorted_values, threshold):
    lo = int(np.searchsorted(sorted_values, threshold, side="left"))
    hi = int(np.searchsorted(sorted_values, threshold, side="right")) - 1
    return lo, hi


def test_approximate_queries_stay_within_rank_bounds(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    _, rows = duckdb_rows(tables, f"SELECT cost FROM ({SQL['curate_claims']}) WHERE NOT isnan(cost)")
    values = np.sort(np.array([r[0] for r in rows]))
    n = len(values)

    def within(q, p):
        lo, hi = _ranks(values, q)
        target = p * (n - 1)
        assert lo <= hi and min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.01 * n

    summary = distributions.cost_summary_approx(spark, tables).first()
    exact = distributions.cost_summary(spark, tables).first()
    for name in ("count", "mean", "std", "min", "max"):
        assert math.isclose(summary[name], exact[name], rel_tol=1e-12)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        within(summary[name], p)
    flagged = distributions.flag_upper_tail_approx(spark, tables).collect()
    threshold = flagged[0]["threshold"]
    within(threshold, 0.95)
    assert all(r["is_high_cost"] == (r["cost"] > threshold or math.isnan(r["cost"])) for r in flagged)
    for r in distributions.cost_concentration_approx(spark, tables).collect():
        within(r["threshold"], r["quantile"])
        above = values[values > r["threshold"]]
        assert math.isclose(r["claim_share"], len(above) / n)
        assert math.isclose(r["cost_share"], above.sum() / values.sum(), rel_tol=1e-9)


def test_flagship_ranking_from_raw_equals_ranking_of_kpis(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    raw = [tuple(r) for r in claims.top_risk_providers_from_raw(spark, tables).collect()]
    ranked = [tuple(r) for r in claims.top_risk_providers(spark, tables).collect()]
    # Text forms: the odd tables hold a provider whose score is NaN, and NaN != NaN.
    assert [repr((r[0], r[1], r[6])) for r in raw] == [repr((r[0], r[2], r[1])) for r in ranked]
