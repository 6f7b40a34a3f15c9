"""Quantiles, summaries and histograms against NumPy on built inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from claimlens.operators import distributions as D
from claimlens.operators.quantiles import approx_quantiles, exact_quantiles


def costs(spark, values):
    return spark.createDataFrame([(f"c{n}", v) for n, v in enumerate(values)], "claim_id string, cost double")


def test_quartiles_are_interpolated(spark):
    row = D.cost_summary(costs(spark, [1.0, 2.0, 3.0, 10.0])).first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)
    assert row["count"] == 4 and row["min"] == 1.0 and row["max"] == 10.0


def test_summary_of_sample_costs(spark):
    row = D.cost_summary(costs(spark, [1000.0, 1500.5, 150.0, 100.0, 0.0])).first()
    assert row["count"] == 5 and math.isclose(row["mean"], 550.1)
    assert math.isclose(row["std"], 665.385264339, rel_tol=1e-11)
    assert (row["q25"], row["q50"], row["q75"]) == (100.0, 150.0, 1000.0)


def test_summary_edge_sizes(spark):
    empty = D.cost_summary(costs(spark, [float("nan")])).first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["q50"] is None
    one = D.cost_summary(costs(spark, [7.0])).first()
    assert one["std"] is None and one["q25"] == 7.0


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy_with_heavy_ties(spark, seed):
    rng = np.random.default_rng(seed)
    # A third of the values are one repeated number, the rest spread out.
    values = np.concatenate([np.zeros(3000), rng.normal(100, 40, 6000).round(2)])
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.95, 0.99, 1.0]
    df = spark.createDataFrame([(float(v),) for v in values], "cost double").repartition(7)
    n, got = exact_quantiles(df, "cost", probs)
    assert n == len(values)
    for p, g in zip(probs, got):
        assert math.isclose(g, float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_approx_quantiles_stay_within_rank_bound(spark):
    values = np.arange(20000, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in values], "cost double")
    for p, q in zip([0.25, 0.5, 0.95], approx_quantiles(df, "cost", [0.25, 0.5, 0.95])):
        assert abs(np.searchsorted(values, q) - p * (len(values) - 1)) <= 0.01 * len(values)


def _hist(spark, values, bins=30):
    rows = D.equal_width_histogram(costs(spark, values), bins=bins).orderBy("bin").collect()
    return [r["frequency"] for r in rows], [r["lo"] for r in rows] + [rows[-1]["hi"]]


def test_histogram_matches_numpy(spark):
    values = [round(k * 0.01, 2) for k in range(301)]
    freq, edges = _hist(spark, values)
    want, want_edges = np.histogram(values, bins=30)
    assert freq == list(want)
    assert np.allclose(edges, want_edges, rtol=0, atol=1e-12)


def test_histogram_constant_and_empty(spark):
    freq, edges = _hist(spark, [5.0, 5.0])
    assert edges[0] == 4.5 and math.isclose(edges[-1], 5.5) and freq[15] == 2 and sum(freq) == 2
    freq, edges = _hist(spark, [float("nan"), float("inf")])
    assert len(freq) == 30 and sum(freq) == 0 and edges[0] == 0.0 and math.isclose(edges[-1], 1.0)


def test_sample_histogram_bins(spark):
    freq, _ = _hist(spark, [1000.0, 1500.5, 150.0, 100.0, 0.0])
    assert [b for b, f in enumerate(freq) if f] == [0, 1, 2, 19, 29]


def test_upper_tail_and_concentration(spark):
    df = costs(spark, [1000.0, 1500.5, 150.0, 100.0, 0.0])
    flagged = {r["claim_id"]: (r["threshold"], r["is_high_cost"]) for r in D.flag_upper_tail(df).collect()}
    assert all(math.isclose(t, 1400.4) for t, _ in flagged.values())
    assert [c for c, (_, f) in flagged.items() if f] == ["c1"]
    rows = D.cost_concentration(df, [0.5]).collect()
    assert rows[0]["threshold"] == 150.0 and rows[0]["claim_share"] == 0.4
    assert math.isclose(rows[0]["cost_share"], 2500.5 / 2750.5)
