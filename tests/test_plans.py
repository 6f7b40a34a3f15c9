"""Physical plans: no row-at-a-time Python, no Cartesian products, pruned scans, distributed top-k."""

from __future__ import annotations

import os

import pytest

from claimlens.catalog import claims, distributions, matrices, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        claims.top_risk_providers_from_raw, claims.provider_kpis, claims.attach_costs, claims.dedupe_claims,
        quality.duplicate_claim_ids, quality.unmatched_transactions, matrices.covariance_matrix,
        matrices.gram_matrix, matrices.matrix_multiply, distributions.cost_histogram,
    ],
)
def test_no_python_rows_or_cartesian_products(spark, data_dir, query):
    plan = plan_of(query(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(claims.claim_costs(spark, os.path.join(data_dir, "sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("NOTES" not in line and "FROMDATE" not in line for line in read)
    assert "ReadSchema: struct<CLAIMID:string,AMOUNT:string>" in plan


def test_top_k_is_not_a_full_sort(spark, data_dir):
    plan = plan_of(claims.top_patients(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_small_sides_are_broadcast(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert "BroadcastHashJoin" in plan_of(matrices.matrix_multiply(spark, folder))
    assert "BroadcastHashJoin" in plan_of(quality.unknown_provider_claims(spark, folder))


def test_gram_shuffles_entries_once_by_row(spark, data_dir):
    from claimlens.operators.matrices import gram_matrix
    from claimlens.sources.tables import read_entries

    x = read_entries(spark, os.path.join(data_dir, "sf0.001", "design_entries.parquet"))
    for dense, marker in ((True, "MapInArrow"), (False, "Generate")):
        df = gram_matrix(x, dense=dense)
        df.collect()
        final = plan_of(df).split("== Initial Plan ==")[0]
        # One shuffle of the entries by row, one of the per-cell partials; no join of entries.
        assert final.count("REPARTITION_BY_COL") == 1 and final.count("Exchange") == 2
        assert marker in final and "SortMergeJoin" not in final
