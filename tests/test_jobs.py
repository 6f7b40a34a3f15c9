"""File-to-file jobs: outputs are replaced whole, read back intact, and merges are idempotent."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from claimlens.operators.curation import curate_raw
from claimlens.plans import claims_jobs as J
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = os.path.join(data_dir, "odd")
    return {t: os.path.join(folder, f"{t}.parquet") for t in ("claim_records", "claim_transactions", "design_entries", "target_values")}


def fresh(work_dir, label):
    return os.path.join(work_dir, f"{label}-{uuid.uuid4().hex[:8]}")


def test_curate_job_replaces_output(spark, tables, work_dir):
    out = fresh(work_dir, "curated")
    first = J.curate_job(spark, tables["claim_records"], tables["claim_transactions"], out).count()
    again = J.curate_job(spark, tables["claim_records"], tables["claim_transactions"], out).count()
    assert first == again > 0


def test_partitioned_curation_reads_back_and_prunes(spark, tables, work_dir):
    out = fresh(work_dir, "by-month")
    whole = J.curate_partitioned_job(spark, tables["claim_records"], tables["claim_transactions"], out)
    lazy = J.curated_from_paths(spark, tables["claim_records"], tables["claim_transactions"])
    assert_same_rows(spark_rows(whole.drop("service_month"))[1], spark_rows(lazy)[1])
    months = J.read_partitioned_curated(spark, out).where(F.col("service_month") == "2022-03")
    plan = months._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "service_month" in plan
    assert months.count() == whole.where(F.col("service_month") == "2022-03").count() > 0
    assert J.read_partitioned_curated(spark, out).where(F.col("service_month").isNull()).count() == whole.where(
        F.col("service_date").isNull()
    ).count()


def test_cost_kpi_job_writes_both_tables(spark, tables, work_dir):
    work = fresh(work_dir, "kpi")
    J.curate_job(spark, tables["claim_records"], tables["claim_transactions"], f"{work}/curated")
    kpis = J.cost_kpi_job(spark, f"{work}/curated", f"{work}/out", show=False)
    assert [r["rank"] for r in kpis.orderBy("rank").collect()] == list(range(1, kpis.count() + 1))
    flagged = spark.read.parquet(f"{work}/out/flagged_claims")
    assert flagged.count() == spark.read.parquet(f"{work}/curated").count()
