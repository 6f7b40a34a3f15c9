"""Tables replaced as a whole: replace, insert, delete, NULL keys, repeats and stopped jobs (made-up rows)."""

from __future__ import annotations

import os
import uuid

import pytest

from claimlens.plans.merge import merge_curated_claims_job
from tests.fixtures import LOADED, raw_claims, raw_transactions

SCHEMA = "k string, v double"


@pytest.fixture
def path(work_dir):
    return os.path.join(work_dir, f"versions-{uuid.uuid4().hex[:8]}")


def test_merging_nothing_gives_an_empty_table(spark, path):
    claims, transactions = f"{path}/claims", f"{path}/transactions"
    raw_claims(spark, []).write.parquet(claims)
    raw_transactions(spark, []).write.parquet(transactions)
    merged = merge_curated_claims_job(spark, claims, transactions, f"{path}/table", LOADED)
    assert merged.count() == 0 and "cost" in merged.columns
