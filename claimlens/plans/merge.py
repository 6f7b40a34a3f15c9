"""Incremental curation: merge late receipts into a curated table built from earlier ones.

A batch of claim and transaction lines affects the claim ids it mentions.
Only those claims are re-curated, from all of their lines (earlier and
new), and upserted by ``claim_id``; claims whose cost disappears are
deleted. The merged table is written beside the old one, which readers keep
until it is complete. The result always equals curating everything at once,
and merging the same batch again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.curation import curate_raw
from claimlens.plans.claims_jobs import CURATED_COLUMNS
from claimlens.plans.versions import read_table, replace_table, upsert_table
from claimlens.session import staged
from claimlens.sources.tables import read_claim_records, read_claim_transactions


def affected_claim_ids(batch_claims: DataFrame, batch_transactions: DataFrame) -> DataFrame:
    """Distinct non-NULL claim ids mentioned by a batch of raw lines."""
    ids = batch_claims.select(F.col("Id").alias("claim_id")).unionByName(
        batch_transactions.select(F.col("CLAIMID").alias("claim_id"))
    )
    return ids.where(F.col("claim_id").isNotNull()).distinct()


def recurate(all_claims: DataFrame, all_transactions: DataFrame, ids: DataFrame) -> DataFrame:
    """Curated rows for ``ids`` only, from every raw line of those claims."""
    claims = all_claims.join(ids.select(F.col("claim_id").alias("Id")), "Id", "left_semi")
    transactions = all_transactions.join(ids.select(F.col("claim_id").alias("CLAIMID")), "CLAIMID", "left_semi")
    return curate_raw(claims, transactions).select(*CURATED_COLUMNS)


def merge_batch(
    table_path: str,
    all_claims: DataFrame,
    all_transactions: DataFrame,
    batch_claims: DataFrame,
    batch_transactions: DataFrame,
) -> None:
    """Upsert the claims a batch touches; ``all_*`` must include the batch's lines.

    The ids and the new rows are written once; their known size then decides how they are joined.
    """
    ids = staged(affected_claim_ids(batch_claims, batch_transactions), "affected-claims")
    rows = staged(recurate(all_claims, all_transactions, ids), "recurated-claims")
    upsert_table(table_path, rows, "claim_id", ids)


def merge_curated_claims_job(
    spark: SparkSession,
    claims_path: str,
    transactions_path: str,
    table_path: str,
    cut: dt.datetime,
) -> DataFrame:
    """Curate lines received before ``cut``, then merge the later ones in place; return the table."""
    claims = read_claim_records(spark, claims_path)
    transactions = read_claim_transactions(spark, transactions_path)
    cut_lit = F.lit(cut).cast("timestamp")
    early_c = claims.where(F.col("LOADED_AT") < cut_lit)
    early_t = transactions.where(F.col("LOADED_AT") < cut_lit)
    replace_table(curate_raw(early_c, early_t).select(*CURATED_COLUMNS), table_path)
    late_c = claims.where(~(F.col("LOADED_AT") < cut_lit) | F.col("LOADED_AT").isNull())
    late_t = transactions.where(~(F.col("LOADED_AT") < cut_lit) | F.col("LOADED_AT").isNull())
    merge_batch(table_path, claims, transactions, late_c, late_t)
    return read_table(spark, table_path)
