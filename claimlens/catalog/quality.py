"""Data-quality queries over the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.catalog import sql_fragments as S
from claimlens.catalog.inputs import claims_raw, paths, roster, transactions_raw
from claimlens.operators import quality as Q
from claimlens.plans.claims_jobs import quarantine_job
from claimlens.session import scratch_path

RAW_CLAIM_COLUMNS = (
    "Id", "PATIENTID", "PROVIDERID", "PAYERID", "DIAGNOSIS1", "DIAGNOSIS2",
    "SERVICEDATE", "STATUS", "NOTES", "LOADED_AT",
)


def enforce_claim_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw claim line with the names of its missing or unparsable required fields."""
    return Q.enforce_claim_schema(claims_raw(spark, folder).select(*RAW_CLAIM_COLUMNS))


def quarantine_bad_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quarantine job; return the transaction lines set aside."""
    (tx_path,) = paths(folder, "claim_transactions")
    work = scratch_path(spark, "amount-quarantine")
    return quarantine_job(spark, tx_path, f"{work}/quarantine", f"{work}/clean")


def unmatched_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lines tied to no claim, with the reason."""
    return Q.unmatched_transactions(claims_raw(spark, folder), transactions_raw(spark, folder))


def unknown_provider_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines whose provider is not on the roster."""
    return Q.unknown_provider_claims(claims_raw(spark, folder), roster(spark, folder))


def duplicate_claim_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Claim ids arriving on several lines, with line and version counts."""
    return Q.duplicate_claim_ids(claims_raw(spark, folder).select(*RAW_CLAIM_COLUMNS))


# DuckDB statements of the results above, over the raw tables.

ENFORCE_CLAIM_SCHEMA_SQL = f"""SELECT *, nullif(concat_ws(',',
    CASE WHEN Id IS NULL THEN 'Id' END, CASE WHEN PATIENTID IS NULL THEN 'PATIENTID' END,
    CASE WHEN PROVIDERID IS NULL THEN 'PROVIDERID' END, CASE WHEN DIAGNOSIS1 IS NULL THEN 'DIAGNOSIS1' END,
    CASE WHEN {S.SERVICE_DATE} IS NULL THEN 'SERVICEDATE' END), '') AS problems
FROM claim_records"""
QUARANTINE_BAD_AMOUNTS_SQL = f"""SELECT ID, CLAIMID, AMOUNT,
  CASE WHEN regexp_replace(AMOUNT, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty' ELSE 'not_a_number' END AS reason
FROM claim_transactions WHERE AMOUNT IS NOT NULL AND ({S.AMOUNT}) IS NULL"""
UNMATCHED_TRANSACTIONS_SQL = """SELECT ID, CLAIMID, AMOUNT,
  CASE WHEN CLAIMID IS NULL THEN 'no_claim_id' ELSE 'unknown_claim' END AS reason
FROM claim_transactions t
WHERE CLAIMID IS NULL OR NOT EXISTS (SELECT 1 FROM claim_records c WHERE c.Id = t.CLAIMID)"""
UNKNOWN_PROVIDER_CLAIMS_SQL = """SELECT Id, PROVIDERID, LOADED_AT FROM claim_records c
WHERE PROVIDERID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM provider_roster r WHERE r.PROVIDERID = c.PROVIDERID)"""
DUPLICATE_CLAIM_IDS_SQL = f"""WITH v AS (
  SELECT Id, LOADED_AT, count(*) AS copies FROM claim_records WHERE Id IS NOT NULL
  GROUP BY {", ".join(RAW_CLAIM_COLUMNS)})
SELECT Id AS claim_id, sum(copies)::BIGINT AS line_count, count(*)::BIGINT AS version_count,
  min(LOADED_AT) AS first_loaded, max(LOADED_AT) AS last_loaded
FROM v GROUP BY Id HAVING sum(copies) >= 2"""
