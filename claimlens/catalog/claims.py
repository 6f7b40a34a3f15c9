"""Claims queries: standardization, pricing, curation, KPIs, rankings and the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.catalog import sql_fragments as S
from claimlens.catalog.inputs import claims_raw, curated, paths, roster, transactions_raw
from claimlens.operators import curation as C
from claimlens.operators import kpis as K
from claimlens.plans import claims_jobs as J
from claimlens.plans.merge import merge_curated_claims_job
from claimlens.plans.report import cost_report as stacked_report
from claimlens.session import scratch_path

# Receipt time splitting the initial curated table from the merged batch.
DEFAULT_MERGE_CUT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

KPI_COLUMNS = ("provider_id", "claim_count", "total_cost", "avg_cost", "max_cost")


def standardize_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw claim line with standard key names and its parsed UTC service time."""
    return C.standardize_claims(claims_raw(spark, folder)).select(*C.STANDARD_CLAIM_COLUMNS)


def standardize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw transaction line with its claim key and parsed amount."""
    return C.standardize_transactions(transactions_raw(spark, folder))


def claim_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Total parsed transaction amount per claim id (NaN if any amount is NaN)."""
    return C.claim_costs(C.transaction_amounts(transactions_raw(spark, folder)))


def attach_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Every standardized claim line with its claim's total cost (NULL when unpriced)."""
    costs = claim_costs(spark, folder)
    return C.attach_costs(standardize_claims(spark, folder), costs).select(*J.CURATED_COLUMNS)


def costed_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines that received a cost, before deduplication."""
    costs = claim_costs(spark, folder)
    return C.costed_claims(standardize_claims(spark, folder), costs).select(*J.CURATED_COLUMNS)


def dedupe_claims(spark: SparkSession, folder: str) -> DataFrame:
    """One preferred line per claim id, before pricing."""
    return C.dedupe_claims(standardize_claims(spark, folder)).select(*C.STANDARD_CLAIM_COLUMNS)


def curate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Run the curation job into the work folder and return the curated table it wrote."""
    claims_path, tx_path = paths(folder, "claim_records", "claim_transactions")
    return J.curate_job(spark, claims_path, tx_path, scratch_path(spark, "curated"))


def curate_claims_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Run the month-partitioned curation job and return the table read back."""
    claims_path, tx_path = paths(folder, "claim_records", "claim_transactions")
    return J.curate_partitioned_job(spark, claims_path, tx_path, scratch_path(spark, "curated-by-month"))


def merge_curated_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Curate receipts before a cut-off, merge the later ones in place, return the table."""
    claims_path, tx_path = paths(folder, "claim_records", "claim_transactions")
    return merge_curated_claims_job(spark, claims_path, tx_path, scratch_path(spark, "curated-merged"), DEFAULT_MERGE_CUT)


def provider_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Claim count and total, mean and maximum cost per provider (NULL its own group)."""
    return K.provider_kpis(curated(spark, folder))


def providers_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Every provider's KPIs ranked by total cost, highest first."""
    return J.ranked_provider_kpis(curated(spark, folder))


def cost_kpi_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run curation and the KPI job; return the ranked provider KPI table it wrote."""
    work = scratch_path(spark, "cost-kpis")
    claims_path, tx_path = paths(folder, "claim_records", "claim_transactions")
    J.curate_job(spark, claims_path, tx_path, f"{work}/curated")
    return J.cost_kpi_job(spark, f"{work}/curated", f"{work}/out")


def flag_high_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Curated claims with a strict high-cost flag at 1000.0."""
    return K.flag_high_cost(curated(spark, folder))


def high_cost_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Only the curated claims flagged high cost."""
    return K.high_cost_claims(K.flag_high_cost(curated(spark, folder)))


def flagged_claims_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten flagged claims with the smallest claim ids."""
    return K.preview(K.flag_high_cost(curated(spark, folder)), [F.col("claim_id")], 10)


def provider_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Provider KPIs with the composite risk score."""
    return K.with_risk_score(K.provider_kpis(curated(spark, folder)))


def top_risk_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 highest risk scores, score first."""
    ranked = K.top_risk_providers(provider_risk_scores(spark, folder))
    return ranked.select("rank", "risk_score", *KPI_COLUMNS)


def top_risk_providers_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 highest risk scores computed straight from raw extracts."""
    claims_path, tx_path = paths(folder, "claim_records", "claim_transactions")
    return J.top_risk_providers_job(spark, claims_path, tx_path)


def provider_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-provider measures under report rules (NULL keys and NaN costs skipped)."""
    return K.provider_summary(curated(spark, folder))


def top_providers(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest provider totals under report rules."""
    return K.top_providers(K.provider_summary(curated(spark, folder)))


def patient_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Total cost per patient, NaN skipped."""
    return K.patient_costs(curated(spark, folder))


def top_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The ten patients with the largest totals."""
    return K.top_patients(K.patient_costs(curated(spark, folder)))


def provider_risk_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Share of spend, high-cost rate and their mean, per provider."""
    return K.provider_risk_indicators(K.flag_high_cost(curated(spark, folder)))


def cost_by_service_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend per provider, from the month-partitioned curated table."""
    by_month = curate_claims_partitioned(spark, folder)
    return K.cost_by_service_month(by_month)


def claim_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and spend per normalized claim status."""
    return K.claim_status_summary(curated(spark, folder))


def specialty_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Providers, claims and spend per roster speciality."""
    return K.specialty_costs(curated(spark, folder), roster(spark, folder))


def late_arriving_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claim lines received more than 60 days after their service time."""
    from claimlens.operators.quality import late_arriving_claims as late

    return late(C.standardize_claims(claims_raw(spark, folder)))


def cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Curate, run the KPI job, then build the report from the written tables."""
    work = scratch_path(spark, "cost-report")
    claims_path, tx_path = paths(folder, "claim_records", "claim_transactions")
    J.curate_job(spark, claims_path, tx_path, f"{work}/curated")
    J.cost_kpi_job(spark, f"{work}/curated", f"{work}/out", show=False)
    read = spark.read.parquet
    return stacked_report(read(f"{work}/curated"), read(f"{work}/out/provider_kpis"), read(f"{work}/out/flagged_claims"))


# DuckDB statements of the results above, over the raw tables.

STANDARDIZE_CLAIMS_SQL = S.STANDARD_CLAIMS
STANDARDIZE_TRANSACTIONS_SQL = f"""SELECT ID AS transaction_id, CLAIMID AS claim_id, TYPE, AMOUNT AS amount_text,
  {S.AMOUNT} AS amount, LOADED_AT FROM claim_transactions"""
CLAIM_COSTS_SQL = S.CLAIM_COSTS
ATTACH_COSTS_SQL = f"SELECT s.*, c.cost FROM ({S.STANDARD_CLAIMS}) s LEFT JOIN ({S.CLAIM_COSTS}) c ON s.claim_id = c.claim_id"
COSTED_CLAIMS_SQL = f"SELECT * FROM ({ATTACH_COSTS_SQL}) WHERE cost IS NOT NULL"
DEDUPE_CLAIMS_SQL = S.DEDUPED_CLAIMS
CURATED_CLAIMS_SQL = S.CURATED
CURATED_BY_MONTH_SQL = f"SELECT *, strftime(timezone('UTC', service_date), '%Y-%m') AS service_month FROM ({S.CURATED})"
PROVIDER_KPIS_SQL = S.PROVIDER_KPIS
RANKED_PROVIDER_KPIS_SQL = f"""SELECT (row_number() OVER (ORDER BY total_cost DESC NULLS LAST, provider_id ASC NULLS LAST))::INTEGER AS rank,
  provider_id, claim_count, total_cost, avg_cost, max_cost FROM ({S.PROVIDER_KPIS})"""
FLAGGED_CLAIMS_SQL = S.FLAGGED
HIGH_COST_CLAIMS_SQL = f"SELECT * FROM ({S.FLAGGED}) WHERE is_high_cost"
FLAGGED_PREVIEW_SQL = f"SELECT * FROM ({S.FLAGGED}) ORDER BY claim_id LIMIT 10"
PROVIDER_RISK_SCORES_SQL = f"SELECT *, {S.RISK} AS risk_score FROM ({S.PROVIDER_KPIS})"
_RISK_RANKED = f"""SELECT (row_number() OVER (ORDER BY risk_score DESC NULLS LAST, provider_id ASC NULLS LAST))::INTEGER AS rank, *
FROM ({PROVIDER_RISK_SCORES_SQL}) QUALIFY rank <= 15"""
TOP_RISK_PROVIDERS_SQL = f"""SELECT rank, risk_score, provider_id, claim_count, total_cost, avg_cost, max_cost FROM ({_RISK_RANKED})"""
TOP_RISK_PROVIDERS_FROM_RAW_SQL = f"""SELECT rank, provider_id, claim_count, total_cost, avg_cost, max_cost, risk_score FROM ({_RISK_RANKED})"""
PROVIDER_SUMMARY_SQL = S.PROVIDER_SUMMARY
TOP_PROVIDERS_SQL = f"""SELECT * FROM (SELECT (row_number() OVER (ORDER BY total_cost DESC, provider_id))::INTEGER AS rank,
  provider_id, claim_count, total_cost, avg_cost, max_cost FROM ({S.PROVIDER_SUMMARY})) WHERE rank <= 5"""
PATIENT_COSTS_SQL = S.PATIENT_COSTS
TOP_PATIENTS_SQL = f"""SELECT * FROM (SELECT (row_number() OVER (ORDER BY total_cost DESC, patient_id))::INTEGER AS rank,
  patient_id, total_cost FROM ({S.PATIENT_COSTS})) WHERE rank <= 10"""
PROVIDER_RISK_INDICATORS_SQL = f"""WITH f AS ({S.FLAGGED}),
p AS (SELECT provider_id, sum(CASE WHEN NOT isnan(cost) THEN cost END) AS spend,
             count(*) FILTER (WHERE is_high_cost) AS flagged, count(*) AS claims FROM f GROUP BY provider_id),
t AS (SELECT sum(spend) AS total FROM p)
SELECT provider_id, coalesce(spend, 0.0) / nullif(total, 0.0) AS cost_share,
  flagged::DOUBLE / claims AS high_cost_rate,
  0.5 * (coalesce(spend, 0.0) / nullif(total, 0.0)) + 0.5 * (flagged::DOUBLE / claims) AS indicator_score
FROM p, t"""


def _stacked(section: str, item: str, metrics, source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{section}' AS section, CAST({item} AS VARCHAR) AS item, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM ({source})"
        for m in metrics
    )


def _cost_report_sql() -> str:
    from claimlens.catalog.distributions import COST_HISTOGRAM_SQL, COST_SUMMARY_SQL, HIGH_COST_HISTOGRAM_SQL

    kpi = ("rank", "claim_count", "total_cost", "avg_cost", "max_cost")
    parts = [
        _stacked("summary", "'all'", ("count", "mean", "std", "min", "q25", "q50", "q75", "max"), COST_SUMMARY_SQL),
        _stacked("cost_histogram", "bin", ("lo", "hi", "frequency"), COST_HISTOGRAM_SQL),
        _stacked("high_cost_histogram", "bin", ("lo", "hi", "frequency"), HIGH_COST_HISTOGRAM_SQL),
        _stacked("top_providers", "provider_id", kpi, TOP_PROVIDERS_SQL),
        _stacked("top_risk_providers", "provider_id", (*kpi, "risk_score"), TOP_RISK_PROVIDERS_SQL),
        _stacked("top_patients", "patient_id", ("rank", "total_cost"), TOP_PATIENTS_SQL),
    ]
    return "\nUNION ALL\n".join(parts)


COST_REPORT_SQL = _cost_report_sql()

COST_BY_SERVICE_MONTH_SQL = f"""SELECT service_month, provider_id, count(*)::BIGINT AS claim_count, sum(cost) AS total_cost
FROM ({CURATED_BY_MONTH_SQL}) GROUP BY service_month, provider_id"""
CLAIM_STATUS_SUMMARY_SQL = f"""SELECT upper(trim(STATUS)) AS status, count(*)::BIGINT AS claim_count, sum(cost) AS total_cost
FROM ({S.CURATED}) GROUP BY upper(trim(STATUS))"""
SPECIALTY_COSTS_SQL = f"""SELECT r.SPECIALITY AS speciality, count(*)::BIGINT AS provider_count, sum(k.claim_count)::BIGINT AS claim_count,
  sum(k.total_cost) AS total_cost, sum(k.total_cost) / sum(k.claim_count) AS avg_cost
FROM ({S.PROVIDER_KPIS}) k LEFT JOIN provider_roster r ON k.provider_id = r.PROVIDERID
GROUP BY r.SPECIALITY"""
LATE_ARRIVING_CLAIMS_SQL = f"""SELECT claim_id, service_date, LOADED_AT,
  (epoch_us(LOADED_AT) - epoch_us(service_date)) / 86400000000.0 AS delay_days
FROM ({S.STANDARD_CLAIMS}) WHERE (epoch_us(LOADED_AT) - epoch_us(service_date)) / 86400000000.0 > 60.0"""
