"""Claims jobs: curation, partitioned curation, cost KPIs and quarantine of bad amounts.

Jobs communicate through Parquet tables: curation writes the curated table
once, and every later job reads it, so the raw extracts are never rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.rendering import utc_month
from claimlens.operators import kpis as K
from claimlens.operators.curation import curate_raw
from claimlens.operators.quality import clean_amount_lines, quarantine_bad_amounts
from claimlens.sources.sinks import write_parquet
from claimlens.sources.tables import read_claim_records, read_claim_transactions

CURATED_COLUMNS = (
    "claim_id", "patient_id", "provider_id", "PAYERID", "diagnosis_code", "DIAGNOSIS2",
    "SERVICEDATE", "STATUS", "NOTES", "LOADED_AT", "service_date", "cost",
)


def curated_from_paths(spark: SparkSession, claims_path: str, transactions_path: str) -> DataFrame:
    """The curated-claims plan over raw claim and transaction tables (lazy)."""
    claims = read_claim_records(spark, claims_path)
    transactions = read_claim_transactions(spark, transactions_path)
    return curate_raw(claims, transactions).select(*CURATED_COLUMNS)


def curate_job(spark: SparkSession, claims_path: str, transactions_path: str, out_path: str) -> DataFrame:
    """Write the curated claims as Parquet at ``out_path`` (replacing it) and return them read back."""
    write_parquet(curated_from_paths(spark, claims_path, transactions_path), out_path)
    return spark.read.parquet(out_path)


def with_service_month(curated: DataFrame) -> DataFrame:
    """Append ``service_month`` = UTC 'YYYY-MM' of ``service_date`` (NULL stays NULL)."""
    return curated.withColumn("service_month", utc_month("service_date"))


def curate_partitioned_job(
    spark: SparkSession, claims_path: str, transactions_path: str, out_path: str
) -> DataFrame:
    """Write curated claims partitioned by ``service_month``; claims without a date land in the NULL partition.

    Readers filtering on ``service_month`` only open the matching folders.
    """
    curated = with_service_month(curated_from_paths(spark, claims_path, transactions_path))
    write_parquet(curated, out_path, partition_by=["service_month"])
    return spark.read.schema(curated.schema).parquet(out_path)


def read_partitioned_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned curated table back with ``service_month`` as text."""
    schema = spark.read.parquet(path).schema
    fields = [f for f in schema.fields if f.name != "service_month"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", service_month string"
    return spark.read.schema(ddl).parquet(path).select(*CURATED_COLUMNS, "service_month")


def ranked_provider_kpis(curated: DataFrame) -> DataFrame:
    """Provider KPIs with ``rank`` by total cost (NaN first), provider ascending, NULL last."""
    return K.providers_by_cost(K.provider_kpis(curated)).select(
        "rank", "provider_id", "claim_count", "total_cost", "avg_cost", "max_cost"
    )


def top_risk_providers_job(
    spark: SparkSession, claims_path: str, transactions_path: str, k: int = 15
) -> DataFrame:
    """The ``k`` providers with the highest composite risk score, straight from raw extracts.

    One lazy plan: curation, provider KPIs, risk score, distributed top-k.
    Only the ``k`` result rows ever reach the driver.
    """
    scored = K.with_risk_score(K.provider_kpis(curated_from_paths(spark, claims_path, transactions_path)))
    return K.top_risk_providers(scored, k).select(
        "rank", "provider_id", "claim_count", "total_cost", "avg_cost", "max_cost", "risk_score"
    )


def cost_kpi_job(
    spark: SparkSession,
    curated_path: str,
    out_dir: str,
    threshold: float = K.HIGH_COST_THRESHOLD,
    show: bool = True,
) -> DataFrame:
    """Write ``provider_kpis`` and ``flagged_claims`` under ``out_dir``; return the KPI table read back.

    Prints the first ten flagged claims (by claim id) when ``show`` is set.
    """
    curated = spark.read.parquet(curated_path)
    kpi_path = f"{out_dir.rstrip('/')}/provider_kpis"
    flagged_path = f"{out_dir.rstrip('/')}/flagged_claims"
    write_parquet(ranked_provider_kpis(curated), kpi_path)
    write_parquet(K.flag_high_cost(curated, threshold), flagged_path)
    if show:
        K.preview(spark.read.parquet(flagged_path), [F.col("claim_id")], 10).show(truncate=40)
    return spark.read.parquet(kpi_path)


def quarantine_job(
    spark: SparkSession, transactions_path: str, quarantine_path: str, clean_path: str | None = None
) -> DataFrame:
    """Write transaction lines with unparsable amounts to their own table; optionally the clean rest too."""
    raw = read_claim_transactions(spark, transactions_path)
    write_parquet(quarantine_bad_amounts(raw), quarantine_path)
    if clean_path:
        write_parquet(clean_amount_lines(raw), clean_path)
    return spark.read.parquet(quarantine_path)
