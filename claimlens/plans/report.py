"""The cost report: six result tables stacked as ``(section, item, metric, value)``.

Statistics, two histograms and three rankings, each computed in Spark from
the curated, KPI and flagged tables; only the few result rows are stacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators import kpis as K
from claimlens.operators.distributions import cost_summary, equal_width_histogram

SUMMARY_METRICS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _stack(df: DataFrame, section: str, item, metrics) -> DataFrame:
    entries = [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ]
    return df.select(
        F.lit(section).alias("section"),
        item.cast("string").alias("item"),
        F.explode(F.array(*entries)).alias("e"),
    ).select("section", "item", "e.metric", "e.value")


def cost_report(curated: DataFrame, kpis: DataFrame, flagged: DataFrame) -> DataFrame:
    """Stacked report over curated claims, provider KPIs and flagged claims."""
    summary = cost_summary(curated)
    hist = equal_width_histogram(curated.select("cost"))
    high = equal_width_histogram(K.high_cost_claims(flagged).select("cost"))
    providers = K.top_providers(K.provider_summary(curated))
    risky = K.top_risk_providers(K.with_risk_score(kpis.select("provider_id", "claim_count", "total_cost", "avg_cost", "max_cost")))
    patients = K.top_patients(K.patient_costs(curated))
    parts = [
        _stack(summary, "summary", F.lit("all"), SUMMARY_METRICS),
        _stack(hist, "cost_histogram", F.col("bin"), ("lo", "hi", "frequency")),
        _stack(high, "high_cost_histogram", F.col("bin"), ("lo", "hi", "frequency")),
        _stack(providers, "top_providers", F.col("provider_id"),
               ("rank", "claim_count", "total_cost", "avg_cost", "max_cost")),
        _stack(risky, "top_risk_providers", F.col("provider_id"),
               ("rank", "claim_count", "total_cost", "avg_cost", "max_cost", "risk_score")),
        _stack(patients, "top_patients", F.col("patient_id"), ("rank", "total_cost")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
