"""Cost-distribution queries: summary, histograms, upper-tail flags and concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.catalog import sql_fragments as S
from claimlens.catalog.inputs import curated
from claimlens.operators import distributions as D
from claimlens.operators import kpis as K


def cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of curated costs."""
    return D.cost_summary(curated(spark, folder, materialize=True))


def cost_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same summary with sketch quartiles, for very large inputs."""
    return D.cost_summary(curated(spark, folder, materialize=True), approximate=True)


def cost_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins over the curated cost range."""
    return D.equal_width_histogram(curated(spark, folder, materialize=True).select("cost"))


def high_cost_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins over the high-cost claims' own range."""
    flagged = K.flag_high_cost(curated(spark, folder, materialize=True))
    return D.equal_width_histogram(K.high_cost_claims(flagged).select("cost"))


def flag_upper_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Curated claims flagged above the exact 95th cost percentile."""
    return D.flag_upper_tail(curated(spark, folder, materialize=True))


def flag_upper_tail_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same flags against a sketch percentile."""
    return D.flag_upper_tail(curated(spark, folder, materialize=True), approximate=True)


def cost_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of claims and spend above exact cost quantiles."""
    return D.cost_concentration(curated(spark, folder, materialize=True))


def cost_concentration_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same shares above sketch quantiles."""
    return D.cost_concentration(curated(spark, folder, materialize=True), approximate=True)


# DuckDB statements of the exact results above, over the raw tables.

_FINITE_COSTS = f"SELECT cost FROM ({S.CURATED}) WHERE NOT isnan(cost)"
COST_SUMMARY_SQL = f"""SELECT count(cost)::BIGINT AS count, avg(cost) AS mean, stddev_samp(cost) AS std, min(cost) AS min,
  quantile_cont(cost, 0.25) AS q25, quantile_cont(cost, 0.5) AS q50, quantile_cont(cost, 0.75) AS q75, max(cost) AS max
FROM ({_FINITE_COSTS})"""
COST_HISTOGRAM_SQL = S.histogram(f"SELECT cost AS x FROM ({S.CURATED})")
HIGH_COST_HISTOGRAM_SQL = S.histogram(f"SELECT cost AS x FROM ({S.FLAGGED}) WHERE is_high_cost")
FLAG_UPPER_TAIL_SQL = f"""WITH c AS ({S.CURATED}), t AS (SELECT quantile_cont(cost, 0.95) AS threshold FROM c WHERE NOT isnan(cost))
SELECT claim_id, cost, threshold, cost > threshold AS is_high_cost FROM c, t"""
COST_CONCENTRATION_SQL = "WITH v AS (" + _FINITE_COSTS + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT {q}::DOUBLE AS quantile, t AS threshold,
  (SELECT count(*) FROM v WHERE cost > t)::DOUBLE / nullif((SELECT count(*) FROM v), 0) AS claim_share,
  coalesce((SELECT sum(cost) FROM v WHERE cost > t), 0.0) / nullif((SELECT sum(cost) FROM v), 0.0) AS cost_share
FROM (SELECT quantile_cont(cost, {q}) AS t FROM v)"""
    for q in (0.5, 0.9, 0.95, 0.99)
)
