"""Provider and patient cost measures, flags, risk scores and rankings.

Two sets of aggregation rules exist side by side:

* KPI rules (:func:`provider_kpis`): a NULL provider is its own group, every
  row counts, and a NaN cost propagates into sum, mean and maximum.
* Report rules (:func:`provider_summary`, :func:`patient_costs`): NULL keys
  are dropped and NaN costs are treated as missing.

All groupings are hash aggregates with map-side partial aggregation, so a
provider or patient holding a large share of claims is combined inside each
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.curation import cost_aggregates, cost_from_aggregates, merged_cost_aggregates
from claimlens.operators.ordering import ordered_positions, top_k

HIGH_COST_THRESHOLD = 1000.0
# Composite risk weights of average cost, total cost and claim count.
RISK_WEIGHTS = (0.4, 0.4, 0.2)


def missing_if_nan(c: Column) -> Column:
    """NaN becomes NULL so aggregates skip it."""
    return F.when(~F.isnan(c), c)


def flag_high_cost(claims: DataFrame, threshold: float = HIGH_COST_THRESHOLD) -> DataFrame:
    """Append ``is_high_cost = cost > threshold``; NaN is high, NULL stays NULL."""
    return claims.withColumn("is_high_cost", F.col("cost") > F.lit(float(threshold)))


def high_cost_claims(flagged: DataFrame) -> DataFrame:
    """Only the rows flagged high cost."""
    return flagged.where(F.col("is_high_cost"))


def provider_kpis(claims: DataFrame) -> DataFrame:
    """Per provider (NULL its own group): claim_count, total, average and maximum cost.

    Totals are exact sums of the claims' ten-thousandths where possible (see
    :func:`claimlens.operators.curation.cost_from_aggregates`), so they and
    the rankings built on them do not change with partitioning.
    """
    cost = F.col("cost")
    total = cost_from_aggregates("_t_")
    return (
        claims.groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("claim_count"), *cost_aggregates(cost, "_t_"), F.max(cost).alias("max_cost"))
        .select(
            "provider_id",
            "claim_count",
            total.alias("total_cost"),
            (total / F.col("_t_amounts")).alias("avg_cost"),
            "max_cost",
        )
    )


def by_total_cost() -> list[Column]:
    """Total cost descending (NaN first), provider ascending with NULL last."""
    return [F.col("total_cost").desc_nulls_last(), F.col("provider_id").asc_nulls_last()]


def providers_by_cost(kpis: DataFrame) -> DataFrame:
    """Every provider with ``rank`` 1, 2, 3... by :func:`by_total_cost`."""
    ranked = ordered_positions(kpis, by_total_cost(), position_col="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def with_risk_score(kpis: DataFrame, weights: Sequence[float] = RISK_WEIGHTS) -> DataFrame:
    """Append ``risk_score = w0*avg_cost + w1*total_cost + w2*claim_count`` (added in that order)."""
    w_avg, w_total, w_count = (F.lit(float(w)) for w in weights)
    score = (w_avg * F.col("avg_cost") + w_total * F.col("total_cost")) + w_count * F.col("claim_count")
    return kpis.withColumn("risk_score", score)


def top_risk_providers(scored: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest risk scores (NaN first), ties by provider ascending, NULL last."""
    order = [F.col("risk_score").desc_nulls_last(), F.col("provider_id").asc_nulls_last()]
    return top_k(scored, k, order)


def provider_summary(claims: DataFrame) -> DataFrame:
    """Report rules: non-NULL providers, NaN costs skipped, empty totals 0.0."""
    cost = missing_if_nan(F.col("cost"))
    total = cost_from_aggregates("_t_")
    return (
        claims.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.count(cost).alias("claim_count"), *cost_aggregates(cost, "_t_"), F.max(cost).alias("max_cost"))
        .select(
            "provider_id",
            "claim_count",
            F.coalesce(total, F.lit(0.0)).alias("total_cost"),
            (total / F.col("_t_amounts")).alias("avg_cost"),
            "max_cost",
        )
    )


def top_providers(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest report-rule totals, ties by provider ascending."""
    order = [F.col("total_cost").desc_nulls_last(), F.col("provider_id").asc_nulls_last()]
    return top_k(summary, k, order)


def patient_costs(claims: DataFrame) -> DataFrame:
    """Per non-NULL patient: total cost skipping NaN, 0.0 when nothing is left."""
    cost = missing_if_nan(F.col("cost"))
    return (
        claims.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(*cost_aggregates(cost, "_t_"))
        .select("patient_id", F.coalesce(cost_from_aggregates("_t_"), F.lit(0.0)).alias("total_cost"))
    )


def top_patients(costs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest patient totals, ties by patient ascending."""
    order = [F.col("total_cost").desc_nulls_last(), F.col("patient_id").asc_nulls_last()]
    return top_k(costs, k, order)


def preview(df: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def provider_risk_indicators(flagged: DataFrame, cost_weight: float = 0.5) -> DataFrame:
    """Per provider (NULL its own group): share of spend, high-cost rate and their weighted mean.

    ``cost_share`` divides the provider's non-NaN spend by all non-NaN spend
    (NULL when that is 0); ``high_cost_rate`` is flagged claims over claims.
    The grand total is an aggregate of the provider table, joined back as a
    single broadcast row.
    """
    per_provider = (
        flagged.groupBy("provider_id")
        .agg(
            *cost_aggregates(missing_if_nan(F.col("cost")), "_s_"),
            F.count_if(F.coalesce(F.col("is_high_cost"), F.lit(False))).alias("_flagged"),
            F.count(F.lit(1)).alias("_claims"),
        )
        .select("provider_id", cost_from_aggregates("_s_").alias("_spend"), "_flagged", "_claims")
    )
    total = per_provider.agg(*cost_aggregates(F.col("_spend"), "_g_")).select(
        cost_from_aggregates("_g_").alias("_total")
    )
    share = F.try_divide(F.coalesce(F.col("_spend"), F.lit(0.0)), F.nullif(F.col("_total"), F.lit(0.0)))
    rate = F.col("_flagged") / F.col("_claims")
    return (
        per_provider.crossJoin(F.broadcast(total))
        .select(
            "provider_id",
            share.alias("cost_share"),
            rate.cast("double").alias("high_cost_rate"),
        )
        .withColumn(
            "indicator_score",
            F.lit(cost_weight) * F.col("cost_share") + F.lit(1.0 - cost_weight) * F.col("high_cost_rate"),
        )
    )


def cost_by_service_month(claims: DataFrame) -> DataFrame:
    """Per UTC service month and provider (NULLs their own groups): claim count and total cost.

    ``claims`` must carry ``service_month`` (see the month-partitioned curated
    table); reading that table with a month filter prunes to those folders.
    """
    return (
        claims.groupBy("service_month", "provider_id")
        .agg(F.count(F.lit(1)).alias("claim_count"), *cost_aggregates(F.col("cost"), "_t_"))
        .select("service_month", "provider_id", "claim_count", cost_from_aggregates("_t_").alias("total_cost"))
    )


def claim_status_summary(claims: DataFrame) -> DataFrame:
    """Per normalized status (trimmed, upper-case; NULL its own group): claim count and total cost."""
    status = F.upper(F.trim(F.col("STATUS")))
    return (
        claims.groupBy(status.alias("status"))
        .agg(F.count(F.lit(1)).alias("claim_count"), *cost_aggregates(F.col("cost"), "_t_"))
        .select("status", "claim_count", cost_from_aggregates("_t_").alias("total_cost"))
    )


def specialty_costs(claims: DataFrame, roster: DataFrame, max_roster_rows: int | None = None) -> DataFrame:
    """Per roster speciality (NULL for providers not on the roster or without one): providers, claims, spend.

    Claims are reduced to provider KPIs first, so only one row per provider
    meets the roster; the roster is broadcast after a size check.
    """
    from claimlens.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

    specialties = roster.select("PROVIDERID", F.col("SPECIALITY").alias("speciality"))
    per_provider = provider_kpis(claims)
    joined = per_provider.join(
        broadcast_if_small(specialties, max_roster_rows or DEFAULT_BROADCAST_ROWS),
        F.col("provider_id") == F.col("PROVIDERID"),
        "left",
    )
    return (
        joined.groupBy("speciality")
        .agg(
            F.count(F.lit(1)).alias("provider_count"),
            F.sum("claim_count").alias("claim_count"),
            *cost_aggregates(F.col("total_cost"), "_t_"),
        )
        .select("speciality", "provider_count", "claim_count", cost_from_aggregates("_t_").alias("total_cost"))
        .withColumn("avg_cost", F.col("total_cost") / F.col("claim_count"))
    )


def provider_cost_index(claims: DataFrame) -> DataFrame:
    """Each provider's spend against what claims with the same diagnoses cost on average.

    An index above 1 means dearer than usual for the patients treated. NULL
    providers and NULL diagnoses are groups of their own; claims whose cost
    is NULL or NaN are left out. Claims are summed by provider and diagnosis
    first, so only those sums meet the diagnosis means.
    """
    pairs = (
        claims.where(F.col("cost").isNotNull() & ~F.isnan("cost"))
        .groupBy("provider_id", "diagnosis_code")
        .agg(F.count("*").alias("_claims"), *cost_aggregates(F.col("cost")))
    )
    means = pairs.groupBy(F.col("diagnosis_code").alias("_code")).agg(F.sum("_claims").alias("_n"), *merged_cost_aggregates())
    means = means.select("_code", (cost_from_aggregates() / F.col("_n")).alias("_mean"))
    expected = F.sum(F.col("_claims") * F.col("_mean"))
    return (
        pairs.join(means, F.col("diagnosis_code").eqNullSafe(F.col("_code")))
        .groupBy("provider_id")
        .agg(F.sum("_claims").alias("claim_count"), expected.alias("expected_cost"), *merged_cost_aggregates())
        .withColumn("actual_cost", cost_from_aggregates())
        .select(
            "provider_id", "claim_count", "actual_cost", "expected_cost",
            F.try_divide("actual_cost", F.nullif("expected_cost", F.lit(0.0))).alias("cost_index"),
        )
    )
