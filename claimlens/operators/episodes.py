"""Episodes of care: runs of a patient's claims without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.curation import cost_aggregates, cost_from_aggregates, merged_cost_aggregates
from claimlens.operators.kpis import missing_if_nan

DEFAULT_GAP_DAYS = 30.0
MICROS_PER_DAY = 86_400_000_000


def care_episodes(claims: DataFrame, gap_days: float = DEFAULT_GAP_DAYS) -> DataFrame:
    """One row per patient and episode, numbered from 1 in time order.

    A claim more than ``gap_days`` after the patient's claim before it starts a
    new episode. Claims without a patient or a service time are left out.

    Time is cut into slices no longer than the gap, so claims of one patient and
    slice always share an episode. They are summed up before any shuffle, and
    only slices are put in order: a patient with very many claims still has no
    more rows there than there are slices.
    """
    gap = int(gap_days * MICROS_PER_DAY)
    at = F.unix_micros("service_date")
    by_provider = (
        claims.where(F.col("patient_id").isNotNull() & F.col("service_date").isNotNull())
        .groupBy("patient_id", F.floor(at / F.lit(max(gap, 1))).alias("_slice"), "provider_id")
        .agg(
            F.min(at).alias("_first"), F.max(at).alias("_last"), F.count("*").alias("_claims"),
            *cost_aggregates(missing_if_nan(F.col("cost"))),
        )
    )
    in_time = Window.partitionBy("patient_id").orderBy("_slice")
    pause = F.col("_first") - F.lag("_last").over(in_time)
    slices = (
        by_provider.groupBy("patient_id", "_slice")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .withColumn("_starts", F.when(pause <= gap, 0).otherwise(1))
        .select("patient_id", "_slice", F.sum("_starts").over(in_time).alias("episode"))
    )
    return (
        by_provider.join(slices, ["patient_id", "_slice"])
        .groupBy("patient_id", "episode", "provider_id")
        .agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_claims").alias("_claims"),
            *merged_cost_aggregates(),
        )
        .groupBy("patient_id", "episode")
        .agg(
            F.timestamp_micros(F.min("_first")).alias("started"),
            F.timestamp_micros(F.max("_last")).alias("ended"),
            F.sum("_claims").alias("claim_count"),
            F.count("provider_id").alias("provider_count"),
            *merged_cost_aggregates(),
        )
        .select(
            "patient_id", "episode", "started", "ended", "claim_count", "provider_count",
            F.coalesce(cost_from_aggregates(), F.lit(0.0)).alias("total_cost"),
        )
    )
