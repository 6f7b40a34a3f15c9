"""Distribution of claim costs: summary statistics, histograms, tail flags, concentration.

NaN costs are treated as missing here (histograms also leave out
infinities). Quantiles are exact by default and approximate on request,
see :mod:`claimlens.operators.quantiles`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.curation import cost_aggregates, cost_from_aggregates
from claimlens.operators.quantiles import approx_quantiles, exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
CONCENTRATION_QUANTILES = (0.5, 0.9, 0.95, 0.99)
HISTOGRAM_BINS = 30


def _quantiles(df: DataFrame, column: str, probs: Sequence[float], approximate: bool) -> list[float | None]:
    if approximate:
        return approx_quantiles(df, column, probs)
    return exact_quantiles(df, column, probs)[1]


def cost_summary(claims: DataFrame, column: str = "cost", approximate: bool = False) -> DataFrame:
    """One row: count, mean, std (sample), min, q25, q50, q75, max of the non-NaN costs."""
    spark = claims.sparkSession
    x = F.col(column)
    kept = claims.where(x.isNotNull() & ~F.isnan(x))
    q25, q50, q75 = _quantiles(kept, column, QUARTILES, approximate)
    # The mean divides an exact total (see cost_from_aggregates), so it is the same on every run.
    moments = kept.agg(
        F.count(x).alias("count"),
        *cost_aggregates(x, "_t_"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).withColumn("mean", cost_from_aggregates("_t_") / F.col("count"))
    quartiles = spark.createDataFrame([(q25, q50, q75)], "q25 double, q50 double, q75 double")
    return moments.crossJoin(quartiles).select(
        F.col("count").cast("bigint"),
        F.col("mean"),
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def equal_width_histogram(values: DataFrame, column: str = "cost", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``(bin, lo, hi, frequency)`` for ``bins`` equal-width bins over the finite values.

    Bins span min..max; a constant c uses c-0.5..c+0.5 and no values 0..1.
    ``edge(k) = k*((hi-lo)/bins) + lo``; bin b holds edge(b) <= x < edge(b+1)
    and the last bin also holds the maximum. Every bin appears, empty or not.
    The range is one aggregate row, broadcast to the scan; counting is a
    grouped count over at most ``bins`` keys.
    """
    spark = values.sparkSession
    x = F.col(column).cast("double")
    finite = values.select(x.alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != F.lit(float("inf")))
    )
    rng = finite.agg(F.min("x").alias("mn"), F.max("x").alias("mx"), F.count(F.lit(1)).alias("cnt")).select(
        F.when(F.col("cnt") == 0, F.lit(0.0))
        .when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5)
        .otherwise(F.col("mn"))
        .alias("lo"),
        F.when(F.col("cnt") == 0, F.lit(1.0))
        .when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5)
        .otherwise(F.col("mx"))
        .alias("hi"),
    )
    nb = F.lit(bins)
    width = (F.col("hi") - F.col("lo")) / nb

    def edge(k):
        return k * width + F.col("lo")

    guess = F.least(F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * nb), nb - 1)
    guess = F.greatest(guess, F.lit(0))
    step_down = F.when(F.col("x") < edge(F.col("b0")), F.col("b0") - 1).otherwise(F.col("b0"))
    step_up = F.when(
        (F.col("b1") < nb - 1) & (F.col("x") >= edge(F.col("b1") + 1)), F.col("b1") + 1
    ).otherwise(F.col("b1"))
    counted = (
        finite.crossJoin(F.broadcast(rng))
        .withColumn("b0", guess.cast("int"))
        .withColumn("b1", step_down)
        .withColumn("bin", step_up)
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return grid.join(F.broadcast(counted), "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
    )


def flag_upper_tail(
    claims: DataFrame, q: float = 0.95, approximate: bool = False, column: str = "cost"
) -> DataFrame:
    """``(claim_id, cost, threshold, is_high_cost)`` against the q-quantile of the non-NaN costs."""
    (threshold,) = _quantiles(claims, column, [q], approximate)
    thr = F.lit(threshold).cast("double")
    return claims.select("claim_id", column, thr.alias("threshold"), (F.col(column) > thr).alias("is_high_cost"))


def cost_concentration(
    claims: DataFrame,
    quantiles: Sequence[float] = CONCENTRATION_QUANTILES,
    approximate: bool = False,
    column: str = "cost",
) -> DataFrame:
    """Per quantile q: threshold, share of claims above it and their share of spend.

    Thresholds come from one quantile computation; the shares for every
    quantile are then a single aggregate pass with conditional sums.
    """
    spark = claims.sparkSession
    x = F.col(column)
    kept = claims.where(x.isNotNull() & ~F.isnan(x))
    thresholds = _quantiles(kept, column, quantiles, approximate)
    # Spend totals are exact where the costs allow (see cost_from_aggregates).
    aggs = [F.count(F.lit(1)).alias("n"), *cost_aggregates(x, "_tot_")]
    for i, t in enumerate(thresholds):
        above = x > F.lit(t).cast("double")
        aggs += [F.count_if(above).alias(f"c{i}"), *cost_aggregates(F.when(above, x), f"_s{i}_")]
    finished = [cost_from_aggregates(f"_s{i}_").alias(f"s{i}") for i in range(len(thresholds))]
    totals = kept.agg(*aggs).select("n", cost_from_aggregates("_tot_").alias("total"), *[f"c{i}" for i in range(len(thresholds))], *finished)
    rows = []
    for i, (p, t) in enumerate(zip(quantiles, thresholds)):
        rows.append(
            F.struct(
                F.lit(float(p)).alias("quantile"),
                F.lit(t).cast("double").alias("threshold"),
                F.try_divide(F.col(f"c{i}").cast("double"), F.nullif(F.col("n"), F.lit(0)).cast("double")).alias(
                    "claim_share"
                ),
                F.try_divide(F.coalesce(F.col(f"s{i}"), F.lit(0.0)), F.nullif(F.col("total"), F.lit(0.0))).alias(
                    "cost_share"
                ),
            )
        )
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
