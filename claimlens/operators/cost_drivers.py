"""What drives claim costs: least squares on categories instead of ready-made matrix columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.curation import cost_aggregates, cost_from_aggregates
from claimlens.operators.joins import skew_safe_join
from claimlens.operators.regression import solve_normal_equations, solve_sparse_normal_equations

INTERCEPT = "intercept"
# Up to this many features the system is solved as a dense matrix of 128 MB.
DENSE_FEATURES = 4_000


def cost_features(roster_speciality: Column) -> Column:
    """The features that a claim has, each once: the intercept, its provider's speciality, its diagnoses."""
    diagnoses = [F.concat(F.lit("diagnosis:"), F.col(c).cast("string")) for c in ("diagnosis_code", "DIAGNOSIS2")]
    return F.array_distinct(F.array_compact(F.array(F.lit(INTERCEPT), F.concat(F.lit("speciality:"), roster_speciality), *diagnoses)))


def cost_driver_regression(claims: DataFrame, roster: DataFrame, dense_features: int = DENSE_FEATURES) -> DataFrame:
    """``(feature, claim_count, theta)``: what each speciality and diagnosis adds to a claim's cost.

    Claims without a number as cost are left out. NULL codes and providers that
    the roster lacks set no feature, but their claims count. Dependent features
    share their weight (the minimum-norm solution).

    A claim has four features at most, so Spark counts the claims of each pair of
    features directly. Only these counts reach the driver: the dictionary of
    features decides their number, not the claims. Beyond ``dense_features``
    the system is solved from its non-zero cells.
    """
    specialities = roster.select(F.col("PROVIDERID").alias("provider_id"), F.col("SPECIALITY").alias("_speciality")).dropDuplicates(["provider_id"])
    costed = claims.where(F.col("cost").isNotNull() & ~F.isnan("cost")).select("claim_id", "provider_id", "diagnosis_code", "DIAGNOSIS2", "cost")
    features = skew_safe_join(costed, specialities, "provider_id", F.col("claim_id"), "left").select(
        cost_features(F.col("_speciality")).alias("features"), "cost"
    )
    # Equal sets of features are added up first; they are far fewer than claims.
    sets = features.groupBy("features").agg(F.count("*").alias("claims"), *cost_aggregates(F.col("cost"))).select(
        "features", "claims", cost_from_aggregates().alias("cost")
    )
    pairs = sets.select(F.explode("features").alias("feature"), "features", "claims", "cost").select(
        "feature", F.explode("features").alias("other"), "claims", "cost"
    )
    cells = pairs.groupBy("feature", "other").agg(F.sum("claims").alias("claims"), F.sum("cost").alias("cost")).toPandas()
    names, j = np.unique(cells["feature"].to_numpy(dtype=object), return_inverse=True)
    k = np.searchsorted(names, cells["other"].to_numpy(dtype=object))
    together, own = cells["claims"].to_numpy(float), j == k
    counts, targets = np.zeros(len(names)), np.zeros(len(names))
    counts[j[own]], targets[j[own]] = together[own], cells["cost"].to_numpy(float)[own]
    if len(names) <= dense_features:
        gram = np.zeros((len(names), len(names)))
        gram[j, k] = together
        theta = solve_normal_equations(gram, targets) if len(names) else targets
    else:
        theta = solve_sparse_normal_equations(j, k, together, targets)
    rows = [(str(name), int(n), float(t)) for name, n, t in zip(names, counts, theta)]
    return claims.sparkSession.createDataFrame(rows, "feature string, claim_count bigint, theta double")
