"""Least squares on a sparse design matrix via the normal equations.

All row-scale work is Spark: XᵀX and Xᵀy are grouped sums. The driver only
ever sees feature-sized data (at most d*d Gram cells and d right-hand-side
values), which is then solved with NumPy.

Conventions shared by both solvers: design lines with a NULL value are
ignored, absent entries are zero, repeated coordinates add, a design row
without a target acts as y = 0, targets of rows absent from X are ignored,
and no intercept is added (supply a column of ones).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.matrices import combine_repeated_entries, normal_equations, transpose_times_vector

# Singular values below this fraction of the largest are treated as zero.
DEFAULT_RCOND = 1e-9
# An iterative answer whose residual is above this share of the right-hand side is refused.
REQUIRED_RESIDUAL = 1e-6


def _feature_count(x: DataFrame, n_features: int | None) -> int:
    """Resolve the feature count and reject indices outside ``0..n-1``."""
    row = x.agg(F.min("j").alias("lo"), F.max("j").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    n = int(hi) + 1 if n_features is None and hi is not None else int(n_features or 0)
    if lo is not None and (lo < 0 or hi >= n):
        raise ValueError(f"feature index outside 0..{n - 1}: found range {lo}..{hi}")
    return n


def _theta_frame(x: DataFrame, theta: np.ndarray, extra: dict | None = None) -> DataFrame:
    spark = x.sparkSession
    rows = [(int(j), float(t)) for j, t in enumerate(theta)]
    df = spark.createDataFrame(rows, "j bigint, theta double")
    for name, value in (extra or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray, rcond: float = DEFAULT_RCOND) -> np.ndarray:
    """Minimum-norm solution of the symmetric system via its pseudo-inverse."""
    return np.linalg.pinv(xtx, rcond=rcond, hermitian=True) @ xty


def solve_sparse_normal_equations(
    j: np.ndarray, k: np.ndarray, value: np.ndarray, xty: np.ndarray, tol: float = 1e-13
) -> np.ndarray:
    """Minimum-norm solution by conjugate gradients, from the non-zero cells ``(j, k, value)`` of XᵀX alone."""
    theta, r = np.zeros(len(xty)), xty.astype(float)
    p, rs = r.copy(), float(r @ r)
    stop = rs * tol**2
    for _ in range(20 * len(xty)):
        if rs <= stop:
            break
        ap = np.bincount(j, weights=value * p[k], minlength=len(xty))
        alpha = rs / float(p @ ap)
        theta += alpha * p
        r -= alpha * ap
        before, rs = rs, float(r @ r)
        p = r + rs / before * p
    if rs > max(stop, REQUIRED_RESIDUAL**2 * float(xty @ xty)):
        raise RuntimeError("no convergence: the features are too close to dependent")
    return theta


def linear_regression(
    x: DataFrame,
    y: DataFrame,
    n_features: int | None = None,
    rcond: float = DEFAULT_RCOND,
) -> DataFrame:
    """θ = pinv(XᵀX)·Xᵀy as ``(j, theta)``, one row per feature 0..n-1.

    A feature with no entries gets 0 and identical features share their
    weight (the minimum-norm solution). The driver holds the Gram matrix of
    the features, 8 bytes a cell; for more features than its memory allows use
    :func:`linear_regression_iterative`.
    """
    values = x.where(F.col("v").isNotNull()).select("i", "j", "v")
    n = _feature_count(values, n_features)
    xtx = np.zeros((n, n))
    xty = np.zeros(n)
    # One job returns both sides, as columns of plain numbers.
    cells = normal_equations(values, y).select(F.col("side") == "xtx", "j", F.coalesce("k", F.lit(0)), "value").toArrow()
    gram, j, k, value = (column.to_numpy() for column in cells.columns)
    xtx[j[gram], k[gram]] = value[gram]
    xty[j[~gram]] = value[~gram]
    return _theta_frame(x, solve_normal_equations(xtx, xty, rcond))


def linear_regression_iterative(
    x: DataFrame,
    y: DataFrame,
    n_features: int | None = None,
    tol: float = 1e-12,
    max_iterations: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The same minimum-norm θ by conjugate gradients on XᵀX θ = Xᵀy, for many features.

    Each pass computes XᵀX·p as Xᵀ(X·p) with two distributed grouped sums;
    X is merged once, hash-partitioned by row and cached, so the row-wise
    sum and the join back to X need no shuffle of X. Only d-sized vectors
    reach the driver. Started from zero, the iterates stay in the row
    space of X, so CG converges to the minimum-norm solution.
    Output: ``(j, theta, iterations)``.
    """
    spark = x.sparkSession
    values = x.where(F.col("v").isNotNull()).select("i", "j", "v")
    n = _feature_count(values, n_features)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = combine_repeated_entries(values).repartition(parts, "i").persist()
    try:
        b = np.zeros(n)
        for r in transpose_times_vector(merged, y).collect():
            b[r["j"]] = r["value"]

        def gram_times(p: np.ndarray) -> np.ndarray:
            vec = spark.createDataFrame([(int(j), float(val)) for j, val in enumerate(p) if val != 0.0], "j bigint, p double")
            xp = merged.join(F.broadcast(vec), "j").groupBy("i").agg(F.sum(F.col("v") * F.col("p")).alias("q"))
            out = np.zeros(n)
            for r in merged.join(xp, "i").groupBy("j").agg(F.sum(F.col("v") * F.col("q")).alias("s")).collect():
                out[r["j"]] = r["s"]
            return out

        theta = np.zeros(n)
        r = b.copy()
        p = r.copy()
        rs = float(r @ r)
        stop = (tol * float(np.linalg.norm(b))) ** 2
        limit = max_iterations or max(10 * n, 50)
        iterations = 0
        while rs > stop and iterations < limit:
            ap = gram_times(p)
            curvature = float(p @ ap)
            if curvature <= 0.0:
                break
            alpha = rs / curvature
            theta += alpha * p
            r -= alpha * ap
            rs_new = float(r @ r)
            p = r + (rs_new / rs) * p
            rs = rs_new
            iterations += 1
        if rs > max(stop, (REQUIRED_RESIDUAL * float(np.linalg.norm(b))) ** 2):
            raise RuntimeError(f"no convergence: residual {rs**0.5:g} after {iterations} iterations; raise max_iterations")
    finally:
        merged.unpersist()
    return _theta_frame(x, theta, {"iterations": iterations}).withColumn(
        "iterations", F.col("iterations").cast("int")
    )
