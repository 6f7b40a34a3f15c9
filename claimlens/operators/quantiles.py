"""Exact and approximate quantiles of a numeric column without a single-task collect.

Spark's exact ``percentile`` aggregate merges every distinct value into one
buffer, which does not survive billions of distinct costs. The exact
quantile here is a bracketed selection:

1. one aggregate pass computes the count and, with ``percentile_approx``
   (a mergeable sketch, combined map-side), a value bracket around each
   target rank that is guaranteed to contain it;
2. a second pass counts the values below each bracket and keeps only the
   values inside it, grouped by value so ties collapse;
3. the few bracketed values are ranked inside Spark and only the values at
   the target ranks reach the driver.

The p-quantile of n sorted values x0..x(n-1) is the linear interpolation at
position p*(n-1). If a bracket ever misses its rank (it cannot, by the
sketch's error bound, but the check is cheap) the bracket is widened to the
full range and the selection repeated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the bracketing sketch; brackets hold ~4/ACCURACY of the rows.
BRACKET_ACCURACY = 20_000
APPROX_ACCURACY = 10_000


def _interpolate(lo: float, hi: float, frac: float) -> float:
    if frac == 0.0 or lo == hi:
        return lo
    return lo + (hi - lo) * frac


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """``(n, [q_p ...])`` over the non-NULL, non-NaN values of ``column``.

    Returns NULL quantiles when there are no values. ``df`` is scanned a
    few times; pass a materialized table (or a checkpointed frame) when its
    lineage is expensive.
    """
    x = F.col(column)
    values = df.select(x.cast("double").alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    eps = 1.0 / BRACKET_ACCURACY
    wide = [(max(p - 3 * eps, 0.0), min(p + 3 * eps, 1.0)) for p in probs]
    flat = [b for pair in wide for b in pair]
    first = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", flat, BRACKET_ACCURACY).alias("b"),
    ).first()
    n = int(first["n"])
    if n == 0:
        return 0, [None for _ in probs]
    brackets = [(first["b"][2 * i], first["b"][2 * i + 1]) for i in range(len(probs))]
    targets = [p * (n - 1) for p in probs]
    ranks = [(math.floor(t), math.ceil(t)) for t in targets]

    picked = _select_ranks(values, brackets, ranks)
    if any(v is None for v in picked.values()):
        # Defensive: widen every bracket to the whole range and select again.
        full = [(-math.inf, math.inf)] * len(probs)
        picked = _select_ranks(values, full, ranks)
    result = []
    for i, t in enumerate(targets):
        lo_rank, hi_rank = ranks[i]
        result.append(_interpolate(picked[(i, lo_rank)], picked[(i, hi_rank)], t - lo_rank))
    return n, result


def _select_ranks(
    values: DataFrame,
    brackets: Sequence[tuple[float, float]],
    ranks: Sequence[tuple[int, int]],
) -> dict[tuple[int, int], float | None]:
    spark = values.sparkSession
    bounds = spark.createDataFrame(
        [(i, float(lo), float(hi)) for i, (lo, hi) in enumerate(brackets)],
        "q int, lo double, hi double",
    )
    below = values.agg(
        *[F.count_if(F.col("x") < F.lit(float(lo))).alias(f"c{i}") for i, (lo, _) in enumerate(brackets)]
    ).first()
    # Values inside each bracket, ties collapsed; the bracket table has one
    # row per requested quantile, so broadcasting it is always safe.
    inside = (
        values.join(F.broadcast(bounds), (F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
        .groupBy("q", "x")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    w = Window.partitionBy("q").orderBy("x")
    ranked = inside.select("q", "x", (F.sum("m").over(w) - F.col("m")).alias("start"), "m")
    wanted = spark.createDataFrame(
        [(i, r, int(below[f"c{i}"])) for i, pair in enumerate(ranks) for r in set(pair)],
        "q int, r long, base long",
    )
    hits = (
        ranked.join(F.broadcast(wanted), "q")
        .where((F.col("r") >= F.col("base") + F.col("start")) & (F.col("r") < F.col("base") + F.col("start") + F.col("m")))
        .select("q", "r", "x")
        .collect()
    )
    found: dict[tuple[int, int], float | None] = {(i, r): None for i, pair in enumerate(ranks) for r in pair}
    for row in hits:
        found[(row["q"], row["r"])] = row["x"]
    return found


def approx_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY
) -> list[float | None]:
    """One-pass sketch quantiles; rank error at most n/accuracy."""
    x = F.col(column).cast("double")
    row = (
        df.select(x.alias("x"))
        .where(F.col("x").isNotNull() & ~F.isnan("x"))
        .agg(F.percentile_approx("x", list(probs), accuracy).alias("q"))
        .first()
    )
    return list(row["q"]) if row["q"] is not None else [None for _ in probs]
