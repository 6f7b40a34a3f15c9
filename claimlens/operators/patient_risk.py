"""Which patients will have a high-cost claim next year, judged by their claims so far."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.kpis import HIGH_COST_THRESHOLD
from claimlens.operators.trends import month_number

FEATURES = ("yearly_claims", "last_year_claims", "yearly_high_claims", "typical_cost")


def patient_history(claims: DataFrame, year: int, first_year: int, threshold: float) -> DataFrame:
    """What is known about each patient before ``year``, as yearly rates, so that longer histories compare."""
    years = float(max(year - first_year, 1))

    def rate(condition: Column, over: float) -> Column:
        return F.log1p(F.count_if(condition) / F.lit(over))

    # Costs count by their order of size: one huge claim must not outweigh all others.
    size = F.log1p(F.greatest("cost", F.lit(0.0)))
    return claims.where(F.col("year") < year).groupBy("patient_id").agg(
        rate(F.lit(True), years).alias("yearly_claims"),
        rate(F.col("year") == year - 1, 1.0).alias("last_year_claims"),
        rate(F.col("cost") > threshold, years).alias("yearly_high_claims"),
        F.avg(size).alias("typical_cost"),
    )


def high_cost_patients(claims: DataFrame, year: int, threshold: float) -> DataFrame:
    high = (F.col("year") == year) & (F.col("cost") > threshold)
    return claims.where(high).select("patient_id").distinct().withColumn("high", F.lit(1.0))


def high_cost_patient_risk(claims: DataFrame, threshold: float = HIGH_COST_THRESHOLD) -> DataFrame:
    """``(patient_id, score, had_high_cost)`` for each patient with a claim before the latest service year.

    ``score`` is the probability of a claim above ``threshold`` in the latest
    year. The model learns from the year before that: what patients' earlier
    claims said then, and what came. Nothing of the latest year but its number
    enters a score. With a single earlier year, its own claims stand for
    both. Claims without patient, service time or a number as cost are left out.
    """
    usable = F.col("patient_id").isNotNull() & F.col("service_date").isNotNull() & F.col("cost").isNotNull() & ~F.isnan("cost")
    dated = claims.where(usable).select("patient_id", "cost", F.floor(month_number("service_date") / 12).alias("year"))
    span = dated.agg(F.min("year").alias("first"), F.max("year").alias("last")).first()
    if span["last"] is None or span["first"] == span["last"]:
        return dated.select("patient_id", F.lit(0.0).alias("score"), F.lit(False).alias("had_high_cost")).limit(0)
    target, first = span["last"], span["first"]

    def outcomes(known: DataFrame, year: int) -> DataFrame:
        return known.join(high_cost_patients(dated, year, threshold), "patient_id", "left").fillna(0.0, ["high"])

    known_before = target - 1 if target - 1 > first else target
    lessons = outcomes(patient_history(dated, known_before, first, threshold), target - 1)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="high", regParam=1e-3).fit(assemble.transform(lessons))
    judged = model.transform(assemble.transform(outcomes(patient_history(dated, target, first, threshold), target)))
    return judged.select("patient_id", vector_to_array("probability")[1].alias("score"), (F.col("high") == 1.0).alias("had_high_cost"))
