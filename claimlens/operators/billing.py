"""Charges worth a second look before they are paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.parsing import parse_decimal
from claimlens.operators.curation import cost_aggregates, cost_from_aggregates, merged_cost_aggregates

SERVICE = ("PATIENTID", "PROCEDURECODE", "service_day")


def charges(transactions: DataFrame) -> DataFrame:
    """Charge lines with a readable ``amount``, one for each transaction ID.

    Lines with the same ID are copies; the smallest in column order stands for
    all. Copies inside one task are dropped before the shuffle.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("FROMDATE") / F.lit(86_400_000_000)).cast("int"))
    columns = ["CLAIMID", "PATIENTID", "PROCEDURECODE", "UNITS", "service_day", "amount"]
    lines = (
        transactions.where(F.col("TYPE") == "CHARGE")
        .select("ID", "CLAIMID", "PATIENTID", "PROCEDURECODE", "UNITS", day.alias("service_day"), parse_decimal("AMOUNT").alias("amount"))
        .where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    )
    return lines.groupBy("ID").agg(F.min(F.struct(*columns)).alias("line")).select("ID", "line.*")


def double_billed_services(transactions: DataFrame) -> DataFrame:
    """Services charged for one patient and day on two or more claims.

    A service is a patient, procedure and UTC day. ``highest_claim`` is the most
    that one claim charges for it; what the others charge may be too much.
    """
    known = F.col("CLAIMID").isNotNull() & F.col("PATIENTID").isNotNull() & F.col("PROCEDURECODE").isNotNull()
    by_claim = (
        charges(transactions)
        .where(known)
        .groupBy(*SERVICE, "CLAIMID")
        .agg(F.count("*").alias("_charges"), *cost_aggregates(F.col("amount")))
        .withColumn("_claim_total", cost_from_aggregates())
    )
    return (
        by_claim.groupBy(*SERVICE)
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("_charges").alias("charge_count"),
            F.max("_claim_total").alias("highest_claim"),
            *merged_cost_aggregates(),
        )
        .where("claim_count >= 2")
        .select(*SERVICE, "claim_count", "charge_count", cost_from_aggregates().alias("total_charged"), "highest_claim")
    )


def overpriced_charges(transactions: DataFrame, factor: float = 10.0) -> DataFrame:
    """Charges whose price per unit is above ``factor`` times their procedure's median.

    The median is exact. Prices are counted by value first, so a procedure with
    very many charges is ranked over its different prices only.
    """
    priced = charges(transactions).where("PROCEDURECODE IS NOT NULL AND UNITS > 0 AND amount > 0").withColumn(
        "unit_price", F.col("amount") / F.col("UNITS")
    )
    counted = priced.groupBy("PROCEDURECODE", "unit_price").agg(F.count("*").alias("n"))
    rising = Window.partitionBy("PROCEDURECODE").orderBy("unit_price")
    ranked = counted.select(
        "PROCEDURECODE", "unit_price", F.sum("n").over(rising).alias("upto"), "n",
        F.sum("n").over(Window.partitionBy("PROCEDURECODE")).alias("total"),
    )

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("unit_price")))

    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2)
    typical = ranked.groupBy("PROCEDURECODE").agg(((at_rank(lower) + at_rank(upper)) / 2).alias("typical_price"))
    return (
        priced.join(typical, "PROCEDURECODE")
        .where(F.col("unit_price") > factor * F.col("typical_price"))
        .select(
            "ID", "CLAIMID", "PROCEDURECODE", "unit_price", "typical_price",
            (F.col("amount") - F.col("typical_price") * F.col("UNITS")).alias("excess"),
        )
    )
