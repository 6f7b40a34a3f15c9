"""Costs over calendar months: provider trends and the final cost of months still incomplete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.parsing import parse_decimal
from claimlens.operators.curation import cost_aggregates, cost_from_aggregates
from claimlens.operators.kpis import missing_if_nan

SUDDEN_FACTOR = 2.0
ROUNDING = 1e-12


def month_number(ts: Column | str) -> Column:
    """Months since year 0 of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def month_text(number: Column | str) -> Column:
    """'YYYY-MM' of a :func:`month_number`."""
    col = F.col(number) if isinstance(number, str) else number
    return F.format_string("%04d-%02d", F.floor(col / 12), col % 12 + 1)


def provider_month_trend(claims: DataFrame, factor: float = SUDDEN_FACTOR) -> DataFrame:
    """Each provider's spend by service month and its change from the month before.

    Months run without gaps from a provider's first month with claims to its
    last. ``is_sudden`` marks spend above ``factor`` times the month before (or
    above 0, if that was negative). The first month has no earlier one, so its
    comparisons are NULL. NaN costs count as claims but add nothing.
    """
    in_time = Window.partitionBy("provider_id").orderBy("_month")
    monthly = (
        claims.where(F.col("service_date").isNotNull())
        .groupBy("provider_id", month_number("service_date").alias("_month"))
        .agg(F.count("*").alias("claim_count"), *cost_aggregates(missing_if_nan(F.col("cost"))))
        .select("provider_id", "_month", "claim_count", F.coalesce(cost_from_aggregates(), F.lit(0.0)).alias("total_cost"))
    )
    # Each month with claims also stands for the empty months that follow it.
    until = F.coalesce(F.lead("_month").over(in_time) - 1, F.col("_month"))
    every_month = monthly.withColumn("_until", until).select(
        "provider_id", F.col("_month").alias("_busy"), "claim_count", "total_cost",
        F.explode(F.sequence("_month", "_until")).alias("_month"),
    )
    busy = F.col("_busy") == F.col("_month")
    filled = every_month.select(
        "provider_id", "_month", F.when(busy, F.col("claim_count")).otherwise(0).alias("claim_count"),
        F.when(busy, F.col("total_cost")).otherwise(0.0).alias("total_cost"),
    )
    return filled.withColumn("previous_cost", F.lag("total_cost").over(in_time)).select(
        "provider_id",
        month_text("_month").alias("service_month"),
        "claim_count",
        "total_cost",
        "previous_cost",
        (F.col("total_cost") - F.col("previous_cost")).alias("change"),
        F.when(
            F.col("previous_cost").isNotNull(), F.col("total_cost") > factor * F.greatest("previous_cost", F.lit(0.0))
        ).alias("is_sudden"),
    )


def incurred_cost_estimate(transactions: DataFrame) -> DataFrame:
    """The final cost of each service month, estimated from how earlier months grew.

    Amounts are laid out by service month and lag, the months between service
    and receipt. From one lag to the next, costs grow by a factor that is
    measured over all months old enough to show it. A month's cost known by the
    end of the latest service month is multiplied by the factors still to come.
    ``actual`` adds all lines, later ones included.

    Lines are summed by month and lag before the shuffle; everything after that
    has a row for each pair of months at most.
    """
    amount = parse_decimal(F.col("AMOUNT"))
    served, received = month_number("FROMDATE"), month_number("LOADED_AT")
    by_lag = (
        transactions.select(served.alias("month"), F.greatest(received - served, F.lit(0)).alias("lag"), amount.alias("amount"))
        .where(F.col("amount").isNotNull() & ~F.isnan("amount") & F.col("month").isNotNull())
        .groupBy("month", "lag")
        .agg(*cost_aggregates(F.col("amount")))
        .select("month", "lag", cost_from_aggregates().alias("amount"))
    )

    def known(lag: Column) -> Column:
        """Cost of a month as it stood ``lag`` months later."""
        return F.aggregate(
            F.filter("by_lag", lambda c: c["lag"] <= lag), F.lit(0.0), lambda total, c: total + c["amount"]
        )

    latest = by_lag.agg(F.max("month").alias("latest"), F.min("month").alias("earliest"))
    months = (
        by_lag.groupBy("month")
        .agg(F.array_sort(F.collect_list(F.struct("lag", "amount"))).alias("by_lag"))
        .crossJoin(F.broadcast(latest))
        .select("month", "by_lag", (F.col("latest") - F.col("month")).alias("age"), (F.col("latest") - F.col("earliest")).alias("oldest"))
    )
    # A row for each lag that a month is old enough to have passed.
    passed = months.where("age > 0").select("by_lag", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("lag"))
    before = known(F.col("lag"))
    growth = passed.groupBy("lag").agg(
        F.sum(known(F.col("lag") + 1)).alias("later"), F.sum(before).alias("now"), F.sum(F.abs(before)).alias("size")
    )
    # Amounts that cancel out leave a rounding error, which is no cost to grow from.
    nothing = F.abs("now") <= ROUNDING * F.col("size")
    factor = F.when(nothing, 1.0).otherwise(F.try_divide("later", "now"))
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("lag", factor.alias("factor")))).alias("factors"))
    to_come = F.filter("factors", lambda f: f["lag"] >= F.col("age"))
    return months.crossJoin(F.broadcast(factors)).select(
        month_text("month").alias("service_month"),
        known(F.col("age")).alias("received"),
        (known(F.col("age")) * F.aggregate(to_come, F.lit(1.0), lambda product, f: product * f["factor"])).alias("estimated"),
        F.aggregate("by_lag", F.lit(0.0), lambda total, c: total + c["amount"]).alias("actual"),
    )
