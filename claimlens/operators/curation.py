"""Curation: standardize raw claim and transaction lines, price and deduplicate claims.

The curated table has one row per claim id that has a cost. The plan is
one lazy Spark query:

* transaction amounts are summed per claim id *before* any join, so
  duplicate claim lines can never double a cost, and the aggregate is
  partially combined map-side (hot claims cost nothing extra);
* duplicate claim lines are reduced per id with a single ``min``
  aggregate over a preference key, again with map-side combining;
* the priced join runs on the reduced claims, both sides hash-partitioned
  on ``claim_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.parsing import parse_decimal, parse_utc_time
from claimlens.sources.tables import CLAIM_REQUIRED, require_columns, resolve_column

# Raw claim column -> standard name.
CLAIM_RENAMES: Mapping[str, str] = {
    "Id": "claim_id",
    "PATIENTID": "patient_id",
    "PROVIDERID": "provider_id",
    "DIAGNOSIS1": "diagnosis_code",
}

# Standardized claim columns in table order (pass-through extras follow).
STANDARD_CLAIM_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "PAYERID",
    "diagnosis_code",
    "DIAGNOSIS2",
    "SERVICEDATE",
    "STATUS",
    "NOTES",
    "LOADED_AT",
    "service_date",
)


def standardize_claims(raw: DataFrame, renames: Mapping[str, str] = CLAIM_RENAMES) -> DataFrame:
    """Rename the key claim columns (matching case-insensitively) and append ``service_date``.

    Every line is kept; ``SERVICEDATE`` stays as received next to the parsed
    UTC ``service_date``.
    """
    require_columns(raw, CLAIM_REQUIRED, "claim records")
    actual = {resolve_column(raw, src): dst for src, dst in renames.items()}
    cols = [F.col(f"`{c}`").alias(actual.get(c, c)) for c in raw.columns]
    date_col = resolve_column(raw, "SERVICEDATE")
    return raw.select(*cols, parse_utc_time(F.col(f"`{date_col}`")).alias("service_date"))


def standardize_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction line with its claim key and parsed amount.

    ``claim_id`` is ``CLAIMID`` unchanged and ``amount_text`` is ``AMOUNT`` as
    received; ``amount`` is that text trimmed and read as a decimal ('NaN' gives
    NaN, other text NULL).
    """
    require_columns(raw, ("ID", "CLAIMID", "TYPE", "AMOUNT", "LOADED_AT"), "claim transactions")
    c = {n: F.col(f"`{resolve_column(raw, n)}`") for n in ("ID", "CLAIMID", "TYPE", "AMOUNT", "LOADED_AT")}
    return raw.select(
        c["ID"].alias("transaction_id"),
        c["CLAIMID"].alias("claim_id"),
        c["TYPE"].alias("TYPE"),
        c["AMOUNT"].alias("amount_text"),
        parse_decimal(c["AMOUNT"]).alias("amount"),
        c["LOADED_AT"].alias("LOADED_AT"),
    )


def transaction_amounts(raw: DataFrame) -> DataFrame:
    """The narrow pricing input ``(claim_id, amount)`` taken straight from raw transaction lines.

    Only the two columns pricing needs leave the scan, so the Parquet reader
    prunes everything else.
    """
    require_columns(raw, ("CLAIMID", "AMOUNT"), "claim transactions")
    return raw.select(
        F.col(f"`{resolve_column(raw, 'CLAIMID')}`").alias("claim_id"),
        parse_decimal(F.col(f"`{resolve_column(raw, 'AMOUNT')}`")).alias("amount"),
    )


# Amounts that are whole ten-thousandths (cents always are) are summed exactly as integers.
UNIT_SCALE = 10_000
# Largest magnitude summed exactly: its scaled value stays an exact double integer.
EXACT_LIMIT = 9e11


def amount_units(amount: Column) -> Column:
    """``amount`` in integer ten-thousandths when it is exactly one, else NULL."""
    scaled = F.round(amount * F.lit(float(UNIT_SCALE)))
    exact = (F.abs(amount) < F.lit(EXACT_LIMIT)) & (scaled / F.lit(float(UNIT_SCALE)) == amount)
    return F.when(exact, scaled.cast("bigint"))


def cost_aggregates(amount: Column, prefix: str = "_") -> list[Column]:
    """Partial sums behind an exact total; finish them with :func:`cost_from_aggregates`.

    ``prefix`` names the partial columns, so several totals fit in one aggregate.
    """
    units = amount_units(amount)
    return [
        F.count(amount).alias(f"{prefix}amounts"),
        F.count_if(F.isnan(amount)).alias(f"{prefix}nans"),
        F.count(units).alias(f"{prefix}exact"),
        F.try_sum(units).alias(f"{prefix}units"),
        F.sum(amount).alias(f"{prefix}float_sum"),
    ]


def merged_cost_aggregates(prefix: str = "_") -> list[Column]:
    """Add up the columns of :func:`cost_aggregates` over groups, under the same names."""
    overflowed = F.count_if((F.col(f"{prefix}exact") > 0) & F.col(f"{prefix}units").isNull()) > 0
    plain = [F.sum(f"{prefix}{name}").alias(f"{prefix}{name}") for name in ("amounts", "nans", "exact", "float_sum")]
    return [*plain, F.when(~overflowed, F.try_sum(f"{prefix}units")).alias(f"{prefix}units")]


def cost_from_aggregates(prefix: str = "_") -> Column:
    """The claim cost: NULL without amounts, NaN if any is NaN, else the sum.

    When every amount is a whole number of ten-thousandths the sum is exact
    (integer arithmetic, then one division), so it does not depend on the
    order in which partitions are added; a total of exactly 1000.00 stays
    1000.0 and is never flagged by a strict threshold. Other amounts fall
    back to a floating-point sum.
    """
    def c(name):
        return F.col(f"{prefix}{name}")

    exact = (c("exact") == c("amounts")) & c("units").isNotNull()
    return (
        F.when(c("amounts") == 0, F.lit(None).cast("double"))
        .when(c("nans") > 0, F.lit(float("nan")))
        .when(exact, c("units") / F.lit(float(UNIT_SCALE)))
        .otherwise(c("float_sum"))
    )


def claim_costs(amounts: DataFrame) -> DataFrame:
    """``(claim_id, cost)``: the sum of ``amount`` per non-NULL claim id.

    ``amounts`` holds ``(claim_id, amount)`` lines (see
    :func:`transaction_amounts`). NULL amounts are skipped, an all-NULL
    claim costs NULL and any NaN amount makes the cost NaN. Repeated lines
    each count. See :func:`cost_from_aggregates` for exactness.
    """
    return (
        amounts.select("claim_id", "amount")
        .where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(*cost_aggregates(F.col("amount")))
        .select("claim_id", cost_from_aggregates().alias("cost"))
    )


def attach_costs(claims: DataFrame, costs: DataFrame) -> DataFrame:
    """Every standardized claim line with its claim's cost (NULL when unpriced).

    Lines without a claim id can match nothing; they bypass the join, so
    many of them never crowd one join partition.
    """
    keyed = claims.where(F.col("claim_id").isNotNull()).join(costs, on="claim_id", how="left")
    unkeyed = claims.where(F.col("claim_id").isNull()).withColumn("cost", F.lit(None).cast("double"))
    return keyed.unionByName(unkeyed)


def costed_claims(claims: DataFrame, costs: DataFrame) -> DataFrame:
    """Claim lines that received a cost; repeats kept. Zero, negative and NaN stay."""
    return attach_costs(claims, costs).where(F.col("cost").isNotNull())


def preferred_line(
    columns: Sequence[str],
    key: str = "claim_id",
    latest_first: Sequence[str] = ("service_date", "LOADED_AT"),
) -> tuple[Column, list[tuple[str, str]]]:
    """A struct whose minimum is the preferred line of a claim, and how to unpack it.

    Order: latest ``service_date`` (NULL last), latest ``LOADED_AT`` (NULL
    last; skipped when absent), then the smallest remaining columns in table
    order, NULL last. The line's own values are fields of the struct, so the
    aggregation buffer and the shuffle carry each column once. Returns the
    struct and ``[(field, column)]`` pairs that rebuild the line.
    """
    fields: list[Column] = []
    unpack: list[tuple[str, str]] = []

    def add(expr: Column) -> str:
        name = f"f{len(fields)}"
        fields.append(expr.alias(name))
        return name

    present = [c for c in latest_first if c in columns]
    for name in present:
        c = F.col(f"`{name}`")
        add(c.isNull())
        add(-F.unix_micros(c))
    for name in columns:
        if name == key or name in present:
            continue
        c = F.col(f"`{name}`")
        add(c.isNull())
        unpack.append((add(c), name))
    for name in present:
        unpack.append((add(F.col(f"`{name}`")), name))
    return F.struct(*fields), unpack


def unpack_line(struct_col: str, unpack: Sequence[tuple[str, str]], columns: Sequence[str], key: str) -> list[Column]:
    """Columns of the original line, in ``columns`` order, from a :func:`preferred_line` struct."""
    source = dict((name, field) for field, name in unpack)
    return [F.col(key) if c == key else F.col(f"{struct_col}.{source[c]}").alias(c) for c in columns]


def dedupe_claims(claims: DataFrame, key: str = "claim_id") -> DataFrame:
    """One line per non-NULL claim id, chosen by :func:`preferred_line`.

    A single ``min`` aggregate over the preference struct: partial
    aggregation keeps one candidate per id per task before the shuffle, so
    heavily repeated ids stay cheap.
    """
    cols = claims.columns
    line, unpack = preferred_line(cols, key)
    chosen = claims.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(line).alias("_line"))
    return chosen.select(*unpack_line("_line", unpack, cols, key))


def curate_claims(claims: DataFrame, amounts: DataFrame) -> DataFrame:
    """Curated claims: standardized lines, deduplicated, with a non-NULL cost.

    ``claims`` comes from :func:`standardize_claims` and ``amounts`` from
    :func:`transaction_amounts`. Columns: the standardized claim columns,
    then ``cost``.
    """
    costs = claim_costs(amounts).where(F.col("cost").isNotNull())
    return dedupe_claims(claims).join(costs, on="claim_id", how="inner")


def curate_raw(raw_claims: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """:func:`curate_claims` straight from raw extracts."""
    return curate_claims(standardize_claims(raw_claims), transaction_amounts(raw_transactions))
