"""Data-quality checks on raw extracts: flag, quarantine or list lines instead of dropping them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.parsing import DECIMAL_PATTERN, parse_utc_time, strip_space
from claimlens.session import broadcast_if_small
from claimlens.sources.tables import require_columns, resolve_column

# Raw claim columns every line must carry, in the order problems are listed.
REQUIRED_CLAIM_FIELDS = ("Id", "PATIENTID", "PROVIDERID", "DIAGNOSIS1", "SERVICEDATE")


def enforce_claim_schema(raw: DataFrame, required: Sequence[str] = REQUIRED_CLAIM_FIELDS) -> DataFrame:
    """Every raw claim line, unchanged, plus ``problems``.

    ``problems`` names, comma-separated in ``required`` order, each required
    column that is NULL, and ``SERVICEDATE`` when present but unparsable.
    It is NULL for a clean line. An absent required column fails at once.
    """
    require_columns(raw, required, "claim records")
    names = [resolve_column(raw, r) for r in required]
    flags = []
    for req, actual in zip(required, names):
        c = F.col(f"`{actual}`")
        bad = c.isNull()
        if req == "SERVICEDATE":
            bad = bad | parse_utc_time(c).isNull()
        flags.append(F.when(bad, F.lit(req)))
    listed = F.concat_ws(",", *flags)
    return raw.withColumn("problems", F.when(listed != "", listed))


def amount_problem(amount_text):
    """'empty', 'not_a_number' or NULL for a raw amount text (NULL text is not a problem)."""
    text = strip_space(amount_text)
    return (
        F.when(amount_text.isNull(), F.lit(None).cast("string"))
        .when(text == "", F.lit("empty"))
        .when((text == "NaN") | text.rlike(DECIMAL_PATTERN), F.lit(None).cast("string"))
        .otherwise(F.lit("not_a_number"))
    )


def quarantine_bad_amounts(raw_transactions: DataFrame) -> DataFrame:
    """Lines whose AMOUNT is present but not a number: ``(ID, CLAIMID, AMOUNT, reason)``."""
    c = {n: F.col(f"`{resolve_column(raw_transactions, n)}`") for n in ("ID", "CLAIMID", "AMOUNT")}
    return raw_transactions.select(
        c["ID"].alias("ID"), c["CLAIMID"].alias("CLAIMID"), c["AMOUNT"].alias("AMOUNT"),
        amount_problem(c["AMOUNT"]).alias("reason"),
    ).where(F.col("reason").isNotNull())


def clean_amount_lines(raw_transactions: DataFrame) -> DataFrame:
    """The complement of :func:`quarantine_bad_amounts`: lines that continue to curation."""
    amount = F.col(f"`{resolve_column(raw_transactions, 'AMOUNT')}`")
    return raw_transactions.where(amount_problem(amount).isNull())


def unmatched_transactions(raw_claims: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Transaction lines tied to no claim: ``(ID, CLAIMID, AMOUNT, reason)``.

    NULL claim ids are split off before the anti join, so a flood of them
    never lands in one join partition.
    """
    tx = raw_transactions.select(
        *[F.col(f"`{resolve_column(raw_transactions, n)}`").alias(n) for n in ("ID", "CLAIMID", "AMOUNT")]
    )
    ids = raw_claims.select(F.col(f"`{resolve_column(raw_claims, 'Id')}`").alias("_id")).where(
        F.col("_id").isNotNull()
    )
    no_id = tx.where(F.col("CLAIMID").isNull()).withColumn("reason", F.lit("no_claim_id"))
    unknown = (
        tx.where(F.col("CLAIMID").isNotNull())
        .join(ids, F.col("CLAIMID") == F.col("_id"), "left_anti")
        .withColumn("reason", F.lit("unknown_claim"))
    )
    return no_id.unionByName(unknown)


def unknown_provider_claims(raw_claims: DataFrame, roster: DataFrame) -> DataFrame:
    """Claim lines whose non-NULL PROVIDERID is not on the roster: ``(Id, PROVIDERID, LOADED_AT)``.

    The roster is broadcast after a row-count check; a very large roster
    falls back to a shuffle anti join.
    """
    claims = raw_claims.select(
        *[F.col(f"`{resolve_column(raw_claims, n)}`").alias(n) for n in ("Id", "PROVIDERID", "LOADED_AT")]
    )
    known = roster.select(F.col(f"`{resolve_column(roster, 'PROVIDERID')}`").alias("_pid")).where(
        F.col("_pid").isNotNull()
    )
    return claims.where(F.col("PROVIDERID").isNotNull()).join(
        broadcast_if_small(known), F.col("PROVIDERID") == F.col("_pid"), "left_anti"
    )


def duplicate_claim_ids(raw_claims: DataFrame, key: str = "Id", loaded: str = "LOADED_AT") -> DataFrame:
    """Claim ids on two or more lines: line_count, distinct version_count, first and last load time.

    Versions compare every column with NULL equal to NULL. Two aggregations:
    exact copies collapse map-side in the first (grouped by all columns), and
    the second only moves ``(id, copies, load time)`` per version.
    """
    key_col = resolve_column(raw_claims, key)
    loaded_col = resolve_column(raw_claims, loaded)
    versions = (
        raw_claims.where(F.col(f"`{key_col}`").isNotNull())
        .groupBy(*[F.col(f"`{c}`") for c in raw_claims.columns])
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        versions.groupBy(F.col(f"`{key_col}`").alias("claim_id"))
        .agg(
            F.sum("_copies").alias("line_count"),
            F.count(F.lit(1)).alias("version_count"),
            F.min(f"`{loaded_col}`").alias("first_loaded"),
            F.max(f"`{loaded_col}`").alias("last_loaded"),
        )
        .where(F.col("line_count") >= 2)
        .select(
            "claim_id",
            F.col("line_count").cast("bigint"),
            F.col("version_count").cast("bigint"),
            "first_loaded",
            "last_loaded",
        )
    )


def late_arriving_claims(claims: DataFrame, min_delay_days: float = 60.0) -> DataFrame:
    """Standardized claim lines received more than ``min_delay_days`` after their service time.

    Columns ``claim_id, service_date, LOADED_AT, delay_days``; lines without
    a parsable service time are not listed. Useful for sizing how long
    streaming state must wait for late lines.
    """
    delay = (F.unix_micros("LOADED_AT") - F.unix_micros("service_date")) / F.lit(86_400_000_000.0)
    return claims.select("claim_id", "service_date", "LOADED_AT", delay.alias("delay_days")).where(
        F.col("delay_days") > F.lit(float(min_delay_days))
    )
