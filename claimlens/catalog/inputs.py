"""Binding of query inputs to the tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.plans.claims_jobs import curated_from_paths
from claimlens.session import checkpoint_dir
from claimlens.sources import tables as T


def claims_raw(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_claim_records(spark, T.table_path(folder, "claim_records"))


def transactions_raw(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_claim_transactions(spark, T.table_path(folder, "claim_transactions"))


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_provider_roster(spark, T.table_path(folder, "provider_roster"))


def entries(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return T.read_entries(spark, T.table_path(folder, table))


def vector(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return T.read_vector(spark, T.table_path(folder, table))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_lines(spark, T.table_path(folder, "matrix_lines"))


def paths(folder: str, *names: str) -> list[str]:
    return [T.table_path(folder, n) for n in names]


def curated(spark: SparkSession, folder: str, materialize: bool = False) -> DataFrame:
    """Curated claims from the folder's raw extracts.

    ``materialize`` checkpoints them to the shared work folder first, for
    queries that scan the curated rows several times.
    """
    claims_path, tx_path = paths(folder, "claim_records", "claim_transactions")
    df = curated_from_paths(spark, claims_path, tx_path)
    if materialize:
        checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    return df
