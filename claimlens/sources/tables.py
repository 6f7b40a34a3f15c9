"""Readers for the raw claim extracts and the coordinate tables.

Each reader checks that the columns a job needs exist (names match
regardless of case, as the raw extracts are not consistent about it),
then casts them to declared types. A missing required column fails
immediately with a message naming it, instead of surfacing later as a
column of NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.session import staged


class MissingColumnError(ValueError):
    """A required input column is absent."""


# Declared layout of raw claim lines: column name and Spark SQL type, in table order.
CLAIM_RECORD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Id", "string"),
    ("PATIENTID", "string"),
    ("PROVIDERID", "string"),
    ("PAYERID", "string"),
    ("DIAGNOSIS1", "bigint"),
    ("DIAGNOSIS2", "bigint"),
    ("SERVICEDATE", "string"),
    ("STATUS", "string"),
    ("NOTES", "string"),
    ("LOADED_AT", "timestamp"),
)
CLAIM_REQUIRED = ("Id", "PATIENTID", "PROVIDERID", "DIAGNOSIS1", "SERVICEDATE")

# Declared layout of raw transaction lines.
TRANSACTION_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ID", "string"),
    ("CLAIMID", "string"),
    ("PATIENTID", "string"),
    ("TYPE", "string"),
    ("AMOUNT", "string"),
    ("FROMDATE", "timestamp"),
    ("PROCEDURECODE", "bigint"),
    ("UNITS", "int"),
    ("METHOD", "string"),
    ("LOADED_AT", "timestamp"),
)
TRANSACTION_REQUIRED = ("ID", "CLAIMID", "TYPE", "AMOUNT", "LOADED_AT")

ROSTER_COLUMNS: tuple[tuple[str, str], ...] = (
    ("PROVIDERID", "string"),
    ("NAME", "string"),
    ("SPECIALITY", "string"),
    ("CITY", "string"),
    ("STATE", "string"),
    ("ACTIVE", "boolean"),
)

ENTRY_COLUMNS = (("i", "bigint"), ("j", "bigint"), ("v", "double"))
VECTOR_COLUMNS = (("i", "bigint"), ("v", "double"))
LINE_COLUMNS = (("file", "string"), ("line_no", "bigint"), ("line", "string"))


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The actual column of ``df`` named ``name`` regardless of case, or None."""
    exact = [c for c in df.columns if c == name]
    if exact:
        return exact[0]
    folded = [c for c in df.columns if c.lower() == name.lower()]
    return folded[0] if folded else None


def require_columns(df: DataFrame, names: Iterable[str], what: str) -> None:
    missing = [n for n in names if resolve_column(df, n) is None]
    if missing:
        raise MissingColumnError(
            f"{what} lacks required column(s) {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def conform(
    df: DataFrame,
    declared: Sequence[tuple[str, str]],
    required: Iterable[str],
    what: str,
) -> DataFrame:
    """Select the declared columns under their declared names and types.

    Required columns must exist. Optional declared columns that are absent
    become typed NULL columns; undeclared extra columns pass through after
    the declared ones, unchanged.
    """
    require_columns(df, required, what)
    used = set()
    cols = []
    for name, dtype in declared:
        actual = resolve_column(df, name)
        if actual is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        else:
            used.add(actual)
            # try_cast: text that does not parse becomes NULL whatever the ANSI setting.
            cols.append(F.col(f"`{actual}`").try_cast(dtype).alias(name))
    extras = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*cols, *extras)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of one-Parquet-per-table inputs."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_claim_records(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), CLAIM_RECORD_COLUMNS, CLAIM_REQUIRED, "claim records")


def read_claim_transactions(spark: SparkSession, path: str) -> DataFrame:
    return conform(
        spark.read.parquet(path), TRANSACTION_COLUMNS, TRANSACTION_REQUIRED, "claim transactions"
    )


def read_provider_roster(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), ROSTER_COLUMNS, ("PROVIDERID",), "provider roster")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Sparse matrix coordinates ``(i bigint, j bigint, v double)``."""
    return conform(spark.read.parquet(path), ENTRY_COLUMNS, ("i", "j", "v"), "matrix entries").select(
        "i", "j", "v"
    )


def read_vector(spark: SparkSession, path: str) -> DataFrame:
    """Sparse vector coordinates ``(i bigint, v double)``."""
    return conform(spark.read.parquet(path), VECTOR_COLUMNS, ("i", "v"), "vector entries").select("i", "v")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Coordinate text held as ``(file, line_no, line)`` rows."""
    return conform(spark.read.parquet(path), LINE_COLUMNS, ("file", "line_no", "line"), "text lines").select(
        "file", "line_no", "line"
    )


def read_csv_table(spark: SparkSession, path: str, declared: Sequence[tuple[str, str]], header: bool = True) -> DataFrame:
    """A CSV extract with declared columns; fields that do not parse become NULL.

    With a header row, all fields are read as text and found by name, so the
    order of columns in the file does not matter. Types are never inferred:
    that would turn an id such as ``007`` into a number.
    """
    reader = spark.read.option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if header:
        return reader.csv(path)
    return reader.schema(", ".join(f"`{n}` {t}" for n, t in declared)).csv(path)


def read_claim_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw claim lines from header CSV, conformed to the declared claim layout."""
    raw = read_csv_table(spark, path, CLAIM_RECORD_COLUMNS)
    return conform(raw, CLAIM_RECORD_COLUMNS, CLAIM_REQUIRED, "claim records")


def read_claim_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw transaction lines from header CSV, conformed to the declared transaction layout."""
    raw = read_csv_table(spark, path, TRANSACTION_COLUMNS)
    return conform(raw, TRANSACTION_COLUMNS, ("CLAIMID", "AMOUNT"), "claim transactions")


def read_entries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``i,j,v`` CSV lines; a field that does not parse becomes NULL, extra fields are ignored."""
    return read_csv_table(spark, path, ENTRY_COLUMNS, header=False).select("i", "j", "v")


def read_vector_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``i,v`` CSV lines; a field that does not parse becomes NULL."""
    return read_csv_table(spark, path, VECTOR_COLUMNS, header=False).select("i", "v")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files below ``path`` as ``(file, line_no, line)``; lines are numbered from 1 in their file.

    A line ends at a line feed, a carriage return, or both together. Large files
    are read in several ranges at once. The lines are kept in the shared work
    folder with their place in their range; the number of lines in each range
    then tells where the next one starts to count. So numbers do not depend on
    how a file is split.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = staged(
        text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("_range"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        ),
        "text-lines",
    )
    ranges = lines.groupBy("file", "_range").agg(F.count("*").alias("_lines"), F.min("_row").alias("_first"))
    earlier = F.sum("_lines").over(Window.partitionBy("file").orderBy("_range")) - F.col("_lines")
    starts = staged(ranges.select("file", "_range", (earlier - F.col("_first") + 1).alias("_shift")), "line-ranges")
    return lines.join(starts, ["file", "_range"]).select("file", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
