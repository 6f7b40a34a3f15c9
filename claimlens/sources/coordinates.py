"""Coordinate text lines ``i,j,v`` read leniently, validated, or loaded strictly.

Lines arrive as ``(file, line_no, line)`` rows. Fields split on commas;
fields 1 and 2 must be indexes (optional minus, digits, 64-bit) and field 3
a decimal value with optional surrounding white space. Extra fields are
ignored. Everything is column expressions, so reading runs as a plain scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.parsing import DECIMAL_PATTERN, INDEX_PATTERN, parse_decimal, parse_index, strip_space


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(line: Column, n: int) -> Column:
    return F.get(_fields(line), n)


def _value(text: Column) -> Column:
    """Only decimal text is a value here; 'NaN' is not."""
    return F.when(strip_space(text).rlike(DECIMAL_PATTERN), parse_decimal(text))


def _entry(line: Column) -> tuple[Column, Column, Column]:
    return parse_index(_field(line, 0)), parse_index(_field(line, 1)), _value(_field(line, 2))


def parse_coordinate_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, i, j, v)`` for every non-empty line; a bad field is NULL in its column only."""
    line = F.col("line")
    i, j, v = _entry(line)
    return lines.where(line != "").select("file", "line_no", i.alias("i"), j.alias("j"), v.alias("v"))


def line_problem(line: Column) -> Column:
    """First failing check of a line: 'too_few_fields', 'bad_index', 'bad_value', or NULL when good."""
    i, j, v = _field(line, 0), _field(line, 1), _field(line, 2)
    good_index = i.rlike(INDEX_PATTERN) & j.rlike(INDEX_PATTERN) & i.try_cast("bigint").isNotNull() & j.try_cast(
        "bigint"
    ).isNotNull()
    good_value = strip_space(v).rlike(DECIMAL_PATTERN)
    return (
        F.when(F.size(_fields(line)) < 3, F.lit("too_few_fields"))
        .when(~good_index, F.lit("bad_index"))
        .when(~good_value, F.lit("bad_value"))
    )


def validate_coordinate_lines(lines: DataFrame) -> DataFrame:
    """Lines a strict reader rejects: ``(file, line_no, line, reason)``; empty lines included."""
    return lines.select("file", "line_no", "line", line_problem(F.col("line")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def judged_coordinate_lines(lines: DataFrame) -> DataFrame:
    """Every line with its entry, or with the reason why it holds none: ``(file, line_no, line, i, j, v, reason)``."""
    reason = line_problem(F.col("line"))
    i, j, v = (F.when(reason.isNull(), c) for c in _entry(F.col("line")))
    return lines.select("file", "line_no", "line", i.alias("i"), j.alias("j"), v.alias("v"), reason.alias("reason"))


def good_entries(lines: DataFrame) -> DataFrame:
    """``(i, j, v)`` from the lines that pass :func:`validate_coordinate_lines`."""
    return parse_coordinate_lines(lines.where(line_problem(F.col("line")).isNull())).select("i", "j", "v")


def strict_entries(lines: DataFrame) -> DataFrame:
    """``(i, j, v)`` from all lines; any bad line fails the job, naming its file, line number, text and reason."""
    problem = line_problem(F.col("line"))
    checked = lines.select(
        "*",
        F.when(
            problem.isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("bad coordinate line "), F.coalesce(F.col("file"), F.lit("?")), F.lit(":"),
                    F.coalesce(F.col("line_no").cast("string"), F.lit("?")), F.lit(" '"), F.col("line"),
                    F.lit("' ("), problem, F.lit(")"),
                )
            ),
        ).alias("_check"),
    )
    return parse_coordinate_lines(checked.where(F.col("_check").isNull()).select("file", "line_no", "line")).select(
        "i", "j", "v"
    )
