"""Matrix queries: products, centering, covariance, Gram matrix, regression and coordinate text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.catalog.inputs import entries, lines, paths, vector
from claimlens.operators import matrices as M
from claimlens.operators import regression as R
from claimlens.operators.components import principal_components as principal
from claimlens.plans import matrix_jobs as J
from claimlens.session import scratch_path
from claimlens.sources import coordinates as L


def _left(spark, folder):
    return entries(spark, folder, "left_entries")


def _right(spark, folder):
    return entries(spark, folder, "right_entries")


def _ratings(spark, folder):
    return entries(spark, folder, "rating_entries")


def _design(spark, folder):
    return entries(spark, folder, "design_entries")


def _targets(spark, folder):
    return vector(spark, folder, "target_values")


def matrix_multiply(spark: SparkSession, folder: str) -> DataFrame:
    """Run the product job (text output) and return the product cells."""
    a_path, b_path = paths(folder, "left_entries", "right_entries")
    return J.multiply_job(spark, a_path, b_path, scratch_path(spark, "product-text"))


def contraction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every A and B entry pair meeting on the inner index, with its product."""
    return M.contraction_pairs(_left(spark, folder), _right(spark, folder))


def combine_repeated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated coordinates of A added together."""
    return M.combine_repeated_entries(_left(spark, folder))


def sorted_entries(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of A numbered in coordinate order."""
    return M.sorted_entries(_left(spark, folder))


def column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the stored ratings per column."""
    return M.column_means(_ratings(spark, folder))


def attach_column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with its column mean."""
    return M.attach_column_means(_ratings(spark, folder))


def center_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating minus its column mean."""
    return M.center_columns(_ratings(spark, folder))


def row_entry_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of centered ratings in the same row, with its product."""
    return M.row_entry_pairs(M.center_columns(_ratings(spark, folder)))


def principal_components(spark: SparkSession, folder: str) -> DataFrame:
    """The five directions in which the rated items vary most."""
    return principal(_ratings(spark, folder))


def covariance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Run the covariance job (text output) and return the cells."""
    (path,) = paths(folder, "rating_entries")
    return J.covariance_job(spark, path, scratch_path(spark, "covariance-text"))


def format_product_text(spark: SparkSession, folder: str) -> DataFrame:
    """The product of A and B as '((i,k),v)' text lines, written and read back."""
    product = M.matrix_multiply(_left(spark, folder), _right(spark, folder))
    out = scratch_path(spark, "product-lines")
    J.write_new_text(J.product_text(product), out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def format_covariance_text(spark: SparkSession, folder: str) -> DataFrame:
    """Covariance cells with their '(i,j,v)' text lines, also written as text."""
    text = J.covariance_text(M.covariance_matrix(_ratings(spark, folder)))
    J.write_new_text(text, scratch_path(spark, "covariance-lines"))
    return text


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """XᵀX of the design matrix."""
    return M.gram_matrix(_design(spark, folder))


def transpose_times_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Xᵀy of the design matrix and targets."""
    return M.transpose_times_vector(_design(spark, folder), _targets(spark, folder))


def attach_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every design entry with its row's target."""
    return M.attach_targets(_design(spark, folder), _targets(spark, folder))


def normal_equations(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of the normal equations stacked."""
    return M.normal_equations(_design(spark, folder), _targets(spark, folder))


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Run the regression job (CSV output) and return the coefficients read back."""
    x_path, y_path = paths(folder, "design_entries", "target_values")
    return J.regression_job(spark, x_path, y_path, scratch_path(spark, "coefficients"))


def linear_regression_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients by conjugate gradients, with the number of passes."""
    return R.linear_regression_iterative(_design(spark, folder), _targets(spark, folder))


def parse_coordinate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate text lines parsed leniently."""
    return L.parse_coordinate_lines(lines(spark, folder))


def validate_coordinate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate text lines a strict reader rejects, with the reason."""
    return L.validate_coordinate_lines(lines(spark, folder))


def covariance_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Covariance of the good coordinate lines; bad lines quarantined."""
    (lines_path,) = paths(folder, "matrix_lines")
    work = scratch_path(spark, "covariance-from-lines")
    return J.covariance_from_lines_job(spark, lines_path, f"{work}/cells", f"{work}/quarantine")


def matrix_multiply_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Product of the good coordinate lines with B; bad lines quarantined."""
    lines_path, b_path = paths(folder, "matrix_lines", "right_entries")
    work = scratch_path(spark, "product-from-lines")
    return J.multiply_from_lines_job(spark, lines_path, b_path, f"{work}/cells", f"{work}/quarantine", show=False)


# DuckDB statements of the results above, over the coordinate tables.
_MEANS = "SELECT j, avg(v) AS mean FROM rating_entries GROUP BY j"
_CENTERED = f"SELECT e.i, e.j, e.v - m.mean AS v FROM rating_entries e JOIN ({_MEANS}) m ON e.j = m.j"
_INDEX = "CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"
_VALUE_TEXT = "regexp_replace({f}, '^\\s+|\\s+$', '', 'g')"
_VALUE = (
    "CASE WHEN regexp_full_match(" + _VALUE_TEXT + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(" + _VALUE_TEXT + " AS DOUBLE) END"
)
_F1, _F2, _F3 = ("string_split(line, ',')[1]", "string_split(line, ',')[2]", "string_split(line, ',')[3]")
_PROBLEM = f"""CASE WHEN len(string_split(line, ',')) < 3 THEN 'too_few_fields'
  WHEN {_INDEX.format(f=_F1)} IS NULL OR {_INDEX.format(f=_F2)} IS NULL THEN 'bad_index'
  WHEN {_VALUE.format(f=_F3)} IS NULL THEN 'bad_value' END"""
_GOOD_LINE_ENTRIES = f"""SELECT {_INDEX.format(f=_F1)} AS i, {_INDEX.format(f=_F2)} AS j, {_VALUE.format(f=_F3)} AS v
FROM matrix_lines WHERE ({_PROBLEM}) IS NULL"""


def _product_sql(left: str) -> str:
    return f"""SELECT a.i, b.j, sum(a.v * b.v) AS v FROM ({left}) a JOIN right_entries b ON a.j = b.i GROUP BY a.i, b.j"""


def _covariance_sql(entries: str) -> str:
    return f"""WITH e AS ({entries}), m AS (SELECT j, avg(v) AS mean FROM e GROUP BY j),
c AS (SELECT e.i, e.j, e.v - m.mean AS v FROM e JOIN m ON e.j = m.j),
n AS (SELECT count(DISTINCT i) AS n FROM e)
SELECT a.j AS i, b.j AS j, sum(a.v * b.v) / nullif((SELECT n FROM n) - 1, 0)::DOUBLE AS v
FROM c a JOIN c b ON a.i = b.i GROUP BY a.j, b.j"""


_DESIGN = "SELECT i, j, v FROM design_entries WHERE v IS NOT NULL"
MATRIX_MULTIPLY_SQL = _product_sql("SELECT i, j, v FROM left_entries")
CONTRACTION_PAIRS_SQL = "SELECT a.i, a.j, b.j AS k, a.v * b.v AS product FROM left_entries a JOIN right_entries b ON a.j = b.i"
COMBINE_REPEATED_ENTRIES_SQL = "SELECT i, j, sum(v) AS v FROM left_entries GROUP BY i, j"
SORTED_ENTRIES_SQL = "SELECT row_number() OVER (ORDER BY i, j, v) AS position, i, j, v FROM left_entries"
COLUMN_MEANS_SQL = _MEANS
ATTACH_COLUMN_MEANS_SQL = f"SELECT e.i, e.j, e.v, m.mean FROM rating_entries e JOIN ({_MEANS}) m ON e.j = m.j"
CENTER_COLUMNS_SQL = _CENTERED
ROW_ENTRY_PAIRS_SQL = f"SELECT a.i, a.j, b.j AS k, a.v * b.v AS product FROM ({_CENTERED}) a JOIN ({_CENTERED}) b ON a.i = b.i"
COVARIANCE_MATRIX_SQL = _covariance_sql("SELECT i, j, v FROM rating_entries")
GRAM_MATRIX_SQL = f"SELECT a.j, b.j AS k, sum(a.v * b.v) AS value FROM ({_DESIGN}) a JOIN ({_DESIGN}) b ON a.i = b.i GROUP BY a.j, b.j"
TRANSPOSE_TIMES_VECTOR_SQL = f"SELECT x.j, sum(x.v * y.v) AS value FROM ({_DESIGN}) x JOIN target_values y ON x.i = y.i GROUP BY x.j"
ATTACH_TARGETS_SQL = "SELECT x.i, x.j, x.v, y.v AS y FROM design_entries x JOIN target_values y ON x.i = y.i"
NORMAL_EQUATIONS_SQL = f"""SELECT 'xtx' AS side, j, k, value FROM ({GRAM_MATRIX_SQL})
UNION ALL SELECT 'xty' AS side, j, NULL::BIGINT AS k, value FROM ({TRANSPOSE_TIMES_VECTOR_SQL})"""
PARSE_COORDINATE_LINES_SQL = f"""SELECT file, line_no, {_INDEX.format(f=_F1)} AS i, {_INDEX.format(f=_F2)} AS j,
  {_VALUE.format(f=_F3)} AS v FROM matrix_lines WHERE line <> ''"""
VALIDATE_COORDINATE_LINES_SQL = f"SELECT file, line_no, line, {_PROBLEM} AS reason FROM matrix_lines WHERE ({_PROBLEM}) IS NOT NULL"
COVARIANCE_FROM_LINES_SQL = _covariance_sql(_GOOD_LINE_ENTRIES)
MATRIX_MULTIPLY_FROM_LINES_SQL = _product_sql(_GOOD_LINE_ENTRIES)
