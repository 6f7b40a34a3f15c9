"""Principal components of sparse ratings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from claimlens.operators.matrices import covariance_matrix

DEFAULT_COMPONENTS = 5
# Loadings this close to the largest one count as equally large.
SAME_LOADING = 1e-6


def principal_components(entries: DataFrame, k: int = DEFAULT_COMPONENTS) -> DataFrame:
    """The ``k`` directions in which the columns vary most: ``(component, j, loading, variance, variance_share)``.

    Absent entries count as their column's mean, as in
    :func:`claimlens.operators.matrices.covariance_matrix`. Directions have length 1,
    and their largest loading (the one with the smallest ``j`` on a tie) is
    positive. ``variance_share`` is NULL if nothing varies. There are no
    rows unless two observations exist.

    Spark computes the covariance; the driver solves for its eigenvectors and so
    holds 8 bytes for each pair of columns.
    """
    schema = "component int, j bigint, loading double, variance double, variance_share double"
    cells = covariance_matrix(entries).where("v IS NOT NULL").toArrow()
    i, j, v = (column.to_numpy() for column in cells.columns)
    columns = np.unique(i)  # every column shares a row with itself
    matrix = np.zeros((len(columns), len(columns)))
    matrix[np.searchsorted(columns, i), np.searchsorted(columns, j)] = v
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    total = float(np.trace(matrix))
    rows = []
    for c in range(1, min(k, len(columns)) + 1):
        value, vector = float(values[-c]), vectors[:, -c]
        size = np.abs(vector)
        leading = int(np.flatnonzero(size >= size.max() - SAME_LOADING)[0])
        vector = vector * np.sign(vector[leading])
        share = value / total if total else None
        rows += [(c, int(column), float(loading), value, share) for column, loading in zip(columns, vector)]
    return entries.sparkSession.createDataFrame(rows, schema)
