"""Whitening of embedding vectors, with eigenvalues isolated by counting.

Vectors are whole numbers first: ``floor(scale * c) + offset`` for each entry,
so that equal vectors are equal and sums are exact. The covariance is taken
over the distinct vectors. Its leading eigenvalues are found by spectrum
slicing: the signs in the LDLᵀ factors of the covariance less a shift tell how
many eigenvalues lie above that shift, which isolates each of them and proves
its number. Rayleigh quotient iteration then sharpens an isolated pair.

Rows are left out if their vector is NULL, empty, holds NULL, NaN or infinite
entries, or has another length than most vectors (the longer length on a tie).
Repeated rows each get a result but count once in the covariance. Without two
different vectors there is no variance and the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import written

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
# Eigenvalues below this share of the largest are rounding noise of a flat direction.
FLAT = 1e-12
# Eigenvalues closer than this share of the largest are one group with any perpendicular vectors.
SAME = 1e-10
# Numbers handled at once inside a task.
BLOCK_CELLS = 1 << 21


def whiten(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """Project each vector on the leading components, each scaled to variance 1.

    Returns a row for each vector and component, numbered from 1 by falling
    variance: ``id_column``, ``component``, ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean times n², exact; NULL beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity). Directions without variance give no component.
    """
    points = written(_points(vectors, id_column, vector_column), "whole-vectors")
    schema = f"id {points.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    empty = points.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    lengths = points.groupBy(F.size("x").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return empty
    points = points.where(F.size("x") == most["length"])
    fit = written(points.select("x").distinct(), "distinct-vectors")
    n, sums = fit.count(), _sums(fit, most["length"])
    centre = _Centre(n, sums)
    covariance = _covariance(fit, centre, np.eye(len(sums)))
    values, directions = leading_eigenpairs(covariance, components)
    if not len(values):
        return empty
    projection = directions / np.sqrt(values)
    error = float(np.abs(_covariance(fit, centre, projection) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x in _blocks(batch.column("x")):
                count = len(x) * len(values)
                row = np.repeat(np.arange(first, first + len(x)), len(values))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row)),
                        pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(count, n)),
                        centre.deviation(x).take(pa.array(row - first)),
                        pa.array((centre.centred(x) @ projection).ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(count, error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return points.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def _points(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(vector, lambda c: _whole(c.cast("double")))
    return vectors.where(finite & (F.size(vector) > 0)).select(F.col(id_column).alias("id"), whole.alias("x"))


def _whole(c: Column) -> Column:
    return F.floor(c * SCALE).cast("long") + OFFSET


def _blocks(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    """Vectors of equal length as matrices of bounded size, with the first row's place."""
    if not len(column):
        return
    cells = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    step = max(1, BLOCK_CELLS // cells.shape[1])
    for first in range(0, len(cells), step):
        yield first, cells[first : first + step]


@dataclass(frozen=True)
class _Centre:
    """The mean of n whole vectors, kept as their exact sums."""

    n: int
    sums: np.ndarray

    def _spread(self, x: np.ndarray) -> np.ndarray:
        return x * self.n - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self._spread(x) / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        spread = self._spread(x)
        too_large = (spread.astype(float) ** 2).sum(axis=1) > 9.2e18
        return pa.array((spread * spread).sum(axis=1), mask=too_large)


def _per_task(fit: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up ``part`` of all blocks: first inside each task, then by position over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _blocks(batch.column("x")):
                total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = fit.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(width, dtype=np.int64 if kind == "long" else float)
    out[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out


def _sums(fit: DataFrame, width: int) -> np.ndarray:
    return _per_task(fit, width, lambda x: x.sum(axis=0), "long")


def _covariance(fit: DataFrame, centre: _Centre, projection: np.ndarray) -> np.ndarray:
    """Covariance of the projected vectors, centred before they are multiplied."""

    def products(x: np.ndarray) -> np.ndarray:
        moved = centre.centred(x) @ projection
        return moved.T @ moved

    k = projection.shape[1]
    both = _per_task(fit, k * k, products, "double").reshape(k, k) / centre.n
    return (both + both.T) / 2


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    LDLᵀ factors of ``matrix - shift`` have as many positive pivots. The largest
    entry left becomes the next pivot, alone if it is on the diagonal, else as a
    two-by-two block with one positive and one negative eigenvalue.
    """
    left = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(left):
        diagonal = np.abs(np.diagonal(left))
        p = int(diagonal.argmax())
        off = np.abs(left - np.diag(np.diagonal(left)))
        r, s = np.unravel_index(int(off.argmax()), off.shape)
        if diagonal[p] == 0 and off[r, s] == 0:
            break
        pivots = [p] if diagonal[p] >= 0.64 * off[r, s] else [r, s]
        rest = np.delete(np.arange(len(left)), pivots)
        block, side = left[np.ix_(pivots, pivots)], left[np.ix_(rest, pivots)]
        positive += 1 if len(pivots) == 2 else int(block[0, 0] > 0)
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return positive


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest positive eigenvalues of a covariance, falling, and their unit vectors as columns."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * (1 + 1e-9)
    if top == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low = top * FLAT
    k = min(k, count_above(matrix, low))
    values: list[float] = []
    vectors = np.zeros((len(matrix), 0))
    # Slices (from, to, eigenvalues above `to`, eigenvalues above `from`), the highest last.
    slices = [(low, top, 0, count_above(matrix, low))]
    while slices and len(values) < k:
        a, b, above_b, above_a = slices.pop()
        if above_a == above_b:
            continue
        found = _refine(matrix, a, b, above_a - above_b, vectors, top)
        if found is None:
            middle = (a + b) / 2
            above = count_above(matrix, middle)
            slices += [(a, middle, above, above_a), (middle, b, above_b, above)]
            continue
        values += found[0]
        vectors = np.hstack([vectors, found[1]])
    return np.array(values[:k]), vectors[:, :k]


def _refine(matrix: np.ndarray, a: float, b: float, count: int, known: np.ndarray, top: float):
    """Eigenpairs of a slice, or None where it must be cut further."""
    if count > 1 and b - a > SAME * top:
        return None
    start = np.random.default_rng(len(matrix)).standard_normal((len(matrix), count))
    block = _perpendicular(_solve(matrix, (a + b) / 2, _perpendicular(start, known)), known)
    if count > 1:  # one eigenvalue in all but name: any perpendicular vectors of its space will do
        for _ in range(3):
            block = _perpendicular(_solve(matrix, (a + b) / 2, block), known)
        values = np.einsum("ij,ij->j", block, matrix @ block)
        order = np.argsort(-values)
        return list(values[order]), block[:, order]
    value = float(block[:, 0] @ matrix @ block[:, 0])
    for _ in range(8):
        residual = np.linalg.norm(matrix @ block[:, 0] - value * block[:, 0])
        if residual <= 1e-14 * top * len(matrix) ** 0.5:
            break
        block = _perpendicular(_solve(matrix, value, block), known)
        value = float(block[:, 0] @ matrix @ block[:, 0])
    else:
        return None if b - a > SAME * top else ([value], block)
    # The slice holds one eigenvalue, so a converged value inside it has the right number.
    return ([value], block) if a < value <= b else None


def _solve(matrix: np.ndarray, shift: float, block: np.ndarray) -> np.ndarray:
    shifted = matrix - shift * np.eye(len(matrix))
    try:
        return np.linalg.solve(shifted, block)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
        return np.linalg.solve(shifted + np.eye(len(matrix)) * (np.abs(matrix).max() * 1e-15), block)


def _perpendicular(block: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Unit vectors for the space of ``block``, at right angles to ``known`` and each other."""
    for _ in range(2):
        block = np.linalg.qr(block - known @ (known.T @ block))[0]
    return block
