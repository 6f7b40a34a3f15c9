"""Sparse matrices as coordinate tables ``(i, j, v)``: product, means, centering, Gram, covariance.

Absent entries mean different things per job: zero in products and the
Gram matrix, the column mean in covariance. Repeated coordinates always
add (covariance centers each repeat separately first).

Scale notes:

* Joins (products on the inner index, row pairs and targets on the row)
  broadcast a side proven small; otherwise keys holding a large share of
  the rows are salted (:mod:`claimlens.operators.joins`), so one hot key is
  spread over many tasks.
* Gram and covariance shuffle the entries once, by row, merge repeats per
  ``(i, j)`` (the cross-product sum is bilinear, so this is exact) and pair
  each row's entries for ``j <= k`` inside its partition, then mirror. A row
  yields at most d(d+1)/2 pairs for d columns, however many lines repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.joins import skew_safe_join
from claimlens.operators.ordering import ordered_positions
from claimlens.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, row_count_at_most

def combine_repeated_entries(entries: DataFrame) -> DataFrame:
    """One row per distinct ``(i, j)`` with the sum of its values; zero sums stay."""
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v"))


def sorted_entries(entries: DataFrame) -> DataFrame:
    """All entries numbered 1, 2, 3... in ``(i, j, v)`` order, computed without a single-task sort."""
    return ordered_positions(entries.select("i", "j", "v"), [F.col("i"), F.col("j"), F.col("v")])


def contraction_pairs(a: DataFrame, b: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(i, j, k, product)`` for every A line (i, j, a) and B line (j, k, b)."""
    left = a.select("i", "j", F.col("v").alias("_a"))
    right = b.select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("v").alias("_b"))
    if row_count_at_most(left, max_broadcast_rows) and not row_count_at_most(right, max_broadcast_rows):
        joined = broadcast_if_small(left, max_broadcast_rows).join(right, "j")
    else:
        joined = skew_safe_join(left, right, "j", F.col("i"), max_broadcast_rows=max_broadcast_rows)
    return joined.select("i", "j", "k", (F.col("_a") * F.col("_b")).alias("product"))


def matrix_multiply(a: DataFrame, b: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """C = A x B as ``(i, j, v)``: one row per cell with at least one contribution.

    A cell whose contributions cancel to 0.0 is kept. Pairs are summed per
    output cell with map-side partial aggregation.
    """
    pairs = contraction_pairs(a, b, max_broadcast_rows)
    return pairs.groupBy("i", "k").agg(F.sum("product").alias("v")).select("i", F.col("k").alias("j"), "v")


def column_means(entries: DataFrame) -> DataFrame:
    """``(j, mean)``: the average of the stored entries of each column; repeats each count."""
    return entries.groupBy("j").agg(F.avg("v").alias("mean"))


def attach_column_means(entries: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every entry with its column mean.

    The means table has one row per column; it is broadcast after a size
    check so a column present in almost every row (a hot join key) never
    concentrates in one shuffle partition.
    """
    means = broadcast_if_small(column_means(entries), max_broadcast_rows)
    return entries.select("i", "j", "v").join(means, "j").select("i", "j", "v", "mean")


def center_columns(entries: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(i, j, v - mean(j))`` for every stored entry; repeats stay separate."""
    return attach_column_means(entries, max_broadcast_rows).select("i", "j", (F.col("v") - F.col("mean")).alias("v"))


def row_entry_pairs(entries: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(i, j, k, product)`` for every ordered pair of lines in the same row, self-pairs included.

    A row with m lines yields m*m pairs; rows holding a large share of the
    lines are salted so their pairs are produced by many tasks.
    """
    left = entries.select("i", "j", F.col("v").alias("_l"))
    right = entries.select("i", F.col("j").alias("k"), F.col("v").alias("_r"))
    joined = skew_safe_join(left, right, "i", F.struct("j", "_l"), max_broadcast_rows=max_broadcast_rows)
    return joined.select("i", "j", "k", (F.col("_l") * F.col("_r")).alias("product"))


# Column counts up to this use the dense per-partition kernel by default.
DENSE_MAX_COLUMNS = 1024


# Rows with more distinct columns than this are paired by a salted join, not gathered in one task.
HOT_ROW_ENTRIES = 10_000
# Most salt sub-keys one hot row is split into.
MAX_ROW_SALT = 1024


def _merged_by_row(entries: DataFrame) -> DataFrame:
    """``(i, j, v, _m, _apart)``: repeats merged per ``(i, j)`` after one shuffle by row.

    ``_m`` is the row's size. ``_apart`` marks very large rows and rows with an
    infinite or NaN value: in a dense product those would meet absent zeros
    and turn other cells into NaN.
    """
    by_row = entries.select("i", "j", "v").repartition("i")
    merged = by_row.groupBy("i", "j").agg(F.sum("v").alias("v"))
    # The data is already partitioned by row, so this window moves nothing.
    row = Window.partitionBy("i")
    endless = F.coalesce(F.isnan("v") | (F.abs("v") == F.lit(float("inf"))), F.lit(False))
    sized = merged.withColumns({"_m": F.count(F.lit(1)).over(row), "_endless": F.max(endless).over(row)})
    return sized.withColumn("_apart", F.col("_endless") | (F.col("_m") > F.lit(HOT_ROW_ENTRIES))).drop("_endless")


def _row_arrays(merged: DataFrame) -> DataFrame:
    """``(i, e)``: each ordinary row's entries gathered (at most ``HOT_ROW_ENTRIES``)."""
    normal = merged.where(~F.col("_apart"))
    return normal.groupBy("i").agg(F.collect_list(F.struct("j", "v")).alias("e"))


def _hot_row_pairs(merged: DataFrame) -> DataFrame:
    """``(j, k, value)`` products of the ``j <= k`` pairs of rows set apart, spread over salted tasks.

    A row of m entries is split into about m / HOT_ROW_ENTRIES sub-keys by
    column; the partner side is copied once per sub-key, so each task pairs
    a slice of the row with the whole row.
    """
    hot = merged.where("_apart")
    salts = F.least(F.ceil(F.col("_m") / F.lit(HOT_ROW_ENTRIES)), F.lit(MAX_ROW_SALT)).cast("int")
    left = hot.select("i", "j", "v", F.pmod(F.xxhash64("j"), salts).alias("_salt"))
    right = hot.select(
        "i", F.col("j").alias("k"), F.col("v").alias("_r"), F.explode(F.sequence(F.lit(0), salts - 1)).alias("_salt")
    )
    pairs = left.join(right, ["i", "_salt"]).where(F.col("j") <= F.col("k"))
    return pairs.select("j", "k", (F.col("v") * F.col("_r")).alias("value"))


def _sparse_pairs(rows: DataFrame) -> DataFrame:
    def partners(a):
        later = F.filter("e", lambda b: b["j"] >= a["j"])
        return F.transform(later, lambda b: F.struct(a["j"].alias("j"), b["j"].alias("k"), (a["v"] * b["v"]).alias("p")))

    pairs = rows.select(F.explode(F.flatten(F.transform("e", partners))).alias("q"))
    return pairs.select("q.j", "q.k", F.col("q.p").alias("value"))


def _dense_partials(rows: DataFrame) -> DataFrame:
    # Defined here so it is shipped to Python workers by value, with no
    # dependency on this package being installed there.
    def _dense_block_kernel(batches):
        """Per partition: accumulate XᵀX and co-occurrence counts over dense row blocks.

        Each Arrow batch holds whole rows (``js``, ``vs`` arrays). Columns are
        indexed as they appear; the partition emits its upper-triangle cells
        that some row actually pairs, once, at the end.
        """
        import numpy as np
        import pyarrow as pa

        index: dict[int, int] = {}
        size = 0
        gram = np.zeros((0, 0))
        pairs = np.zeros((0, 0), dtype=np.int64)
        for batch in batches:
            js_list, vs_list = batch.column("js"), batch.column("vs")
            if len(js_list) == 0:
                continue
            lengths = js_list.value_lengths().to_numpy(zero_copy_only=False)
            js = js_list.flatten().to_numpy(zero_copy_only=False)
            vs = vs_list.flatten().to_numpy(zero_copy_only=False)
            cols, local = np.unique(js, return_inverse=True)
            rows = np.repeat(np.arange(len(lengths)), lengths)
            for c in cols.tolist():
                if c not in index:
                    index[c] = len(index)
            if len(index) > size:
                grown = max(len(index), 2 * size)
                gram = np.pad(gram, ((0, grown - size), (0, grown - size)))
                pairs = np.pad(pairs, ((0, grown - size), (0, grown - size)))
                size = grown
            pos = np.array([index[c] for c in cols.tolist()])
            # Row slices keep each dense block near 4M cells whatever the batch size.
            step = max(1, 4_000_000 // max(len(cols), 1))
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for first in range(0, len(lengths), step):
                last = min(first + step, len(lengths))
                lo, hi = starts[first], starts[last]
                r = rows[lo:hi] - first
                block = np.zeros((last - first, len(cols)))
                np.add.at(block, (r, local[lo:hi]), vs[lo:hi])
                present = np.zeros((last - first, len(cols)))
                present[r, local[lo:hi]] = 1.0
                gram[np.ix_(pos, pos)] += block.T @ block
                pairs[np.ix_(pos, pos)] += np.rint(present.T @ present).astype(np.int64)
        if not index:
            return
        ids = np.array(sorted(index, key=index.get))
        n = len(ids)
        a, b = np.nonzero(pairs[:n, :n] > 0)
        keep = ids[a] <= ids[b]
        a, b = a[keep], b[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[a], pa.int64()), pa.array(ids[b], pa.int64()), pa.array(gram[a, b], pa.float64())],
            names=["j", "k", "value"],
        )

    arrays = rows.select(
        F.transform("e", lambda x: x["j"]).alias("js"), F.transform("e", lambda x: x["v"]).alias("vs")
    )
    return arrays.mapInArrow(_dense_block_kernel, "j bigint, k bigint, value double")


def symmetric_cross_products(entries: DataFrame, dense: bool | None = None) -> DataFrame:
    """``(j, k, value)`` = sum over rows of x[r, j] * x[r, k], for column pairs sharing a row.

    The entries are shuffled once, by row, and repeats merged per ``(i, j)``
    (exact: the sum of cross products is bilinear). Ordinary rows are then
    paired inside their partition, either

    * sparse: each row's ``j <= k`` products are emitted by JVM-side array
      functions, with no join or sort; or
    * dense: each partition stacks its rows into dense blocks and
      accumulates XᵀX with NumPy (``mapInArrow``), emitting one partial
      per cell per partition.

    Rows with more than ``HOT_ROW_ENTRIES`` columns are never gathered in
    one task: their pairs come from a salted self-join (see
    :func:`_hot_row_pairs`).

    Both produce the same cells: exactly the pairs that share a row.
    ``dense=None`` picks dense when there are at most ``DENSE_MAX_COLUMNS``
    distinct columns. Only per-cell partial sums cross the network again;
    the upper triangle is mirrored in the same pass.
    """
    merged = _merged_by_row(entries)
    rows = _row_arrays(merged)
    if dense is None:
        dense = row_count_at_most(entries.select("j").distinct(), DENSE_MAX_COLUMNS)
    partials = _dense_partials(rows) if dense else _sparse_pairs(rows)
    upper = partials.unionByName(_hot_row_pairs(merged)).groupBy("j", "k").agg(F.sum("value").alias("value"))
    # Mirror in one pass over the aggregate: off-diagonal cells emit both orders.
    cell = F.struct(F.col("j").alias("j"), F.col("k").alias("k"), F.col("value").alias("value"))
    swapped = F.struct(F.col("k").alias("j"), F.col("j").alias("k"), F.col("value").alias("value"))
    both = F.when(F.col("j") < F.col("k"), F.array(cell, swapped)).otherwise(F.array(cell))
    return upper.select(F.explode(both).alias("c")).select("c.j", "c.k", "c.value")


def gram_matrix(x: DataFrame, dense: bool | None = None) -> DataFrame:
    """XᵀX as ``(j, k, value)``: lines with NULL v ignored, absent entries zero, repeats added."""
    return symmetric_cross_products(x.where(F.col("v").isNotNull()).select("i", "j", "v"), dense)


def covariance_matrix(
    entries: DataFrame,
    n_rows: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dense: bool | None = None,
) -> DataFrame:
    """Column covariance ``(i=a, j=b, v)`` treating absent entries as the column mean.

    cov(a, b) = sum over rows of the centered values in a and b, divided by
    ``n_rows - 1`` (default: the number of distinct rows). Only column pairs
    that share a row get a cell; ``v`` is NULL when ``n_rows`` is 1.
    """
    centered = center_columns(entries, max_broadcast_rows)
    sums = symmetric_cross_products(centered, dense)
    if n_rows is None:
        rows = entries.agg(F.count_distinct("i").alias("_n"))
    else:
        rows = entries.sparkSession.createDataFrame([(int(n_rows),)], "_n long")
    divisor = (F.col("_n") - 1).cast("double")
    return sums.crossJoin(F.broadcast(rows)).select(
        F.col("j").alias("i"),
        F.col("k").alias("j"),
        F.try_divide(F.col("value"), F.nullif(divisor, F.lit(0.0))).alias("v"),
    )


def attach_targets(x: DataFrame, y: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(i, j, v, y)`` for design lines whose row has a target; NULL values kept.

    Targets are broadcast when proven small; otherwise rows holding a large
    share of the design lines are salted.
    """
    targets = y.select("i", F.col("v").alias("y"))
    joined = skew_safe_join(x.select("i", "j", "v"), targets, "i", F.col("j"), max_broadcast_rows=max_broadcast_rows)
    return joined.select("i", "j", "v", "y")


def transpose_times_vector(x: DataFrame, y: DataFrame) -> DataFrame:
    """Xᵀy as ``(j, value)`` over design lines with a value and a target."""
    return (
        attach_targets(x.where(F.col("v").isNotNull()), y)
        .groupBy("j")
        .agg(F.sum(F.col("v") * F.col("y")).alias("value"))
    )


def normal_equations(x: DataFrame, y: DataFrame, dense: bool | None = None) -> DataFrame:
    """Both sides of XᵀX θ = Xᵀy stacked as ``(side, j, k, value)``; ``k`` is NULL on 'xty' rows."""
    xtx = gram_matrix(x, dense).select(F.lit("xtx").alias("side"), "j", "k", "value")
    xty = transpose_times_vector(x, y).select(
        F.lit("xty").alias("side"), "j", F.lit(None).cast("bigint").alias("k"), "value"
    )
    return xtx.unionByName(xty)
