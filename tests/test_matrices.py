"""Sparse products, covariance and Gram matrices on the sample grids and built edge cases."""

from __future__ import annotations

import math

import numpy as np

from claimlens.operators import matrices as M
from tests import fixtures as X


def cells(df, value="v"):
    return {(r[0], r[1]): r[value] for r in df.collect()}


def test_sample_product(spark):
    a, b = X.entries(spark, X.M), X.entries(spark, X.N)
    assert M.contraction_pairs(a, b).count() == 29
    got = cells(M.matrix_multiply(a, b))
    assert got == {(i, k): float(v) for i, row in enumerate(X.M_TIMES_N) for k, v in enumerate(row)}
    assert (3, 2) in got and got[(3, 2)] == 0.0


def test_salted_shuffle_product_equals_broadcast_product(spark):
    rng = np.random.default_rng(3)
    # Inner index 0 holds most left rows: a hot key for the shuffle join.
    left = [(int(i), 0 if rng.random() < 0.6 else int(rng.integers(1, 30)), float(rng.integers(-9, 10))) for i in range(3000)]
    right = [(int(j), int(k), float(rng.integers(-4, 5)) / 4) for j in range(30) for k in range(5)]
    a = spark.createDataFrame(left, "i bigint, j bigint, v double")
    b = spark.createDataFrame(right, "i bigint, j bigint, v double")
    assert cells(M.matrix_multiply(a, b, max_broadcast_rows=0)) == cells(M.matrix_multiply(a, b))


def test_product_without_shared_index_is_empty(spark):
    a = spark.createDataFrame([(0, 0, 1.0)], "i bigint, j bigint, v double")
    b = spark.createDataFrame([(1, 0, 1.0)], "i bigint, j bigint, v double")
    assert M.matrix_multiply(a, b).count() == 0


def test_repeated_coordinates_add(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 0, 2.0)], "i bigint, j bigint, v double")
    b = spark.createDataFrame([(0, 0, 10.0)], "i bigint, j bigint, v double")
    assert cells(M.matrix_multiply(a, b)) == {(0, 0): 30.0}
    assert cells(M.combine_repeated_entries(a)) == {(0, 0): 3.0}


def test_sample_covariance_uses_column_means_for_absent_entries(spark):
    got = cells(M.covariance_matrix(X.entries(spark, X.RATINGS), n_rows=4))
    assert len(got) == 16
    for (a, b), v in got.items():
        assert math.isclose(v, X.COV_TIMES_27[a][b] / 27, rel_tol=1e-12)
    assert math.isclose(got[(0, 1)], 53 / 27)


def test_covariance_edges(spark):
    e = spark.createDataFrame([(0, 0, 1.0), (1, 1, 2.0), (2, 0, 3.0), (2, 0, 5.0)], "i bigint, j bigint, v double")
    got = cells(M.covariance_matrix(e))
    assert (0, 1) not in got and (1, 0) not in got  # no shared row
    # Column 0: values 1, 3, 5 (mean 3); row 2 holds two centered repeats 0 and 2.
    assert math.isclose(got[(0, 0)], ((1 - 3) ** 2 + (0 + 2) ** 2) / 2)
    assert all(v is None for v in cells(M.covariance_matrix(e, n_rows=1)).values())


def test_covariance_equals_numpy_on_dense_input(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(40, 6))
    got = cells(M.covariance_matrix(X.entries(spark, data.tolist())))
    want = np.cov(data, rowvar=False)
    assert all(math.isclose(v, want[a, b], rel_tol=1e-9, abs_tol=1e-12) for (a, b), v in got.items())


def test_gram_matrix_and_rhs(spark):
    x = X.entries(spark, X.X)
    y = spark.createDataFrame([(i, v) for i, v in enumerate(X.Y)], "i bigint, v double")
    xtx = np.array(X.X).T @ np.array(X.X)
    got = cells(M.gram_matrix(x), "value")
    assert all(math.isclose(v, xtx[j, k]) for (j, k), v in got.items()) and len(got) == 16
    rhs = {r["j"]: r["value"] for r in M.transpose_times_vector(x, y).collect()}
    assert np.allclose([rhs[j] for j in range(4)], np.array(X.X).T @ np.array(X.Y))


def test_sorted_entries_positions_are_consecutive(spark):
    rng = np.random.default_rng(9)
    rows = [(int(rng.integers(0, 50)), int(rng.integers(0, 5)), float(rng.integers(0, 3))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "i bigint, j bigint, v double").repartition(5)
    from claimlens.operators.ordering import ordered_positions
    from pyspark.sql import functions as F

    order = [F.col("i"), F.col("j"), F.col("v")]
    for partitions in (1, 5):
        got = sorted((r["position"], r["i"], r["j"], r["v"]) for r in ordered_positions(df, order, partitions=partitions).collect())
        assert [g[0] for g in got] == list(range(1, len(rows) + 1))
        assert [g[1:] for g in got] == sorted(rows)


def test_dense_and_sparse_gram_paths_agree(spark, data_dir):
    import os

    from claimlens.sources.tables import read_entries

    for table in ("rating_entries", "design_entries", "left_entries"):
        e = read_entries(spark, os.path.join(data_dir, "odd", f"{table}.parquet"))
        sparse = cells(M.gram_matrix(e, dense=False), "value")
        dense = cells(M.gram_matrix(e, dense=True), "value")
        assert sparse.keys() == dense.keys()
        assert all(math.isclose(sparse[c], dense[c], rel_tol=1e-9, abs_tol=1e-9) for c in sparse)


def test_dense_path_keeps_stored_zero_pairs(spark):
    e = spark.createDataFrame([(0, 0, 0.0), (0, 1, 2.0), (1, 2, 3.0)], "i bigint, j bigint, v double")
    got = cells(M.gram_matrix(e, dense=True), "value")
    assert got == {(0, 0): 0.0, (0, 1): 0.0, (1, 0): 0.0, (1, 1): 4.0, (2, 2): 9.0}


def test_infinite_value_leaves_cells_of_other_columns_alone(spark):
    x = spark.createDataFrame([(1, 1, float("inf")), (2, 2, 1.0), (2, 3, 2.0), (1, 3, 1.0)], "i long, j long, v double")
    for dense in (True, False):
        got = cells(M.gram_matrix(x, dense), "value")
        inf = float("inf")
        assert got == {(1, 1): inf, (1, 3): inf, (3, 1): inf, (2, 2): 1.0, (2, 3): 2.0, (3, 2): 2.0, (3, 3): 5.0}


def test_dense_kernel_slices_large_batches(spark):
    rng = np.random.default_rng(21)
    # Enough rows per partition and columns that each batch is processed in several slices.
    rows = [(int(i), int(j), float(rng.integers(-3, 4))) for i in range(40_000) for j in rng.choice(1000, 2, replace=False)]
    e = spark.createDataFrame(rows, "i bigint, j bigint, v double").repartition(2)
    sparse = cells(M.gram_matrix(e, dense=False), "value")
    dense = cells(M.gram_matrix(e, dense=True), "value")
    assert sparse.keys() == dense.keys() and all(math.isclose(sparse[c], dense[c], abs_tol=1e-9) for c in sparse)


def test_salted_row_joins_match_plain_joins(spark):
    rng = np.random.default_rng(8)
    # Row 0 holds most lines: a hot join key for both row joins.
    rows = [(0 if rng.random() < 0.5 else int(rng.integers(1, 200)), int(rng.integers(0, 6)), float(rng.integers(-3, 4))) for _ in range(600)]
    e = spark.createDataFrame(rows, "i bigint, j bigint, v double")
    y = spark.createDataFrame([(i, float(i % 7)) for i in range(0, 200, 2)], "i bigint, v double")

    def as_sorted(df):
        return sorted(tuple(r) for r in df.collect())

    plain_pairs = e.alias("a").join(e.alias("b"), "i").selectExpr("i", "a.j as j", "b.j as k", "a.v * b.v as product")
    assert as_sorted(M.row_entry_pairs(e, max_broadcast_rows=0)) == as_sorted(plain_pairs)
    plain_targets = e.join(y.withColumnRenamed("v", "y"), "i").select("i", "j", "v", "y")
    assert as_sorted(M.attach_targets(e, y, max_broadcast_rows=0)) == as_sorted(plain_targets)


def test_very_large_rows_are_paired_by_salted_join(spark, monkeypatch):
    # Made-up matrix: row 0 holds most entries; a low limit makes it a "very large" row.
    monkeypatch.setattr(M, "HOT_ROW_ENTRIES", 20)
    rng = np.random.default_rng(13)
    rows = [(0, int(j), float(rng.integers(-3, 4))) for j in range(120)]
    rows += [(int(i), int(rng.integers(0, 120)), float(rng.integers(-3, 4))) for i in range(1, 60) for _ in range(3)]
    e = spark.createDataFrame(rows, "i bigint, j bigint, v double")
    dense = np.zeros((60, 120))
    for i, j, v in rows:
        dense[i, j] += v
    present = np.zeros((60, 120))
    for i, j, _ in rows:
        present[i, j] = 1
    want = dense.T @ dense
    pairs = present.T @ present
    for mode in (False, True):
        got = cells(M.gram_matrix(e, dense=mode), "value")
        assert set(got) == {(a, b) for a, b in zip(*np.nonzero(pairs))}
        assert all(math.isclose(v, want[a, b], abs_tol=1e-9) for (a, b), v in got.items())
