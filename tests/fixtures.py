"""Small hand-built inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LOADED = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

CLAIM_ROWS = [
    ("c1", "p1", "A", 101, "2024-01-05T10:00:00Z"),
    ("c2", "p1", "A", 102, "2024-01-06T10:00:00Z"),
    ("c2", "p1", "A", 103, "2024-01-07T10:00:00Z"),
    ("c3", "p2", "B", 101, "not-a-date"),
    ("c4", "p2", "B", 104, "2024-02-01T10:00:00Z"),
    ("c5", "p3", "B", None, "2024-02-02T10:00:00Z"),
    ("c6", "p3", None, 105, "2024-02-03T10:00:00Z"),
    ("c7", None, "C", 101, "2024-02-04T10:00:00Z"),
]

TRANSACTION_ROWS = [
    ("c1", "600.00"), ("c1", "400.00"), ("c2", "1500.50"), ("c2", None), ("c3", "200.00"),
    ("c3", "-50.00"), ("c3", "oops"), ("c5", None), ("c6", "50.00"), ("c6", "50.00"),
    ("c7", "0.00"), ("c9", "75.00"),
]


def raw_claims(spark: SparkSession, rows=CLAIM_ROWS) -> DataFrame:
    return spark.createDataFrame(
        [(*r, LOADED) for r in rows],
        "Id string, PATIENTID string, PROVIDERID string, DIAGNOSIS1 bigint, SERVICEDATE string, LOADED_AT timestamp",
    )


def raw_transactions(spark: SparkSession, rows=TRANSACTION_ROWS) -> DataFrame:
    return spark.createDataFrame(
        [(f"t{n}", c, "CHARGE", a, LOADED) for n, (c, a) in enumerate(rows)],
        "ID string, CLAIMID string, TYPE string, AMOUNT string, LOADED_AT timestamp",
    )


def entries(spark: SparkSession, grid, absent=None) -> DataFrame:
    """Coordinate entries of a dense grid; cells equal to ``absent`` are left out."""
    rows = [
        (i, j, float(v)) for i, line in enumerate(grid) for j, v in enumerate(line) if v is not absent
    ]
    return spark.createDataFrame(rows, "i bigint, j bigint, v double")


# 4x3 by 3x3 sample product, one absent cell each (None).
M = [[5, -3, -1], [3, -2, 4], [1, None, 6], [-4, 2, 7]]
N = [[5, -3, -1], [3, 8, -2], [9, 4, None]]
M_TIMES_N = [[7, -43, 1], [45, -9, 1], [59, 21, -1], [49, 56, 0]]

# 4x4 ratings, one absent entry per row and column; 27 x covariance.
RATINGS = [[5, 4, None, 1], [4, None, 2, 2], [None, 2, 5, 4], [1, 1, 4, None]]
COV_TIMES_27 = [[78, 53, -17, -22], [53, 42, -8, -25], [-17, -8, 42, 25], [-22, -25, 25, 42]]

# Dense design and targets with an exact fit.
X = [[1, 3, 2, 1.4], [1, 2, 1, 1.0], [1, 4, 3, 2.0], [1, 3, 1, 1.6]]
Y = [310.0, 220.0, 410.0, 300.0]
