"""Every query that has a DuckDB statement of its result matches it, on two table sets.

``sf0.01`` is a regular sample; ``odd`` has NULLs, repeated rows and
repeated keys in every table.
"""

from __future__ import annotations

import os

import pytest

from claimlens.catalog import analyses, claims, distributions, matrices, quality, query_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

MODULES = (analyses, claims, distributions, matrices, quality)
SQL = query_sql()


def query_function(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    result = query_function(name)(spark, tables)
    got_cols, got = spark_rows(result)
    want_cols, want = duckdb_rows(tables, SQL[name])
    assert got_cols == want_cols
    assert_same_rows(got, want, context=f"{name}@{folder}")
