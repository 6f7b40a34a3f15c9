"""Order-insensitive comparison of Spark results with DuckDB results or literal rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "claim_records", "claim_transactions", "provider_roster", "left_entries", "right_entries",
    "rating_entries", "design_entries", "target_values", "matrix_lines",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    # Positional names: results may hold columns that differ only in case.
    plain = df.toDF(*[f"c{n}" for n in range(len(df.columns))])
    cols = []
    for n, f in enumerate(df.schema.fields):
        c = F.col(f"c{n}")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        cols.append(c)
    rows = [tuple(_norm(v) for v in r) for r in plain.select(*cols).collect()]
    return df.columns, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_tol=1e-6, context="") -> None:
    assert len(actual) == len(expected), f"{context}: {len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for n, (x, y) in enumerate(zip(a_sorted, e_sorted)):
        ok = len(x) == len(y) and all(same_value(p, q, rel, abs_tol) for p, q in zip(x, y))
        assert ok, f"{context}: row {n} differs:\n  got      {x}\n  expected {y}"
