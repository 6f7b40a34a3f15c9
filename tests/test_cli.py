"""Command-line jobs, file to file, over CSV and text inputs the test writes (made-up rows)."""

from __future__ import annotations

import math
import os
import uuid

import numpy as np
import pytest

from claimlens.plans.cli import run
from tests import fixtures as X


@pytest.fixture()
def folder(work_dir):
    path = os.path.join(work_dir, f"cli-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def grid_lines(grid):
    return [f"{i},{j},{v}" for i, row in enumerate(grid) for j, v in enumerate(row) if v is not None]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_claims_jobs_from_csv(spark, folder, ansi):
    claims = write(
        os.path.join(folder, "claims.csv"),
        ["Id,PATIENTID,PROVIDERID,DIAGNOSIS1,SERVICEDATE"]
        + [",".join("" if v is None else str(v) for v in row) for row in X.CLAIM_ROWS],
    )
    tx = write(
        os.path.join(folder, "transactions.csv"),
        ["CLAIMID,AMOUNT"] + [f"{c},{'' if a is None else a}" for c, a in X.TRANSACTION_ROWS],
    )
    run(spark, ["top-risk", claims, tx])
    run(spark, ["curate", claims, tx, f"{folder}/curated"])
    curated = {r["claim_id"]: r["cost"] for r in spark.read.parquet(f"{folder}/curated").collect()}
    assert curated == {"c1": 1000.0, "c2": 1500.5, "c3": 150.0, "c6": 100.0, "c7": 0.0}
    run(spark, ["cost-kpi", f"{folder}/curated", f"{folder}/kpi"])
    kpis = {r["provider_id"]: r["rank"] for r in spark.read.parquet(f"{folder}/kpi/provider_kpis").collect()}
    assert kpis == {"A": 1, "B": 2, None: 3, "C": 4}
    run(spark, ["report", f"{folder}/curated", f"{folder}/kpi", f"{folder}/report"])
    report = spark.read.parquet(f"{folder}/report")
    assert report.where("section = 'summary' and metric = 'count'").first()["value"] == 5.0


def test_matrix_jobs_from_text(spark, folder, ansi):
    a = write(os.path.join(folder, "M.txt"), grid_lines(X.M))
    b = write(os.path.join(folder, "N.txt"), grid_lines(X.N))
    run(spark, ["--text", "multiply", a, b, f"{folder}/product"])
    lines = sorted(r["value"] for r in spark.read.text(f"{folder}/product").collect())
    assert len(lines) == 12 and "((3,2),0.0)" in lines and "((0,1),-43.0)" in lines
    ratings = write(os.path.join(folder, "ratings.txt"), grid_lines(X.RATINGS))
    run(spark, ["--text", "covariance", "4", ratings, f"{folder}/cov"])
    cells = {}
    for r in spark.read.text(f"{folder}/cov").collect():
        i, j, v = r["value"].strip("()").split(",")
        cells[(int(i), int(j))] = float(v)
    assert math.isclose(cells[(0, 1)], 53 / 27)


def test_bad_text_line_fails_the_job(spark, folder):
    a = write(os.path.join(folder, "bad.txt"), ["0,0,1.0", "0,x,2.0"])
    with pytest.raises(Exception, match="bad coordinate line"):
        run(spark, ["--text", "multiply", a, a, f"{folder}/never"])


def test_regression_from_headerless_csv(spark, folder, ansi):
    x = write(os.path.join(folder, "X.csv"), grid_lines(X.X))
    y = write(os.path.join(folder, "y.csv"), [f"{i},{v}" for i, v in enumerate(X.Y)] + ["9,oops"])
    run(spark, ["--csv", "regression", "4", x, y, f"{folder}/theta"])
    theta = sorted((int(r["value"].split(",")[0]), float(r["value"].split(",")[1])) for r in spark.read.text(f"{folder}/theta").collect())
    assert np.allclose([t for _, t in theta], [50, 50, 20, 50], atol=1e-6)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_curation_is_independent_of_ansi_mode(spark, ansi):
    from claimlens.operators.curation import curate_raw

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = {r["claim_id"]: r["cost"] for r in curate_raw(X.raw_claims(spark), X.raw_transactions(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == {"c1": 1000.0, "c2": 1500.5, "c3": 150.0, "c6": 100.0, "c7": 0.0}
