"""Command-line jobs, file to file: ``python -m claimlens.plans.cli <job> ...``.

Jobs and their positional arguments:

* ``curate CLAIMS TRANSACTIONS OUT`` - curated claims as Parquet.
* ``top-risk CLAIMS TRANSACTIONS`` - prints the 15 highest composite risk scores.
* ``cost-kpi CURATED OUT`` - ``OUT/provider_kpis`` and ``OUT/flagged_claims``; shows ten flagged claims.
* ``report CURATED KPI_DIR OUT`` - the stacked cost report as Parquet.
* ``multiply A B OUT`` - product text lines ``((i,k),v)``; shows ten cells.
* ``load-coordinates FOLDER ENTRIES QUARANTINE`` - coordinate text files as an entry table; bad lines, named, in another.
* ``covariance N_ROWS RATINGS OUT`` - covariance text lines ``(i,j,v)``.
* ``regression N_FEATURES X Y OUT`` - headerless ``j,theta`` CSV.

Claim inputs ending in ``.csv`` (or a folder passed with ``--csv``) are read
as header CSV with declared types; others as Parquet. Matrix inputs may be
Parquet tables or ``i,j,v`` text files (``--text``), read strictly: a bad
line fails the job and is named. Regression inputs may be Parquet or
headerless CSV (``--csv``), where bad fields become NULL. Pass
``--conf spark.checkpoint.dir=...`` through spark-submit as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from claimlens.operators import kpis
from claimlens.operators.curation import curate_raw
from claimlens.operators.matrices import covariance_matrix, matrix_multiply
from claimlens.operators.regression import linear_regression
from claimlens.plans import claims_jobs as J
from claimlens.plans.matrix_jobs import covariance_text, load_coordinate_files_job, product_text
from claimlens.plans.report import cost_report
from claimlens.sources import tables as T
from claimlens.sources.coordinates import strict_entries
from claimlens.sources.sinks import write_csv, write_new_text, write_parquet


def _claims(spark, path, csv):
    if csv or path.endswith(".csv"):
        return T.read_claim_records_csv(spark, path)
    return T.read_claim_records(spark, path)


def _transactions(spark, path, csv):
    if csv or path.endswith(".csv"):
        return T.read_claim_transactions_csv(spark, path)
    return T.read_claim_transactions(spark, path)


def _entries(spark, path, text):
    if text:
        return strict_entries(T.read_text_lines(spark, path))
    return T.read_entries(spark, path)


def run(spark: SparkSession, argv: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="claimlens")
    parser.add_argument("--csv", action="store_true", help="claim or regression inputs are CSV")
    parser.add_argument("--text", action="store_true", help="matrix inputs are i,j,v text files")
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("curate")
    p.add_argument("claims"), p.add_argument("transactions"), p.add_argument("out")
    p = jobs.add_parser("top-risk")
    p.add_argument("claims"), p.add_argument("transactions")
    p.add_argument("--k", type=int, default=15)
    p = jobs.add_parser("cost-kpi")
    p.add_argument("curated"), p.add_argument("out")
    p.add_argument("--threshold", type=float, default=1000.0)
    p = jobs.add_parser("report")
    p.add_argument("curated"), p.add_argument("kpi_dir"), p.add_argument("out")
    p = jobs.add_parser("multiply")
    p.add_argument("a"), p.add_argument("b"), p.add_argument("out")
    p = jobs.add_parser("load-coordinates")
    p.add_argument("folder"), p.add_argument("entries"), p.add_argument("quarantine")
    p = jobs.add_parser("covariance")
    p.add_argument("n_rows", type=int), p.add_argument("ratings"), p.add_argument("out")
    p = jobs.add_parser("regression")
    p.add_argument("n_features", type=int), p.add_argument("x"), p.add_argument("y"), p.add_argument("out")
    args = parser.parse_args(argv)

    if args.job == "curate":
        curated = curate_raw(_claims(spark, args.claims, args.csv), _transactions(spark, args.transactions, args.csv))
        write_parquet(curated.select(*J.CURATED_COLUMNS), args.out)
    elif args.job == "top-risk":
        claims = _claims(spark, args.claims, args.csv)
        transactions = _transactions(spark, args.transactions, args.csv)
        scored = kpis.with_risk_score(kpis.provider_kpis(curate_raw(claims, transactions)))
        kpis.top_risk_providers(scored, args.k).show(args.k, truncate=False)
    elif args.job == "cost-kpi":
        J.cost_kpi_job(spark, args.curated, args.out, args.threshold)
    elif args.job == "report":
        read = spark.read.parquet
        report = cost_report(read(args.curated), read(f"{args.kpi_dir}/provider_kpis"), read(f"{args.kpi_dir}/flagged_claims"))
        write_parquet(report, args.out)
    elif args.job == "multiply":
        product = matrix_multiply(_entries(spark, args.a, args.text), _entries(spark, args.b, args.text))
        write_new_text(product_text(product), args.out)
        spark.read.text(args.out).show(10, truncate=False)
    elif args.job == "load-coordinates":
        load_coordinate_files_job(spark, args.folder, args.entries, args.quarantine)
    elif args.job == "covariance":
        cov = covariance_matrix(_entries(spark, args.ratings, args.text), args.n_rows)
        write_new_text(covariance_text(cov), args.out)
    elif args.job == "regression":
        if args.csv:
            x, y = T.read_entries_csv(spark, args.x), T.read_vector_csv(spark, args.y)
        else:
            x, y = T.read_entries(spark, args.x), T.read_vector(spark, args.y)
        theta = linear_regression(x, y, args.n_features)
        theta.show()
        write_csv(theta, args.out)


def main(argv: list[str] | None = None) -> None:
    import sys

    spark = SparkSession.builder.appName("claimlens").getOrCreate()
    try:
        run(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
