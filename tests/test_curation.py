"""Curation, KPIs and report rules on a small hand-built claim set."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens.operators import curation as C
from claimlens.operators import kpis as K
from claimlens.sources.tables import MissingColumnError
from tests import fixtures as X


@pytest.fixture(scope="module")
def curated(spark):
    return C.curate_raw(X.raw_claims(spark), X.raw_transactions(spark)).cache()


def test_curation_prices_and_deduplicates(curated):
    got = {r["claim_id"]: (r["cost"], r["diagnosis_code"], r["provider_id"], r["patient_id"]) for r in curated.collect()}
    assert set(got) == {"c1", "c2", "c3", "c6", "c7"}
    assert got["c1"][0] == 1000.0
    assert got["c2"][:2] == (1500.5, 103)  # cost not doubled; latest service date wins
    assert got["c3"][0] == 150.0  # negative kept, bad text skipped
    assert got["c6"][0] == 100.0 and got["c6"][2] is None  # repeats both count; NULL provider
    assert got["c7"][0] == 0.0 and got["c7"][3] is None


def test_unparsable_service_date_is_null(curated):
    row = curated.where("claim_id = 'c3'").first()
    assert row["SERVICEDATE"] == "not-a-date" and row["service_date"] is None


def test_strict_threshold(curated):
    flags = {r["claim_id"]: r["is_high_cost"] for r in K.flag_high_cost(curated).collect()}
    assert flags == {"c1": False, "c2": True, "c3": False, "c6": False, "c7": False}


def test_provider_kpis_and_risk(curated):
    rows = {r["provider_id"]: r for r in K.with_risk_score(K.provider_kpis(curated)).collect()}
    assert (rows["A"]["claim_count"], rows["A"]["total_cost"], rows["A"]["avg_cost"], rows["A"]["max_cost"]) == (
        2, 2500.5, 1250.25, 1500.5,
    )
    assert math.isclose(rows["A"]["risk_score"], 1500.7)
    assert math.isclose(rows["B"]["risk_score"], 120.2)
    assert math.isclose(rows[None]["risk_score"], 80.2)
    assert math.isclose(rows["C"]["risk_score"], 0.2)


def test_report_rules_drop_null_keys(curated):
    providers = {r["provider_id"] for r in K.provider_summary(curated).collect()}
    assert None not in providers
    top = [(r["rank"], r["patient_id"], r["total_cost"]) for r in K.top_patients(K.patient_costs(curated)).collect()]
    assert top == [(1, "p1", 2500.5), (2, "p2", 150.0), (3, "p3", 100.0)]


def test_rankings_break_ties_by_key(spark):
    kpis = spark.createDataFrame(
        [("b", 1, 10.0, 10.0, 10.0), ("a", 1, 10.0, 10.0, 10.0), (None, 1, 10.0, 10.0, 10.0), ("c", 1, float("nan"), 1.0, 1.0)],
        "provider_id string, claim_count bigint, total_cost double, avg_cost double, max_cost double",
    )
    ranked = [(r["rank"], r["provider_id"]) for r in K.providers_by_cost(kpis).orderBy("rank").collect()]
    assert ranked == [(1, "c"), (2, "a"), (3, "b"), (4, None)]


def test_nan_amount_is_kept_and_flagged_but_skipped_by_report(spark):
    claims = X.raw_claims(spark, [("n1", "p1", "A", 1, "2024-01-01"), ("n2", "p1", "A", 1, "2024-01-01")])
    tx = X.raw_transactions(spark, [("n1", "NaN"), ("n1", "5"), ("n2", " 152E0 ")])
    curated = C.curate_raw(claims, tx)
    costs = {r["claim_id"]: r["cost"] for r in curated.collect()}
    assert math.isnan(costs["n1"]) and costs["n2"] == 152.0
    assert K.flag_high_cost(curated).where("claim_id = 'n1'").first()["is_high_cost"] is True
    summary = K.provider_summary(curated).first()
    assert (summary["claim_count"], summary["total_cost"]) == (1, 152.0)


def test_names_match_regardless_of_case_and_extras_pass_through(spark):
    raw = spark.createDataFrame(
        [("x1", "p", "A", 1, "2024-01-01", "extra")],
        "ID string, patientid string, PROVIDERID string, DIAGNOSIS1 bigint, SERVICEDATE string, SOURCE string",
    )
    out = C.standardize_claims(raw)
    assert out.columns[:5] == ["claim_id", "patient_id", "provider_id", "diagnosis_code", "SERVICEDATE"]
    assert "SOURCE" in out.columns


def test_missing_amount_column_fails_clearly(spark):
    tx = spark.createDataFrame([("c1",)], "CLAIMID string")
    with pytest.raises(MissingColumnError, match="AMOUNT"):
        C.transaction_amounts(tx)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05T10:00:00Z", 1704448800),
        ("2024-01-05 10:00:00", 1704448800),
        ("2024-01-05", 1704412800),
        ("2021-02-30T10:00:00Z", None),
        ("31/12/2020", None),
        ("TBD", None),
        (None, None),
    ],
)
def test_service_time_layouts(spark, text, expected):
    from claimlens.functions.parsing import parse_utc_time

    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(F.unix_seconds(parse_utc_time("s")).alias("t")).first()["t"] == expected


@pytest.mark.parametrize(
    "text,expected",
    [(" 12.50 ", 12.5), ("-8.33", -8.33), ("152E0", 152.0), ("+.5", 0.5), ("1,234.50", None), ("$40.00", None),
     ("12.00 USD", None), ("", None), ("N/A", None), (None, None), ("Infinity", None)],
)
def test_amount_text(spark, text, expected):
    from claimlens.functions.parsing import parse_decimal

    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_decimal("s").alias("v")).first()["v"] == expected


def test_cost_is_exact_whatever_the_summation_order(spark):
    # Six made-up amounts whose float sum depends on order but whose exact total is 1000.00.
    amounts = ["41.62", "32.07", "744.67", "303.16", "-134.90", "13.38"]
    claims = X.raw_claims(spark, [("e1", "p", "A", 1, "2024-01-01")])
    for order in (amounts, amounts[::-1], amounts[2:] + amounts[:2]):
        tx = X.raw_transactions(spark, [("e1", a) for a in order]).repartition(3)
        row = K.flag_high_cost(C.curate_raw(claims, tx)).first()
        assert row["cost"] == 1000.0 and row["is_high_cost"] is False


def test_amounts_finer_than_ten_thousandths_fall_back_to_float_sum(spark):
    claims = X.raw_claims(spark, [("f1", "p", "A", 1, "2024-01-01")])
    tx = X.raw_transactions(spark, [("f1", "0.00001"), ("f1", "1.5"), ("f1", "1e400")])
    assert C.curate_raw(claims, tx).first()["cost"] == float("inf")
    tx = X.raw_transactions(spark, [("f1", "0.00001"), ("f1", "1.5")])
    assert math.isclose(C.curate_raw(claims, tx).first()["cost"], 1.50001)
