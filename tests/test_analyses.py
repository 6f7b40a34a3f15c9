"""Episodes, trends, forecasts, cost drivers, patient risk and billing checks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from claimlens.catalog import analyses
from claimlens.operators.billing import double_billed_services, overpriced_charges
from claimlens.operators.components import principal_components
from claimlens.operators.cost_drivers import cost_driver_regression
from claimlens.operators.episodes import care_episodes
from claimlens.operators.kpis import provider_cost_index
from claimlens.operators.matrices import covariance_matrix
from claimlens.operators.patient_risk import high_cost_patient_risk
from claimlens.operators.trends import incurred_cost_estimate, provider_month_trend
from tests.fixtures import entries

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, tzinfo=UTC)

CURATED = "claim_id string, patient_id string, provider_id string, diagnosis_code bigint, DIAGNOSIS2 bigint, service_date timestamp, cost double"


def claims(spark, rows):
    """Curated claims from (patient, provider, diagnosis, second diagnosis, time, cost)."""
    return spark.createDataFrame([(f"c{n}", *row) for n, row in enumerate(rows)], CURATED)


def at(day: float) -> dt.datetime:
    return START + day * DAY


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_episodes_end_at_pauses_longer_than_the_gap(spark):
    table = claims(spark, [
        ("p", "A", 1, None, at(0), 10.0), ("p", "B", 1, None, at(0), 5.0), ("p", "A", 1, None, at(10), math.nan),
        ("p", None, 1, None, at(20) + dt.timedelta(microseconds=1), 1.0),  # just beyond 10 days
        ("p", "A", 1, None, at(95), -2.5), ("q", None, 1, None, at(3), math.nan),
        (None, "A", 1, None, at(3), 9.0), ("q", "A", 1, None, None, 9.0),
    ])
    got = [(r["patient_id"], r["episode"], r["claim_count"], r["provider_count"], r["total_cost"]) for r in care_episodes(table, 10).collect()]
    assert sorted(got) == [("p", 1, 3, 2, 15.0), ("p", 2, 1, 0, 1.0), ("p", 3, 1, 1, -2.5), ("q", 1, 1, 0, 0.0)]


@pytest.mark.parametrize("gap", [0, 0.5, 3, 400])
def test_episodes_equal_a_plain_loop(spark, gap):
    rng = random.Random(gap)
    made = [(rng.choice("hhhhab"), rng.choice("XYZ"), 1, None, at(rng.randrange(0, 1200) / 2), float(rng.randrange(50))) for _ in range(400)]
    want = []
    for patient in "hab":
        own = sorted((t, provider, cost) for p, provider, _, _, t, cost in made if p == patient)
        runs = [[own[0]]]
        for before, now in zip(own, own[1:]):
            if now[0] - before[0] > gap * DAY:
                runs.append([])
            runs[-1].append(now)
        want += [(patient, n + 1, r[0][0].timestamp(), r[-1][0].timestamp(), len(r), len({x[1] for x in r}), sum(x[2] for x in r)) for n, r in enumerate(runs)]
    got = care_episodes(claims(spark, made), gap).selectExpr(
        "patient_id", "episode", "unix_micros(started) / 1e6", "unix_micros(ended) / 1e6", "claim_count", "provider_count", "total_cost"
    )
    assert rows_of(got) == sorted(want, key=repr)


def test_trend_fills_empty_months(spark):
    month = {m: dt.datetime(2023 + m // 12, m % 12 + 1, 1, tzinfo=UTC) for m in range(24)}
    late = month[1] - dt.timedelta(seconds=1)  # still January
    table = claims(spark, [
        ("p", "A", 1, None, month[0], 10.0), ("p", "A", 1, None, late, 5.0), ("p", "A", 1, None, month[3], 40.0),
        ("p", "A", 1, None, month[4], 80.0), ("p", "A", 1, None, month[5], 161.0), ("p", None, 1, None, month[11], math.nan),
        ("p", None, 1, None, month[12], -5.0), ("p", None, 1, None, month[13], 0.5), ("p", "B", 1, None, None, 3.0),
    ])
    assert rows_of(provider_month_trend(table)) == sorted([
        ("A", "2023-01", 2, 15.0, None, None, None), ("A", "2023-02", 0, 0.0, 15.0, -15.0, False), ("A", "2023-03", 0, 0.0, 0.0, 0.0, False),
        ("A", "2023-04", 1, 40.0, 0.0, 40.0, True), ("A", "2023-05", 1, 80.0, 40.0, 40.0, False), ("A", "2023-06", 1, 161.0, 80.0, 81.0, True),
        (None, "2023-12", 1, 0.0, None, None, None), (None, "2024-01", 1, -5.0, 0.0, -5.0, False), (None, "2024-02", 1, 0.5, -5.0, 5.5, True),
    ], key=repr)


TRANSACTIONS = "ID string, CLAIMID string, PATIENTID string, TYPE string, AMOUNT string, FROMDATE timestamp, PROCEDURECODE bigint, UNITS int, LOADED_AT timestamp"


def charge(number, claim, amount, served=START, loaded=START, patient="p", procedure=7, units=1, kind="CHARGE"):
    return f"t{number}", claim, patient, kind, amount, served, procedure, units, loaded


def test_incurred_costs_grow_by_chained_factors(spark):
    jan, feb, mar, apr = (dt.datetime(2024, m, 15, tzinfo=UTC) for m in (1, 2, 3, 4))
    lines = [
        charge(1, "a", "100", jan, jan), charge(2, "a", "50", jan, feb), charge(3, "a", "30", jan, mar), charge(4, "a", "7", jan, apr),
        charge(5, "b", "200", feb, feb), charge(6, "b", "40", feb, mar), charge(7, "c", "60", mar, mar),
        charge(8, "c", "9", mar, jan), charge(9, "c", "oops", mar, mar), charge(10, "c", "NaN", mar, mar), charge(11, "b", "11", feb, apr),
    ]
    got = {r[0]: r[1:] for r in incurred_cost_estimate(spark.createDataFrame(lines, TRANSACTIONS)).collect()}
    first, second = (150 + 240) / (100 + 200), 180 / 150  # growth to lag 1 and to lag 2
    want = {"2024-01": (180, 180, 187), "2024-02": (240, 240 * second, 251), "2024-03": (69, 69 * first * second, 69)}
    assert got.keys() == want.keys()
    for month, values in want.items():
        assert np.allclose(got[month], values, rtol=1e-12)


def test_incurred_costs_without_growth_to_measure(spark):
    jan, mar = dt.datetime(2024, 1, 15, tzinfo=UTC), dt.datetime(2024, 3, 15, tzinfo=UTC)
    lines = [charge(1, "a", "0.1", jan, jan), charge(2, "a", "0.2", jan, jan), charge(3, "a", "-0.3", jan, jan), charge(4, "b", "5", mar, mar)]
    got = [tuple(r) for r in incurred_cost_estimate(spark.createDataFrame(lines, TRANSACTIONS)).orderBy("service_month").collect()]
    assert got == [("2024-01", 0.0, 0.0, 0.0), ("2024-03", 5.0, 5.0, 5.0)]  # no row for February, every factor 1


def test_double_billing_counts_copies_once(spark):
    evening = START + dt.timedelta(hours=23, minutes=59)
    lines = [
        charge(1, "a", "10.10", START), charge(1, "a", "10.10", START), charge(2, "a", "5", evening), charge(3, "b", "12", evening),
        charge(4, "a", "1", START, procedure=8), charge(5, "b", "1", START + DAY, procedure=8), charge(6, "A", "1", START, patient="q"),
        charge(7, "a", "-1", START, patient="q"), charge(8, None, "1", START, patient="r"), charge(9, "c", "1", START, patient="r"),
        charge(10, "d", "99", START, kind="TRANSFER"), charge(11, "d", "x", START),
    ]
    got = rows_of(double_billed_services(spark.createDataFrame(lines, TRANSACTIONS)))
    assert got == [("p", 7, START.date(), 2, 3, 27.1, 15.1), ("q", 7, START.date(), 2, 2, 0.0, 1.0)]


def test_overpriced_charges_use_the_exact_median(spark):
    prices = ["1", "2", "4", "100"]
    lines = [charge(n, None, p) for n, p in enumerate(prices)] + [charge(3, None, "100")] * 5  # copies move no median
    lines += [charge(10, "a", "60", units=2), charge(11, "a", "0"), charge(12, "a", "900", units=0), charge(13, "a", "900", procedure=None)]
    # Unit prices 1, 2, 4, 30, 100: the median is 4.
    assert rows_of(overpriced_charges(spark.createDataFrame(lines, TRANSACTIONS))) == [("t3", None, 7, 100.0, 4.0, 96.0)]


def test_cost_index_compares_like_with_like(spark):
    table = claims(spark, [
        ("p", "A", 1, None, START, 10.0), ("p", "B", 1, None, START, 30.0), ("p", "B", None, None, START, 7.0), ("p", None, None, None, START, 1.0),
        ("p", "A", 2, None, START, math.nan), ("p", "C", 3, None, START, 0.0),
    ])
    assert rows_of(provider_cost_index(table)) == sorted(
        [("A", 1, 10.0, 20.0, 0.5), ("B", 2, 37.0, 24.0, 37 / 24), (None, 1, 1.0, 4.0, 0.25), ("C", 1, 0.0, 0.0, None)], key=repr
    )


ROSTER = "PROVIDERID string, SPECIALITY string"


@pytest.mark.parametrize("dense_features", [4000, 1])
def test_cost_drivers_are_the_least_squares_of_0_and_1_columns(spark, dense_features):
    rng = random.Random(4)
    made = []
    for _ in range(300):
        provider, first, second = rng.choice(["A", "B", "C", "X", None]), rng.choice([1, 2, 3, None]), rng.choice([1, 2, None, None])
        made.append((None, provider, first, second, START, round(rng.random() * 900, 2)))
    speciality = {"A": "heart", "B": "skin", "C": "heart"}
    names = sorted({"intercept", "speciality:heart", "speciality:skin", "diagnosis:1", "diagnosis:2", "diagnosis:3"})

    def has(row, name):
        return name in {"intercept", f"speciality:{speciality.get(row[1])}", f"diagnosis:{row[2]}", f"diagnosis:{row[3]}"}

    x = np.array([[float(has(row, name)) for name in names] for row in made])
    want = np.linalg.lstsq(x, np.array([row[5] for row in made]), rcond=None)[0]
    table = claims(spark, [*made, (None, "A", 9, None, START, math.nan)])
    got = cost_driver_regression(table, spark.createDataFrame(list(speciality.items()), ROSTER), dense_features).orderBy("feature").collect()
    assert [(r["feature"], r["claim_count"]) for r in got] == list(zip(names, x.sum(axis=0)))
    assert np.allclose([r["theta"] for r in got], want, atol=1e-6)


def test_principal_components_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    ratings = entries(spark, [[*row, row[0]] for row in rng.random((40, 4)).round(3).tolist()])  # the last column repeats the first
    cells = {(r["i"], r["j"]): r["v"] for r in covariance_matrix(ratings).collect()}
    matrix = np.array([[cells.get((i, j), 0.0) for j in range(5)] for i in range(5)])
    got = principal_components(ratings, 9).toPandas()
    assert len(got) == 25
    for c, part in got.groupby("component"):
        vector, variance = part.sort_values("j").loading.to_numpy(), part.variance.iloc[0]
        assert np.allclose(matrix @ vector, variance * vector, atol=1e-12) and math.isclose(vector @ vector, 1)
        assert vector[np.flatnonzero(np.abs(vector) > np.abs(vector).max() - 1e-6)[0]] > 0
        assert math.isclose(part.variance_share.iloc[0], variance / matrix.trace(), abs_tol=1e-12)
    assert got.groupby("component").variance.first().is_monotonic_decreasing
    assert principal_components(entries(spark, [[1.0, 2.0]])).count() == 0
    assert {r["variance_share"] for r in principal_components(entries(spark, [[1.0], [1.0]])).collect()} == {None}


def risk_of(made, spark):
    return {r["patient_id"]: (r["score"], r["had_high_cost"]) for r in high_cost_patient_risk(claims(spark, made)).collect()}


def test_patient_risk_learns_from_earlier_years_only(spark):
    rng = random.Random(8)
    made = []
    for patient in range(400):
        frail = patient % 4 == 0
        for year in range(2020, 2025):
            for _ in range(rng.randrange(1, 4)):
                high = rng.random() < (0.6 if frail else 0.03)
                made.append((f"p{patient}", "A", 1, None, dt.datetime(year, 5, 1, tzinfo=UTC), 3000.0 if high else 100.0))
    made.append(("new", "A", 1, None, dt.datetime(2024, 5, 1, tzinfo=UTC), 5.0))
    got = risk_of(made, spark)
    assert "new" not in got and len(got) == 400
    frail = [got[f"p{p}"][0] for p in range(0, 400, 4)]
    well = [score for patient, (score, _) in got.items() if int(patient[1:]) % 4]
    assert np.mean(frail) > 0.6 and np.mean(well) < 0.2
    assert abs(np.mean([s for s, _ in got.values()]) - np.mean([h for _, h in got.values()])) < 0.1
    changed = [(*row[:5], 9999.0 if row[4].year == 2024 else row[5]) for row in made]
    assert {p: s for p, (s, _) in risk_of(changed, spark).items()} == pytest.approx({p: s for p, (s, _) in got.items()}, abs=1e-12)


@pytest.mark.parametrize("years", [[], [2024], [2023, 2024]])
def test_patient_risk_with_little_history(spark, years):
    made = [("p", "A", 1, None, dt.datetime(year, 5, 1, tzinfo=UTC), 100.0) for year in years]
    got = risk_of(made, spark)
    assert got.keys() == ({"p"} if len(years) == 2 else set())
    assert all(0 <= score <= 1 for score, _ in got.values())


def test_cost_drivers_over_the_tables(spark, data_dir):
    got = analyses.cost_driver_regression(spark, os.path.join(data_dir, "odd")).toPandas().set_index("feature")
    curated = analyses.curated(spark, os.path.join(data_dir, "odd")).where("NOT isnan(cost)")
    assert got.claim_count["intercept"] == curated.count()
    assert np.isfinite(got.theta).all()
