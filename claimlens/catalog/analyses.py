"""Analyses of curated claims and charges: episodes, trends, forecasts, cost drivers, patient risk, billing checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.catalog import sql_fragments as S
from claimlens.catalog.inputs import curated, roster, transactions_raw
from claimlens.operators import billing, trends
from claimlens.operators import cost_drivers as drivers
from claimlens.operators import episodes as E
from claimlens.operators import kpis as K
from claimlens.operators import patient_risk as risk


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's episodes of care, cut at pauses of more than 30 days."""
    return E.care_episodes(curated(spark, folder))


def provider_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's monthly spend, its change, and whether it doubled at once."""
    return trends.provider_month_trend(curated(spark, folder))


def incurred_cost_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """What each service month will have cost once all its lines are in."""
    return trends.incurred_cost_estimate(transactions_raw(spark, folder))


def cost_driver_regression(spark: SparkSession, folder: str) -> DataFrame:
    """What each speciality and diagnosis adds to the cost of a claim."""
    return drivers.cost_driver_regression(curated(spark, folder), roster(spark, folder))


def high_cost_patient_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each known patient is to have a high-cost claim in the latest year."""
    return risk.high_cost_patient_risk(curated(spark, folder, materialize=True))


def provider_cost_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider's spend against the usual cost of the diagnoses it treats."""
    return K.provider_cost_index(curated(spark, folder))


def double_billed_services(spark: SparkSession, folder: str) -> DataFrame:
    """Services that more than one claim charges for the same patient and day."""
    return billing.double_billed_services(transactions_raw(spark, folder))


def overpriced_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges above ten times the median unit price of their procedure."""
    return billing.overpriced_charges(transactions_raw(spark, folder))


# DuckDB statements of the results above, over the raw tables.

CARE_EPISODES_SQL = f"""WITH c AS (SELECT patient_id, provider_id, service_date, cost FROM ({S.CURATED})
  WHERE patient_id IS NOT NULL AND service_date IS NOT NULL),
s AS (SELECT *, CASE WHEN epoch_us(service_date) - epoch_us(lag(service_date) OVER w) <= 30 * 86400000000 THEN 0 ELSE 1 END AS starts
  FROM c WINDOW w AS (PARTITION BY patient_id ORDER BY service_date)),
e AS (SELECT *, sum(starts) OVER (PARTITION BY patient_id ORDER BY service_date RANGE UNBOUNDED PRECEDING)::BIGINT AS episode FROM s)
SELECT patient_id, episode, min(service_date) AS started, max(service_date) AS ended, count(*)::BIGINT AS claim_count,
  count(DISTINCT provider_id)::BIGINT AS provider_count, coalesce(sum(cost) FILTER (WHERE NOT isnan(cost)), 0.0) AS total_cost
FROM e GROUP BY patient_id, episode"""

PROVIDER_MONTH_TREND_SQL = f"""WITH c AS (SELECT provider_id, cost, date_trunc('month', timezone('UTC', service_date)) AS m
  FROM ({S.CURATED}) WHERE service_date IS NOT NULL),
span AS (SELECT provider_id, unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM c GROUP BY provider_id),
t AS (SELECT span.provider_id, span.m, count(c.m)::BIGINT AS claim_count, coalesce(sum(c.cost) FILTER (WHERE NOT isnan(c.cost)), 0.0) AS total_cost
  FROM span LEFT JOIN c ON span.m = c.m AND span.provider_id IS NOT DISTINCT FROM c.provider_id GROUP BY span.provider_id, span.m),
p AS (SELECT *, lag(total_cost) OVER (PARTITION BY provider_id ORDER BY m) AS previous_cost FROM t)
SELECT provider_id, strftime(m, '%Y-%m') AS service_month, claim_count, total_cost, previous_cost, total_cost - previous_cost AS change,
  CASE WHEN previous_cost IS NOT NULL THEN total_cost > 2.0::DOUBLE * greatest(previous_cost, 0.0) END AS is_sudden FROM p"""

INCURRED_COST_ESTIMATE_SQL = f"""WITH l AS (SELECT {S.AMOUNT} AS amount,
    12 * year(timezone('UTC', FROMDATE)) + month(timezone('UTC', FROMDATE)) - 1 AS s,
    12 * year(timezone('UTC', LOADED_AT)) + month(timezone('UTC', LOADED_AT)) - 1 AS r FROM claim_transactions),
t AS (SELECT s, greatest(r - s, 0) AS lag, sum(amount) AS amount FROM l WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL),
m AS (SELECT s, (SELECT max(s) FROM t) - s AS age, sum(amount) AS actual FROM t GROUP BY s),
c AS (SELECT m.s, m.age, k.k, coalesce((SELECT sum(amount) FROM t WHERE t.s = m.s AND t.lag <= k.k), 0.0) AS known
  FROM m, range(1 + (SELECT max(age) FROM m)) k(k)),
f AS (SELECT a.k, CASE WHEN sum(a.known) = 0 THEN 1.0::DOUBLE ELSE sum(b.known) / sum(a.known) END AS f
  FROM c a JOIN c b ON a.s = b.s AND b.k = a.k + 1 WHERE a.age > a.k GROUP BY a.k)
SELECT format('{{:04d}}-{{:02d}}', m.s // 12, m.s % 12 + 1) AS service_month, c.known AS received,
  c.known * coalesce((SELECT product(f.f) FROM f WHERE f.k >= m.age), 1.0) AS estimated, m.actual
FROM m JOIN c ON c.s = m.s AND c.k = m.age"""

PROVIDER_COST_INDEX_SQL = f"""WITH c AS (SELECT *, avg(cost) OVER (PARTITION BY diagnosis_code) AS usual FROM ({S.CURATED}) WHERE NOT isnan(cost))
SELECT provider_id, count(*)::BIGINT AS claim_count, sum(cost) AS actual_cost, sum(usual) AS expected_cost,
  sum(cost) / nullif(sum(usual), 0.0) AS cost_index FROM c GROUP BY provider_id"""

_CHARGES = f"""SELECT DISTINCT ON (ID) ID, CLAIMID, PATIENTID, PROCEDURECODE, UNITS, timezone('UTC', FROMDATE)::DATE AS service_day, charged AS amount
FROM (SELECT *, {S.AMOUNT} AS charged FROM claim_transactions) WHERE TYPE = 'CHARGE' AND charged IS NOT NULL AND NOT isnan(charged)"""
DOUBLE_BILLED_SERVICES_SQL = f"""WITH c AS (SELECT PATIENTID, PROCEDURECODE, service_day, CLAIMID, count(*) AS n, sum(amount) AS total
  FROM ({_CHARGES}) WHERE CLAIMID IS NOT NULL AND PATIENTID IS NOT NULL AND PROCEDURECODE IS NOT NULL GROUP BY ALL)
SELECT PATIENTID, PROCEDURECODE, service_day, count(*)::BIGINT AS claim_count, sum(n)::BIGINT AS charge_count, sum(total) AS total_charged,
  max(total) AS highest_claim FROM c GROUP BY PATIENTID, PROCEDURECODE, service_day HAVING count(*) >= 2"""
OVERPRICED_CHARGES_SQL = f"""WITH c AS (SELECT *, amount / UNITS AS unit_price FROM ({_CHARGES})
  WHERE PROCEDURECODE IS NOT NULL AND UNITS > 0 AND amount > 0),
t AS (SELECT PROCEDURECODE, quantile_cont(unit_price, 0.5) AS typical_price FROM c GROUP BY PROCEDURECODE)
SELECT ID, CLAIMID, c.PROCEDURECODE, unit_price, typical_price, amount - typical_price * UNITS AS excess
FROM c JOIN t ON c.PROCEDURECODE = t.PROCEDURECODE WHERE unit_price > 10.0::DOUBLE * typical_price"""
