"""DuckDB SQL fragments shared by the statements of query results.

They restate the parsing rules of :mod:`claimlens.functions.parsing` in
DuckDB, so each statement stands on its own over the raw tables.
"""

# Trimmed AMOUNT text as a double: decimal text parses, 'NaN' is NaN, else NULL.
AMOUNT = r"""CASE
  WHEN regexp_replace(AMOUNT, '^\s+|\s+$', '', 'g') = 'NaN' THEN 'NaN'::DOUBLE
  WHEN regexp_full_match(regexp_replace(AMOUNT, '^\s+|\s+$', '', 'g'),
       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(regexp_replace(AMOUNT, '^\s+|\s+$', '', 'g') AS DOUBLE)
END"""

# SERVICEDATE in one of the three accepted layouts, as a UTC instant.
SERVICE_DATE = r"""timezone('UTC', CASE
  WHEN regexp_full_match(SERVICEDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN try_strptime(SERVICEDATE, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match(SERVICEDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(SERVICEDATE, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(SERVICEDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_strptime(SERVICEDATE, '%Y-%m-%d')
END)"""

STANDARD_CLAIMS = f"""SELECT Id AS claim_id, PATIENTID AS patient_id, PROVIDERID AS provider_id, PAYERID,
  DIAGNOSIS1 AS diagnosis_code, DIAGNOSIS2, SERVICEDATE, STATUS, NOTES, LOADED_AT,
  {SERVICE_DATE} AS service_date
FROM claim_records"""

# Per claim: exact sum of whole ten-thousandths when every amount is one, else a float sum.
CLAIM_COSTS = f"""SELECT claim_id,
  CASE WHEN count(amount) = 0 THEN NULL
       WHEN count(*) FILTER (WHERE isnan(amount)) > 0 THEN 'NaN'::DOUBLE
       WHEN count(units) = count(amount) THEN sum(units)::DOUBLE / 10000.0
       ELSE sum(amount) END AS cost
FROM (SELECT claim_id, amount,
        CASE WHEN abs(amount) < 9e11 AND round(amount * 10000) / 10000 = amount
             THEN CAST(round(amount * 10000) AS BIGINT) END AS units
      FROM (SELECT CLAIMID AS claim_id, {AMOUNT} AS amount FROM claim_transactions))
WHERE claim_id IS NOT NULL
GROUP BY claim_id"""

PREFERENCE = """service_date DESC NULLS LAST, LOADED_AT DESC NULLS LAST,
  patient_id ASC NULLS LAST, provider_id ASC NULLS LAST, PAYERID ASC NULLS LAST,
  diagnosis_code ASC NULLS LAST, DIAGNOSIS2 ASC NULLS LAST, SERVICEDATE ASC NULLS LAST,
  STATUS ASC NULLS LAST, NOTES ASC NULLS LAST"""

DEDUPED_CLAIMS = f"""SELECT * FROM ({STANDARD_CLAIMS}) s
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY {PREFERENCE}) = 1"""

CURATED = f"""SELECT d.*, c.cost
FROM ({DEDUPED_CLAIMS}) d JOIN ({CLAIM_COSTS}) c ON d.claim_id = c.claim_id
WHERE c.cost IS NOT NULL"""

PROVIDER_KPIS = f"""SELECT provider_id, count(*)::BIGINT AS claim_count, sum(cost) AS total_cost,
  avg(cost) AS avg_cost, max(cost) AS max_cost
FROM ({CURATED}) GROUP BY provider_id"""

RISK = "0.4::DOUBLE * avg_cost + 0.4::DOUBLE * total_cost + 0.2::DOUBLE * claim_count"

FLAGGED = f"SELECT *, cost > 1000.0::DOUBLE AS is_high_cost FROM ({CURATED})"

# Report rules: NaN costs are missing.
PROVIDER_SUMMARY = f"""SELECT provider_id, count(c)::BIGINT AS claim_count, coalesce(sum(c), 0.0) AS total_cost,
  avg(c) AS avg_cost, max(c) AS max_cost
FROM (SELECT provider_id, CASE WHEN NOT isnan(cost) THEN cost END AS c FROM ({CURATED}))
WHERE provider_id IS NOT NULL GROUP BY provider_id"""

PATIENT_COSTS = f"""SELECT patient_id, coalesce(sum(CASE WHEN NOT isnan(cost) THEN cost END), 0.0) AS total_cost
FROM ({CURATED}) WHERE patient_id IS NOT NULL GROUP BY patient_id"""


def histogram(values_sql: str, bins: int = 30) -> str:
    """Equal-width bin counts over the finite values ``x`` of ``values_sql``."""
    return f"""WITH v AS (SELECT x FROM ({values_sql}) WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
r AS (SELECT CASE WHEN count(*) = 0 THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN count(*) = 0 THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT t.k::INTEGER AS bin, t.k * ((hi - lo) / {bins}) + lo AS e0, (t.k + 1) * ((hi - lo) / {bins}) + lo AS e1
      FROM r, range({bins}) t(k))
SELECT bin, e0 AS lo, e1 AS hi,
  (SELECT count(*) FROM v WHERE x >= e0 AND (x < e1 OR bin = {bins - 1}))::BIGINT AS frequency
FROM b"""
