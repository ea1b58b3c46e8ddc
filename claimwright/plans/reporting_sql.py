"""Row-level DuckDB reference queries for the raw reports, used by tests to validate the jobs."""

CLAIM_DAY = """
CASE WHEN regexp_full_match(claim_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND claim_date >= '0001'
     THEN try_cast(claim_date AS DATE) END"""

BILLED_SUM = "sum(billed_amount::DECIMAL(38, 8))"
BILLED_MEAN = f"({BILLED_SUM} / nullif(count(billed_amount), 0))"


def round_sql(expression: str, decimals: int) -> str:
    """Return SQL that rounds half away from zero on 15 significant decimal digits, not binary."""
    return f"round(printf('%.14e', ({expression})::DOUBLE)::DECIMAL(38, 18), {decimals})::DOUBLE"


def percent_sql(numerator: str, denominator: str, decimals: int) -> str:
    return round_sql(f"100.0 * ({numerator}) / nullif({denominator}, 0)", decimals)


AVG_BILLED = f"{round_sql(BILLED_MEAN, 2)} AS avg_billed"
TOTAL_BILLED = f"{round_sql(BILLED_SUM, 2)} AS total_billed"
UNBILLED = "count(*) - count(billed_amount)"

KPI_SUMMARY = f"""
SELECT count(*) AS total_claims, count(DISTINCT patient_id) AS unique_patients,
       count(DISTINCT provider_id) AS unique_providers,
       {round_sql(BILLED_SUM, 0)} AS total_billed, {round_sql(BILLED_MEAN, 0)} AS avg_billed_per_claim,
       {UNBILLED} AS missing_billed_count, {percent_sql(UNBILLED, "count(*)", 1)} AS missing_billed_pct,
       {percent_sql("count(billed_amount)", "count(*)", 1)} AS data_completeness_pct
FROM claims"""

CLAIMS_PER_PROVIDER = f"""
SELECT provider_id, doctor_name, specialty, location, count(claim_id) AS total_claims,
       {AVG_BILLED}, {TOTAL_BILLED}
FROM claims LEFT JOIN providers USING (provider_id) GROUP BY ALL"""

CLAIMS_PER_DIAGNOSIS = f"""
SELECT diagnosis_code, category, severity, count(claim_id) AS total_claims, {AVG_BILLED}
FROM claims LEFT JOIN diagnoses USING (diagnosis_code) GROUP BY ALL"""

CLAIMS_BY_SPECIALTY = f"""
SELECT specialty, count(claim_id) AS total_claims, {AVG_BILLED}, {TOTAL_BILLED},
       {UNBILLED} AS missing_amount_count
FROM claims LEFT JOIN providers USING (provider_id) GROUP BY ALL"""

CLAIMS_BY_REGION = f"""
SELECT region, count(claim_id) AS total_claims, {AVG_BILLED},
       {round_sql("avg(expected_cost)", 2)} AS avg_expected, {TOTAL_BILLED},
       {percent_sql("avg(billed_amount) - avg(expected_cost)", "avg(expected_cost)", 1)} AS gap_pct
FROM claims LEFT JOIN procedure_costs USING (procedure_code) GROUP BY ALL"""

CLAIMS_BY_CATEGORY = f"""
SELECT category, severity, count(claim_id) AS total_claims, {AVG_BILLED}
FROM claims JOIN diagnoses USING (diagnosis_code) WHERE category IS NOT NULL GROUP BY ALL"""

CLAIMS_BY_SEVERITY = f"""
SELECT severity, count(claim_id) AS total_claims, {AVG_BILLED}
FROM claims JOIN diagnoses USING (diagnosis_code) GROUP BY ALL"""

MONTHLY_TREND_WITH_GAPS = f"""
SELECT strftime({CLAIM_DAY}, '%Y-%m') AS claim_month, count(claim_id) AS total_claims,
       {UNBILLED} AS missing_amount_count, {round_sql(BILLED_SUM, 0)} AS total_billed
FROM claims WHERE {CLAIM_DAY} IS NOT NULL GROUP BY ALL"""

MONTHLY_TREND = (
    f"SELECT * EXCLUDE (missing_amount_count) FROM ({MONTHLY_TREND_WITH_GAPS})"
)

OVERPRICING_BY_SPECIALTY = f"""
SELECT specialty, count(claim_id) AS total_claims,
       {round_sql("avg(billed_amount / expected_cost)", 2)} AS avg_billing_ratio,
       count(*) FILTER (billed_amount > 1.5 * expected_cost) AS overpriced_count,
       {percent_sql("overpriced_count", "total_claims", 1)} AS overpriced_pct
FROM claims JOIN procedure_costs USING (procedure_code) LEFT JOIN providers USING (provider_id)
WHERE expected_cost > 0 GROUP BY specialty"""

RAW_RISK_DISTRIBUTION = """
SELECT risk[1] AS risk_level, risk[2] AS cause, count(claim_id) AS total_claims
FROM (
  SELECT claim_id,
         CASE WHEN billed_amount IS NULL THEN ['High', 'Missing Bill']
              WHEN billed_amount > 1.5 * expected_cost THEN ['High', 'Overpriced']
              WHEN provider_id IS NULL OR patient_id IS NULL THEN ['Medium', 'Missing Identity']
              ELSE ['Low', 'Normal'] END AS risk
  FROM claims LEFT JOIN procedure_costs USING (procedure_code)
) GROUP BY ALL"""

MISSING_BILLED_CLAIMS = """
SELECT claim_id, patient_id, provider_id, procedure_code, diagnosis_code, billed_amount,
       expected_cost, true AS is_billed_missing
FROM claims LEFT JOIN procedure_costs USING (procedure_code) WHERE billed_amount IS NULL"""

IMPUTATION_READINESS = f"""
SELECT count(*) AS total_missing_billed, count(expected_cost) AS can_impute_count,
       count(*) - count(expected_cost) AS cannot_impute_count,
       {percent_sql("count(expected_cost)", "count(*)", 1)} AS imputable_pct
FROM ({MISSING_BILLED_CLAIMS})"""

CLAIMS_WITH_PROVIDER = """
SELECT claim_id, patient_id, provider_id, doctor_name, specialty, location, billed_amount,
       claim_date
FROM claims LEFT JOIN providers USING (provider_id)"""

PRICE_CHECK = f"""
SELECT claim_id, procedure_code, billed_amount, expected_cost,
       {round_sql("billed_amount / expected_cost", 2)} AS billing_ratio,
       CASE WHEN billed_amount > 1.5 * expected_cost THEN 'OVERPRICED' ELSE 'NORMAL' END
         AS pricing_flag
FROM claims JOIN procedure_costs USING (procedure_code) WHERE expected_cost > 0"""

TOP_OVERPRICED_CLAIMS = f"""
SELECT (row_number() OVER (ORDER BY billing_ratio DESC NULLS LAST, claim_id NULLS LAST,
                           procedure_code, billed_amount NULLS LAST, expected_cost))::INT AS place,
       *
FROM ({PRICE_CHECK}) QUALIFY place <= 25"""

HIGH_COST_CLAIMS = f"""
WITH ranked AS (
  SELECT billed_amount, row_number() OVER (ORDER BY billed_amount) AS place, count(*) OVER () AS n
  FROM claims WHERE billed_amount IS NOT NULL
)
SELECT claim_id, patient_id, doctor_name, specialty, diagnosis_code,
       category AS diagnosis_category, severity AS diagnosis_severity, procedure_code,
       billed_amount, expected_cost,
       {round_sql("billed_amount / nullif(expected_cost, 0)", 2)} AS billing_ratio, claim_date
FROM claims
LEFT JOIN providers USING (provider_id)
LEFT JOIN diagnoses USING (diagnosis_code)
LEFT JOIN procedure_costs USING (procedure_code)
WHERE billed_amount >= (SELECT min(billed_amount) FROM ranked WHERE 10 * place >= 9 * n)"""

TOP_PROVIDERS = f"""
WITH totals AS (
  SELECT provider_id, count(*) AS total_claims, {AVG_BILLED},
         {round_sql("min(billed_amount)", 2)} AS min_billed,
         {round_sql("max(billed_amount)", 2)} AS max_billed
  FROM claims WHERE provider_id IS NOT NULL GROUP BY ALL
)
SELECT 'volume' AS ranking,
       (row_number() OVER (ORDER BY total_claims DESC, provider_id))::INT AS place, *
FROM totals QUALIFY place <= 20
UNION ALL
SELECT 'amount',
       (row_number() OVER (ORDER BY avg_billed DESC NULLS LAST, provider_id))::INT AS place, *
FROM totals QUALIFY place <= 15"""
