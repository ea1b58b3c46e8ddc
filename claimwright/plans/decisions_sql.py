"""DuckDB reference queries for testing the wide-table jobs, including their join fan-out."""

from claimwright.plans.reporting_sql import AVG_BILLED, CLAIM_DAY, percent_sql
from claimwright.plans.trusted_sql import code, latest_per_key_sql
from claimwright.schemas import CLAIMS

LOOKUP_STEP_CTES = f"""
step_0 AS (
  SELECT claim_id, patient_id, provider_id, {CLAIM_DAY} AS claim_date,
         coalesce({code("diagnosis_code")}, 'UNKNOWN') AS diagnosis_code,
         coalesce({code("procedure_code")}, 'UNKNOWN') AS procedure_code,
         greatest(coalesce(billed_amount, 0), 0) AS billed_amount
  FROM {latest_per_key_sql(CLAIMS, "claim_id")}
),
step_1 AS (
  SELECT step_0.*, coalesce(specialty, 'UNKNOWN') AS specialty,
         coalesce(location, 'UNKNOWN') AS location
  FROM step_0 LEFT JOIN providers USING (provider_id)
),
step_2 AS (
  SELECT step_1.*, coalesce(category, 'UNKNOWN') AS diagnosis_category,
         coalesce(severity, 'UNKNOWN') AS diagnosis_severity
  FROM step_1 LEFT JOIN diagnoses USING (diagnosis_code)
),
step_3 AS (
  SELECT step_2.*, coalesce(average_cost, 0) AS average_cost,
         coalesce(expected_cost, 0) AS expected_cost
  FROM step_2 LEFT JOIN procedure_costs USING (procedure_code)
)"""

WIDE_CLAIMS = f"""
WITH {LOOKUP_STEP_CTES},
ruled AS (
  SELECT *, (diagnosis_code = 'UNKNOWN')::INT AS r1, (procedure_code = 'UNKNOWN')::INT AS r2,
         (billed_amount = 0)::INT AS r3,
         (average_cost > 0 AND billed_amount > 2 * average_cost)::INT AS r4,
         3 * r1 + 3 * r2 + 2 * r3 + 2 * r4 AS points
  FROM step_3
)
SELECT claim_id, patient_id, provider_id, claim_date,
       (DATE '2026-07-01' - claim_date)::INT AS claim_age_days, diagnosis_code, procedure_code,
       billed_amount, average_cost, expected_cost, specialty, location, diagnosis_category,
       diagnosis_severity, r1 AS is_diagnosis_missing, r2 AS is_procedure_missing,
       (points >= 3)::INT AS denial_flag,
       (CASE points WHEN 0 THEN 0.05 WHEN 2 THEN 0.40 WHEN 3 THEN 0.65 WHEN 5 THEN 0.88
                    ELSE 0.95 END)::DOUBLE AS denial_probability,
       CASE WHEN points > 3 THEN 'HIGH' WHEN points > 0 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier,
       CASE 1 WHEN r1 THEN 'R01_MISSING_DIAGNOSIS' WHEN r2 THEN 'R02_MISSING_PROCEDURE'
              WHEN r3 THEN 'R03_MISSING_BILLED_AMOUNT' WHEN r4 THEN 'R04_EXTREME_OVERBILLING'
              ELSE 'NONE' END AS denial_reason_code
FROM ruled"""

WIDE_JOIN_AUDIT = f"WITH {LOOKUP_STEP_CTES}" + "\nUNION ALL".join(
    f"""
    SELECT {step} AS step, '{table}' AS lookup_table, rows_before, rows_after,
           rows_before <> rows_after AS fanned_out, rows_at_default
    FROM (SELECT (SELECT count(*) FROM step_{step - 1}) AS rows_before, count(*) AS rows_after,
                 count(*) FILTER ({default_predicate}) AS rows_at_default
          FROM step_{step})"""
    for step, table, default_predicate in [
        (1, "providers", "specialty = 'UNKNOWN'"),
        (2, "diagnoses", "diagnosis_category = 'UNKNOWN'"),
        (3, "procedure_costs", "average_cost = 0"),
    ]
)

WIDE_DECISION_REPORT = f"""
SELECT *,
       {percent_sql("sum(row_count * denial_flag) OVER ()", "sum(row_count) OVER ()", 2)}
         AS denial_rate,
       denial_rate NOT BETWEEN 20 AND 45 AS rate_warning
FROM (
  SELECT denial_flag, risk_tier, denial_reason_code, count(*) AS row_count,
         sum(is_diagnosis_missing)::BIGINT AS missing_diagnosis,
         sum(is_procedure_missing)::BIGINT AS missing_procedure, {AVG_BILLED}
  FROM ({WIDE_CLAIMS}) GROUP BY ALL
)"""

WIDE_LAYER_REPORT = f"""
SELECT count(*) AS total_rows, count(*) FILTER (denial_flag = 1) AS denied_rows,
       {percent_sql("denied_rows", "total_rows", 2)} AS denial_rate,
       count(DISTINCT [provider_id]) AS unique_providers,
       count(DISTINCT diagnosis_code) AS unique_diagnoses,
       count(DISTINCT procedure_code) AS unique_procedures,
       count(*) FILTER (is_diagnosis_missing = 1) AS unknown_diagnoses,
       count(*) FILTER (is_procedure_missing = 1) AS unknown_procedures, {AVG_BILLED}
FROM ({WIDE_CLAIMS})"""
