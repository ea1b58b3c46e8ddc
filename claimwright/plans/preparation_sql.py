"""Window-based DuckDB reference queries for the label and feature jobs, used in tests."""

from claimwright.plans.reporting_sql import percent_sql, round_sql
from claimwright.plans.trusted_sql import (
    CLEAN_CLAIMS,
    CLEAN_COSTS,
    CLEAN_DIAGNOSES,
    CLEAN_PROVIDERS,
)

PREPARATION_CTES = f"""
WITH scored AS (
  SELECT *,
         if(expected_cost > 0, {round_sql("billed_amount / expected_cost", 4)}, NULL) AS ratio,
         CASE WHEN ratio > 2 THEN 4 WHEN ratio > 1.5 THEN 2 ELSE 0 END AS billing_points,
         pre_risk_score + billing_points AS final_risk_score,
         CASE WHEN final_risk_score = 0 THEN 'None' WHEN final_risk_score <= 2 THEN 'Low'
              WHEN final_risk_score <= 4 THEN 'Medium' WHEN final_risk_score <= 6 THEN 'High'
              ELSE 'Critical' END AS risk_tier,
         (final_risk_score < 5)::INT AS rule_flag,
         ('0x' || md5(concat_ws(':', '42:noise', claim_id))[:13])::BIGINT / 16 ** 13 AS draw
  FROM ({CLEAN_CLAIMS}) LEFT JOIN ({CLEAN_COSTS}) USING (procedure_code)
),
base AS (
  SELECT claim_id, patient_id, provider_id, diagnosis_code, procedure_code, billed_amount,
         is_billed_missing, claim_date,
         CASE WHEN draw < 0.02 THEN 1 - rule_flag ELSE rule_flag END AS denial_flag,
         specialty AS provider_specialty, category AS diag_category, severity AS diag_severity,
         average_cost, expected_cost, region AS proc_region, rule_flag, ratio
  FROM scored
  LEFT JOIN ({CLEAN_PROVIDERS}) USING (provider_id)
  LEFT JOIN ({CLEAN_DIAGNOSES}) USING (diagnosis_code)
)"""


def label_encode_sql(column: str, default: int) -> str:
    rank_expr = f"dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1"
    return f"(CASE WHEN {column} IS NULL THEN {default} ELSE {rank_expr} END)::INT AS {column}_enc"


FINAL_RISK_SCORES = f"""{PREPARATION_CTES}
SELECT claim_id, billed_amount, expected_cost, ratio AS billing_ratio, pre_risk_score,
       billing_points, final_risk_score, risk_tier, rule_flag
FROM scored"""

RISK_SCORE_DISTRIBUTION = f"""{PREPARATION_CTES}
SELECT *, count(*) AS claim_count, {percent_sql("count(*)", "(SELECT count(*) FROM scored)", 1)} AS pct
FROM (
  SELECT 'pre' AS stage, pre_risk_score AS score, NULL AS risk_tier FROM scored
  UNION ALL SELECT 'final', final_risk_score, risk_tier FROM scored
) GROUP BY stage, score, risk_tier"""

LABELLED_CLAIMS = f"""{PREPARATION_CTES}
SELECT claim_id, patient_id, provider_id, diagnosis_code, procedure_code, billed_amount,
       is_billed_missing, claim_date, denial_flag
FROM base"""

CLAIM_BASE = f"{PREPARATION_CTES} SELECT * EXCLUDE (rule_flag, ratio) FROM base"

CLAIM_FEATURES = f"""{PREPARATION_CTES}
SELECT * FROM (
  SELECT claim_id, CASE WHEN expected_cost > 0 THEN ratio ELSE 1 END AS billing_ratio,
         CASE WHEN expected_cost > 0 THEN billed_amount - expected_cost ELSE 0 END AS cost_diff,
         (billing_ratio > 1.5)::INT AS high_cost_flag,
         (count(claim_id) OVER (PARTITION BY provider_id))::INT AS provider_claim_count,
         {label_encode_sql("provider_specialty", 0)},
         CASE diag_severity WHEN 'Mild' THEN 1 WHEN 'Severe' THEN 3 ELSE 2 END AS severity_score,
         (count(claim_id) OVER (PARTITION BY diagnosis_code))::INT AS diag_claim_count,
         {label_encode_sql("diag_category", 0)},
         is_billed_missing::INT AS is_billed_missing,
         (procedure_code = 'UNKNOWN')::INT AS is_proc_missing,
         (diagnosis_code = 'UNKNOWN')::INT AS is_diag_missing,
         (max(claim_date) OVER () - claim_date)::INT AS claim_age_days, denial_flag
  FROM base
) WHERE COLUMNS(* EXCLUDE (claim_id)) IS NOT NULL"""

PROVIDER_RISK_FEATURES = f"""{PREPARATION_CTES}
SELECT claim_id, provider_id, (count(claim_id) OVER provider)::INT AS provider_claim_count,
       {round_sql("avg(1 - rule_flag) OVER provider", 4)} AS provider_denial_rate,
       {round_sql("avg(billed_amount::DECIMAL(38, 2)) OVER provider", 4)} AS provider_avg_billed,
       {round_sql("provider_claim_count * provider_denial_rate", 4)} AS provider_risk_score,
       is_billed_missing::INT + (procedure_code = 'UNKNOWN')::INT
         + (diagnosis_code = 'UNKNOWN')::INT AS missing_flag_count,
       month(claim_date)::INT AS claim_month, {label_encode_sql("proc_region", -1)}
FROM base WINDOW provider AS (PARTITION BY provider_id)"""

CATEGORY_CODES = f"""{PREPARATION_CTES}
SELECT attribute, category_value,
       (row_number() OVER (PARTITION BY attribute ORDER BY category_value) - 1)::INT AS code,
       count(*) AS claim_count
FROM (SELECT unnest(['provider_specialty', 'diag_category', 'proc_region']) AS attribute,
             unnest([provider_specialty, diag_category, proc_region]) AS category_value
      FROM base)
WHERE category_value IS NOT NULL GROUP BY attribute, category_value"""
