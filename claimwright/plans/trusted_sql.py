"""The trusted layer restated in DuckDB SQL, with windows. Tests compare the jobs with these."""

from claimwright.plans.reporting_sql import CLAIM_DAY, round_sql
from claimwright.schemas import CLAIMS, COSTS, DIAGNOSES, PROVIDERS, Dataset


def code(column: str) -> str:
    return f"upper(trim({column}, ' '))"


def title_case_sql(column: str) -> str:
    words = f"string_split(trim({column}, ' '), ' ')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' ')"
    )


def latest_per_key_sql(
    dataset: Dataset, key: str | None = None, source: str | None = None
) -> str:
    """SQL for the newest raw row per key, which by default is the cleaned first column."""
    order = ", ".join(
        f"{name} DESC NULLS LAST" for name in ["ingestion_time", *dataset.columns]
    )
    return f"""(
      SELECT * FROM {source or dataset.table}
      QUALIFY row_number() OVER (PARTITION BY {key or code(dataset.key)} ORDER BY {order}) = 1)"""


def impute_median_sql(column: str, group: str) -> str:
    median = f"quantile_disc({column}, 0.5)"
    return round_sql(
        f"coalesce({column}, {median} OVER (PARTITION BY {group}), {median} OVER ())", 2
    )


CLEAN_PROVIDERS = f"""
SELECT {code("provider_id")} AS provider_id, {title_case_sql("doctor_name")} AS doctor_name,
       coalesce({title_case_sql("specialty")}, 'Unknown') AS specialty,
       coalesce({title_case_sql("location")}, 'Unknown') AS location
FROM {latest_per_key_sql(PROVIDERS)}"""

CLEAN_DIAGNOSES = f"""
SELECT {code("diagnosis_code")} AS diagnosis_code,
       coalesce({title_case_sql("category")}, 'Unknown') AS category,
       CASE WHEN {code("severity")} IN ('MILD', 'LOW') THEN 'Mild'
            WHEN {code("severity")} IN ('MODERATE', 'MEDIUM') THEN 'Moderate'
            WHEN {code("severity")} IN ('SEVERE', 'HIGH', 'CRITICAL') THEN 'Severe'
            ELSE 'Unknown' END AS severity
FROM {latest_per_key_sql(DIAGNOSES)}"""

CLEAN_COSTS = f"""
SELECT {code("procedure_code")} AS procedure_code,
       {impute_median_sql("average_cost", "town")} AS average_cost,
       {impute_median_sql("expected_cost", "town")} AS expected_cost,
       coalesce(town, 'Unknown') AS region
FROM (SELECT *, {title_case_sql("region")} AS town FROM {latest_per_key_sql(COSTS)})"""

FLAGGED_CLAIMS = f"""
SELECT *, billed_amount IS NULL AS is_billed_missing, procedure_code IS NULL AS is_proc_missing,
       diagnosis_code IS NULL AS is_diag_missing, provider_id IS NULL AS is_provider_missing,
       claim_date IS NULL AS is_date_missing,
       is_billed_missing AND is_proc_missing AS is_both_missing,
       is_proc_missing AND is_provider_missing AS is_total_blackout
FROM (
  SELECT {", ".join(f"{code(name)} AS {name}" for name in CLAIMS.columns[:5])},
         CASE WHEN billed_amount >= 0 THEN billed_amount END AS billed_amount,
         {CLAIM_DAY} AS claim_date
  FROM {latest_per_key_sql(CLAIMS)}
)"""

CLEAN_CLAIMS = f"""
SELECT filled.*, location AS provider_location,
       CASE WHEN is_proc_missing THEN coalesce(location, 'Unknown') END AS recovered_region,
       3 * is_proc_missing::INT + 2 * is_billed_missing::INT + 2 * is_diag_missing::INT
         + 2 * is_provider_missing::INT + is_date_missing::INT + is_total_blackout::INT
         AS pre_risk_score
FROM (
  SELECT * REPLACE ({impute_median_sql("billed_amount", "procedure_code")} AS billed_amount,
                    coalesce(provider_id, 'UNKNOWN') AS provider_id,
                    coalesce(diagnosis_code, 'UNKNOWN') AS diagnosis_code,
                    coalesce(procedure_code, 'UNKNOWN') AS procedure_code)
  FROM ({FLAGGED_CLAIMS})
) AS filled LEFT JOIN ({CLEAN_PROVIDERS}) USING (provider_id)"""

IMPUTATION_SUMMARY = f"""
SELECT count(*) AS total_claims, count(*) FILTER (is_billed_missing) AS billed_imputed,
       count(*) FILTER (is_proc_missing) AS proc_unknown,
       count(*) FILTER (is_diag_missing) AS diag_unknown,
       count(*) FILTER (is_provider_missing) AS provider_unknown,
       count(*) FILTER (is_date_missing) AS date_missing,
       count(*) FILTER (is_both_missing) AS both_missing,
       count(*) FILTER (is_total_blackout) AS total_blackout,
       count(recovered_region) AS region_recovered
FROM ({CLEAN_CLAIMS})"""

PROCEDURE_KEY_OVERLAP = f"""
SELECT count(*) - count(real_code) AS unknown_claims, count(real_code) AS coded_claims,
       count(DISTINCT real_code) AS distinct_codes, count(DISTINCT procedure_code) AS matched_codes
FROM (SELECT nullif(procedure_code, 'UNKNOWN') AS real_code FROM ({FLAGGED_CLAIMS}))
LEFT JOIN ({CLEAN_COSTS}) ON real_code = procedure_code"""

CLEANING_RULES = (
    (CLAIMS, "negatives_nulled", "billed_amount < 0"),
    (PROVIDERS, "location_filled", "location IS NULL"),
    (PROVIDERS, "specialty_filled", "specialty IS NULL"),
    (DIAGNOSES, "category_filled", "category IS NULL"),
    (COSTS, "expected_cost_filled", "expected_cost IS NULL"),
    (COSTS, "average_cost_filled", "average_cost IS NULL"),
    (COSTS, "region_filled", "region IS NULL"),
)

CLEANING_AUDIT = "\nUNION ALL\n".join(
    [
        f"""
        SELECT '{dataset.table}' AS table_name,
               unnest(['rows_in', 'rows_out', 'duplicates_removed']) AS measure,
               unnest([rows_in, rows_out, rows_in - rows_out]) AS row_count
        FROM (SELECT count(*) AS rows_in, count(DISTINCT [{code(dataset.key)}]) AS rows_out
              FROM {dataset.table})"""
        for dataset in (CLAIMS, PROVIDERS, DIAGNOSES, COSTS)
    ]
    + [
        f"SELECT '{dataset.table}', '{measure}', count(*) FROM {latest_per_key_sql(dataset)} WHERE {condition}"
        for dataset, measure, condition in CLEANING_RULES
    ]
)
