"""The profiles of the raw tables restated in DuckDB SQL. Tests compare the jobs with these."""

from claimwright.plans.reporting_sql import percent_sql
from claimwright.schemas import CLAIMS, DATASETS

UNION = "\nUNION ALL\n"

TEXT_STATS_TEMPLATE = """
min({0}) AS min_text, max({0}) AS max_text,
NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number, NULL::DOUBLE AS mean_number"""
NUMERIC_STATS_TEMPLATE = "NULL, NULL, min({0}), max({0}), avg({0})"

COLUMN_PROFILES = UNION.join(
    f"""
    SELECT '{dataset.table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count({field.name}) AS missing_count,
           {(TEXT_STATS_TEMPLATE if field.dataType.typeName() == "string" else NUMERIC_STATS_TEMPLATE)}
    FROM {dataset.table}""".format(field.name)
    for dataset in DATASETS
    for field in dataset.schema
)

DUPLICATE_CLAIM_IDS = """
SELECT claim_id, count(*) AS duplicate_count FROM claims GROUP BY claim_id HAVING count(*) > 1"""

DUPLICATE_CLAIM_ROWS = """
SELECT *, count(claim_id) OVER (PARTITION BY claim_id) AS duplicate_count
FROM claims QUALIFY duplicate_count > 1"""

CLAIMS_OVERVIEW = f"""
SELECT count(*) AS total_rows, count(DISTINCT claim_id) AS unique_claims,
       count(DISTINCT provider_id) AS unique_providers,
       count(DISTINCT patient_id) AS unique_patients,
       {percent_sql("count(*) - count(claim_id)", "count(*)", 2)} AS claim_id_null_pct,
       {percent_sql("count(*) - count(patient_id)", "count(*)", 2)} AS patient_id_null_pct,
       {percent_sql("count(*) - count(provider_id)", "count(*)", 2)} AS provider_id_null_pct,
       {percent_sql("count(*) - count(billed_amount)", "count(*)", 2)} AS billed_amount_null_pct,
       count(*) FILTER (billed_amount < 0) AS negative_amounts,
       count(*) FILTER (billed_amount > 100000) AS extreme_amounts,
       (SELECT count(*) FROM ({DUPLICATE_CLAIM_IDS})) AS repeated_claim_ids
FROM claims"""

RAW_CLAIMS_AUDIT = f"""
SELECT count(*) AS total_claims, count(DISTINCT [provider_id]) AS unique_providers,
       count(DISTINCT [diagnosis_code]) AS unique_diagnoses,
       count(DISTINCT [procedure_code]) AS unique_procedures,
       count(*) - count(DISTINCT [claim_id]) AS duplicates,
       count(billed_amount) AS amount_count, avg(billed_amount) AS amount_mean,
       stddev_samp(billed_amount) AS amount_stddev,
       min(billed_amount) AS amount_min, max(billed_amount) AS amount_max,
       count(*) FILTER (coalesce(billed_amount, 0) <= 0) AS invalid_amounts,
       count(*) FILTER (billed_amount > 3 * (SELECT avg(billed_amount) FROM claims)) AS outliers,
       count(*) FILTER (denial_flag = 1) AS denied_claims,
       count(*) FILTER (denial_flag = 0) AS approved_claims,
       total_claims - denied_claims - approved_claims AS invalid_flags,
       {percent_sql("denied_claims", "total_claims", 2)} AS denial_rate,
       denial_rate NOT BETWEEN 5 AND 50 AS rate_warning
FROM claims"""

KEY_UNIQUENESS = UNION.join(f"""
    SELECT '{dataset.table}' AS table_name, '{dataset.key}' AS key_column, count(*) AS row_count,
           {len(dataset.columns) + 1} AS column_count, count(*) - count({dataset.key}) AS null_keys,
           count(DISTINCT {dataset.key}) AS distinct_keys,
           row_count - distinct_keys AS surplus_rows,
           count(*) - count(DISTINCT [{dataset.key}]) AS surplus_rows_null_as_key,
           count(DISTINCT upper(trim({dataset.key}, ' '))) AS distinct_clean_keys
    FROM {dataset.table}""" for dataset in DATASETS)

NULL_PROFILE = UNION.join(f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS null_count,
           {percent_sql("null_count", "count(*)", 2)} AS null_pct,
           CASE WHEN null_pct > 5 THEN 'HIGH' ELSE 'OK' END AS status,
           CASE WHEN null_pct < 5 THEN 'DROP' WHEN null_pct <= 15 THEN 'IMPUTE' ELSE 'ESCALATE' END
             AS strategy
    FROM claims""" for column in CLAIMS.columns)

BILLED_HISTOGRAM = """
WITH span AS (SELECT min(billed_amount) AS low, max(billed_amount) AS high FROM claims),
bins AS (
  SELECT bin::INT AS bin, low + (high - low) * (bin - 1) / 100 AS lower_edge,
         low + (high - low) * bin / 100 AS upper_edge, bin = 100 OR low = high AS is_last
  FROM (SELECT *, unnest(range(1, CASE WHEN low < high THEN 101 WHEN low = high THEN 2 END)) AS bin
        FROM span)
)
SELECT bin, lower_edge, upper_edge, count(billed_amount) AS claim_count
FROM bins
LEFT JOIN claims ON billed_amount >= lower_edge AND (billed_amount < upper_edge OR is_last)
GROUP BY ALL"""

CODE_FORMAT_AUDIT = UNION.join(
    f"""
    SELECT '{column}' AS column_name, count(*) FILTER (lowercase) AS lowercase_count,
           count(*) FILTER (padded) AS padded_count, count(*) - count({column}) AS null_count,
           lowercase_count + padded_count AS total_issues,
           count(*) FILTER (lowercase OR padded) AS offending_rows
    FROM (SELECT {column}, regexp_matches({column}, '[a-z]') AS lowercase,
                 {column} <> trim({column}, ' ') AS padded FROM claims)"""
    for column in ("diagnosis_code", "procedure_code")
)

JOIN_COVERAGE = UNION.join(f"""
    SELECT '{dataset.key}' AS key_column, *,
           {percent_sql("distinct_keys - unmatched_keys", "distinct_keys", 2)} AS match_pct
    FROM (
      SELECT (SELECT count(DISTINCT [{dataset.key}]) FROM claims) AS distinct_keys,
             count(*) AS unmatched_keys
      FROM (SELECT {dataset.key} FROM claims EXCEPT SELECT {dataset.key} FROM {dataset.table})
    )""" for dataset in DATASETS[1:])

UNMATCHED_KEYS = UNION.join(f"""
    SELECT '{dataset.key}' AS key_column, {dataset.key} AS key_value, count(*) AS row_count
    FROM claims ANTI JOIN {dataset.table} AS listed
      ON claims.{dataset.key} IS NOT DISTINCT FROM listed.{dataset.key}
    GROUP BY {dataset.key}""" for dataset in DATASETS[1:])
