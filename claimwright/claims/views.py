"""Persistent catalog views for four of the reports.

The catalog stores views as SQL text, so these reimplement the matching functions in `reports` with
the same optimizations: pre-aggregating by key before joins, finding the percentile with log-scale
buckets, and salting skewed provider keys. A provider is salted only if it has more than 1/1024 of
all claims, which bounds the size of the broadcast table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.errors import MissingInputError
from claimwright.operators.shaping import alias_columns, union_with_label
from claimwright.sources.workspace import Workspace

CLAIMS_BY_SPECIALTY_SQL = """
WITH totals AS (
  SELECT provider_id, count(*) AS all_rows, count(claim_id) AS claims,
         count(billed_amount) AS amounts, sum(billed_amount)::decimal(28, 6) AS billed
  FROM {claims} GROUP BY provider_id
)
SELECT specialty,
       sum(claims) AS total_claims,
       round(try_divide(sum(billed), sum(amounts)), 2)::double AS avg_billed,
       round(sum(billed), 2)::double AS total_billed,
       sum(all_rows - amounts) AS missing_amount_count
FROM totals LEFT JOIN {providers} USING (provider_id)
GROUP BY specialty
"""

CLAIMS_BY_REGION_SQL = """
WITH totals AS (
  SELECT procedure_code, count(*) AS all_rows, count(claim_id) AS claims,
         count(billed_amount) AS amounts, sum(billed_amount)::decimal(28, 6) AS billed
  FROM {claims} GROUP BY procedure_code
),
regions AS (
  SELECT region, sum(claims) AS total_claims, sum(billed) AS billed,
         try_divide(sum(billed), sum(amounts)) AS mean_billed,
         try_divide(sum(expected_cost * all_rows)::decimal(28, 6),
                    sum(all_rows) FILTER (WHERE expected_cost IS NOT NULL)) AS mean_expected
  FROM totals LEFT JOIN {procedure_costs} USING (procedure_code)
  GROUP BY region
)
SELECT region, total_claims,
       round(mean_billed, 2)::double AS avg_billed,
       round(mean_expected, 2)::double AS avg_expected,
       round(billed, 2)::double AS total_billed,
       round(try_divide(100 * (mean_billed - mean_expected), mean_expected), 1)::double AS gap_pct
FROM regions
"""

HIGH_COST_CLAIMS_SQL = """
WITH amounts AS (
  SELECT billed_amount, floor(sign(billed_amount) * log1p(abs(billed_amount)) * 32) AS cell
  FROM {claims} WHERE billed_amount IS NOT NULL
),
cells AS (
  SELECT cell, count(*) AS size,
         ceil(0.9 * sum(count(*)) OVER ()) - sum(count(*)) OVER (ORDER BY cell) + count(*) AS place
  FROM amounts GROUP BY cell
),
target AS (SELECT struct(cell, place) AS spot FROM cells WHERE place BETWEEN 1 AND size),
inside AS (
  SELECT billed_amount, sum(count(*)) OVER (ORDER BY billed_amount) AS reached
  FROM amounts WHERE cell = (SELECT spot FROM target).cell GROUP BY billed_amount
),
costly AS (
  SELECT * FROM {claims}
  WHERE billed_amount >= (
    SELECT min(billed_amount) FROM inside WHERE reached >= (SELECT spot FROM target).place
  )
),
busy AS (
  SELECT provider_id, ceil(1024 * count(*) / (SELECT count(*) FROM {claims}))::int AS salts
  FROM {claims} GROUP BY provider_id HAVING salts > 1
),
salted AS (
  SELECT /*+ BROADCAST(busy) */ costly.*,
         pmod(hash(claim_id, billed_amount, claim_date), coalesce(salts, 1)) AS salt
  FROM costly LEFT JOIN busy ON costly.provider_id <=> busy.provider_id
),
roster AS (
  SELECT /*+ BROADCAST(busy) */ provider_id, doctor_name, specialty,
         explode(sequence(0, coalesce(salts, 1) - 1)) AS salt
  FROM {providers} LEFT JOIN busy USING (provider_id)
)
SELECT claim_id, patient_id, doctor_name, specialty,
       diagnosis_code, category AS diagnosis_category, severity AS diagnosis_severity,
       procedure_code, billed_amount, expected_cost,
       round(try_divide(billed_amount, expected_cost), 2) AS billing_ratio, claim_date
FROM salted
LEFT JOIN roster USING (provider_id, salt)
LEFT JOIN {diagnoses} USING (diagnosis_code)
LEFT JOIN {procedure_costs} USING (procedure_code)
"""

MISSING_BILLED_CLAIMS_SQL = """
SELECT claim_id, patient_id, provider_id, procedure_code, diagnosis_code,
       billed_amount, expected_cost, true AS is_billed_missing
FROM {claims} LEFT JOIN {procedure_costs} USING (procedure_code)
WHERE billed_amount IS NULL
"""

VIEWS = {
    "vw_claims_by_specialty": CLAIMS_BY_SPECIALTY_SQL,
    "vw_claims_by_region": CLAIMS_BY_REGION_SQL,
    "vw_high_cost_claims": HIGH_COST_CLAIMS_SQL,
    "vw_missing_billed_claims": MISSING_BILLED_CLAIMS_SQL,
}


def publish_views(workspace: Workspace, tables: Mapping[str, str]) -> DataFrame:
    """Create or replace the views over the given catalog tables and return a summary of each."""
    spark = workspace.spark
    for view, query in VIEWS.items():
        name = workspace.catalog_name(view)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(**tables)}")

    catalog_views = spark.sql(
        f"SHOW VIEWS IN `{workspace.database}` LIKE '{'|'.join(VIEWS)}'"
    ).collect()
    is_temporary = {
        view.viewName: view.isTemporary for view in catalog_views if view.namespace
    }
    missing_views = [view for view in VIEWS if view not in is_temporary]
    if missing_views:
        raise MissingInputError(f"The catalog does not list {', '.join(missing_views)}")

    def describe_view(view: str) -> DataFrame:
        df = spark.table(workspace.catalog_name(view))
        return df.agg(
            *alias_columns(
                is_temporary=F.lit(is_temporary[view]),
                column_count=F.lit(len(df.columns)),
                row_count=F.count("*"),
            )
        )

    return union_with_label({view: describe_view(view) for view in VIEWS}, "view_name")
