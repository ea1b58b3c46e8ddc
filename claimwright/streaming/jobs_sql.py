"""DuckDB reference queries giving the tests each stream's expected output after all input."""

from claimwright.plans.ingest_sql import delivered
from claimwright.plans.serving_sql import PRECHECK_DECISIONS
from claimwright.plans.trusted_sql import CLEAN_COSTS, code, latest_per_key_sql
from claimwright.schemas import CLAIMS

STREAMED_CLAIMS = delivered(
    CLAIMS, "received_at AS ingestion_time, file_name AS source_file"
)

LATEST_CLAIMS = f"""
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY {code("claim_id")}) AS submissions FROM claims
)
SELECT * REPLACE ({code("claim_id")} AS claim_id) FROM {latest_per_key_sql(CLAIMS, source="counted")}"""

DENIAL_ALERTS = f"""
SELECT claim_id, provider_id, ingestion_time, 3 * r1 + 3 * r2 + 2 * r3 + 2 * r4 AS denial_points,
       CASE WHEN r1 = 1 THEN 'R01_MISSING_DIAGNOSIS' ELSE 'R02_MISSING_PROCEDURE' END
         AS denial_reason_code,
       CASE WHEN denial_points >= 5 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_tier
FROM (
  SELECT sent.*, (coalesce({code("diagnosis_code")}, 'UNKNOWN') = 'UNKNOWN')::INT AS r1,
         (coalesce({code("sent.procedure_code")}, 'UNKNOWN') = 'UNKNOWN')::INT AS r2,
         (coalesce(billed_amount, 0) <= 0)::INT AS r3,
         coalesce(average_cost > 0 AND billed_amount > 2 * average_cost, false)::INT AS r4
  FROM (SELECT DISTINCT * FROM claims) AS sent
  LEFT JOIN ({CLEAN_COSTS}) AS costs ON {code("sent.procedure_code")} = costs.procedure_code
) WHERE denial_points >= 3"""

PRECHECK_RESPONSES = f"""
SELECT claim_id, submitted_at, denial_probability, predicted_status, risk_level
FROM ({PRECHECK_DECISIONS}) JOIN precheck_claims USING (claim_id)"""
