"""The merge of deliveries restated in DuckDB SQL. Tests compare the job with it."""

from claimwright.plans.ingest_sql import delivered
from claimwright.plans.trusted_sql import code, latest_per_key_sql
from claimwright.schemas import CLAIMS

MERGED_CLAIMS = f"""
WITH lines AS ({delivered(CLAIMS, "received_at AS ingestion_time")}),
sides AS (
  SELECT * REPLACE ({code("claim_id")} AS claim_id)
  FROM (SELECT *, true AS is_stored FROM {latest_per_key_sql(CLAIMS)}
        UNION ALL SELECT *, false FROM {latest_per_key_sql(CLAIMS, source="lines")})
  WHERE claim_id IS NOT NULL
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'unchanged'
            WHEN count(*) OVER (PARTITION BY claim_id) = 2 THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM sides
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_time DESC, is_stored DESC) = 1
"""
