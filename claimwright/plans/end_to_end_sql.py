"""DuckDB reference queries for the end-to-end pipelines, used to verify the jobs in tests."""

from claimwright.plans.decisions_sql import WIDE_CLAIMS
from claimwright.plans.ingest_sql import delivered
from claimwright.plans.preparation_sql import CLAIM_FEATURES
from claimwright.schemas import DATASETS

LANDING_TABLE_CTES = ",\n".join(
    f"{dataset.table} AS ({delivered(dataset, 'received_at AS ingestion_time')})"
    for dataset in DATASETS
)

LANDING_CLAIM_FEATURES = f"WITH {LANDING_TABLE_CTES} SELECT * FROM ({CLAIM_FEATURES})"
LANDING_WIDE_CLAIMS = f"WITH {LANDING_TABLE_CTES} SELECT * FROM ({WIDE_CLAIMS})"
