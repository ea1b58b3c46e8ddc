"""Streaming versions of the batch jobs. Each processes all available input and returns its table.

Claims can arrive months late and must still be processed, so none of these streams has a watermark.
`files_per_batch` limits the number of files in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import cleaning, reports, wide
from claimwright.functions.text import clean_code
from claimwright.ml.scoring import DECISION_COLUMNS, score_claims
from claimwright.operators.dedup import dedup_by_key
from claimwright.operators.execution import materialize
from claimwright.plans.serving import find_model
from claimwright.schemas import (
    CLAIMS,
    COSTS,
    PRODUCTION_RUN_ID,
    INGESTION_TIME_COLUMN,
    PRECHECK_TABLE,
)
from claimwright.sources import filesystem
from claimwright.sources.changelog import ChangeLogTable
from claimwright.sources.deliveries import stream_landing_rows
from claimwright.sources.tables import read_table, stream_table
from claimwright.sources.workspace import Workspace
from claimwright.streaming.runner import append_to_folder, run_available_now

__all__ = [
    "stream_ingest_claim_files",
    "stream_latest_claims",
    "stream_denial_alerts",
    "stream_monthly_trend",
    "stream_score_claims",
]


def stream_ingest_claim_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the rows of each new claim file to the raw layer exactly once."""
    claims_df = stream_landing_rows(spark, data_dir, CLAIMS, files_per_batch)
    return append_to_folder(claims_df, workspace or Workspace(spark), "streamed_claims")


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to the latest version of each claim and sum its `submissions` counts.

    Claim IDs are not normalized, because the raw values help break ties with rows in later batches.
    """
    raw_columns = [*CLAIMS.columns, INGESTION_TIME_COLUMN]
    latest_df = dedup_by_key(
        versions.select(*raw_columns, "submissions"),
        [clean_code("claim_id")],
        order_by=[INGESTION_TIME_COLUMN],
        total=F.sum("submissions"),
    )
    return latest_df.select(*raw_columns, F.col("total").alias("submissions"))


def stream_latest_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each claim's latest version and submission count.

    The target table is the only state, and each micro-batch writes only the affected claims.
    """
    workspace = workspace or Workspace(spark)
    table = ChangeLogTable(
        workspace, "latest_claims", clean_code("claim_id"), _merge_versions
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            _merge_versions(batch_df.withColumn("submissions", F.lit(1))), batch_id
        )

    claims_df = stream_table(spark, data_dir, CLAIMS.table, files_per_batch)
    run_available_now(
        claims_df.writeStream.foreachBatch(upsert_batch), workspace, table.name
    )
    return table.read().withColumn("claim_id", clean_code("claim_id"))


def stream_denial_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert for each distinct submission that the denial rules reject.

    Duplicates can arrive arbitrarily late, so batches are deduplicated against the stored alerts
    instead of an unbounded state store. Duplicates share an ingestion time, so each batch only
    needs to check the stored alerts within its own time range.
    """
    workspace = workspace or Workspace(spark)
    name = "denial_alerts"
    costs_df = materialize(
        cleaning.clean_costs(read_table(spark, data_dir, COSTS.table))
    )
    claims_df = stream_table(spark, data_dir, CLAIMS.table, files_per_batch)
    schema = (
        wide.denial_alerts(claims_df, costs_df)
        .withColumn("batch", F.lit(0).cast("long"))
        .schema
    )
    filesystem.make_dir(spark, workspace.path(name))

    def read_stored_alerts() -> DataFrame:
        return spark.read.load(workspace.path(name), workspace.file_format, schema)

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = wide.denial_alerts(batch_df, costs_df).distinct()
        if batch_id:
            [time_range] = (
                batch_df.agg(F.min(INGESTION_TIME_COLUMN), F.max(INGESTION_TIME_COLUMN))
                .toArrow()
                .to_pylist()
            )
            is_candidate = (F.col("batch") < batch_id) & F.col(
                INGESTION_TIME_COLUMN
            ).between(*time_range.values())
            alerts_df = alerts_df.join(
                read_stored_alerts().where(is_candidate), "submission", "left_anti"
            )
        workspace.save_folder(f"{name}/batch={batch_id}", alerts_df)

    run_available_now(
        claims_df.writeStream.foreachBatch(append_new_alerts), workspace, name
    )
    return read_stored_alerts().drop("submission", "batch")


def stream_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the dashboard's monthly aggregates. The state is one unrounded row per month."""
    workspace = workspace or Workspace(spark)
    name = "monthly_trend"

    def overwrite_trend(batch_df: DataFrame, batch_id: int) -> None:
        workspace.save_folder(name, batch_df)

    trend_df = reports.monthly_trend(
        stream_table(spark, data_dir, CLAIMS.table, files_per_batch)
    )
    writer = trend_df.writeStream.outputMode("complete").foreachBatch(overwrite_trend)
    run_available_now(writer, workspace, name)
    return workspace.folder(name)


def stream_score_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    files_per_batch: int | None = None,
    run_id: str = PRODUCTION_RUN_ID,
) -> DataFrame:
    """Score each new precheck claim with the deployed model and append the decision."""
    model = find_model(spark, data_dir, workspace, run_id)
    scored_df = score_claims(
        model, stream_table(spark, data_dir, PRECHECK_TABLE, files_per_batch)
    )
    decisions_df = scored_df.select("claim_id", "submitted_at", *DECISION_COLUMNS)
    return append_to_folder(
        decisions_df, workspace or Workspace(spark), "precheck_decisions"
    )
