"""Job that upserts incoming claim files into the current claims table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims.cleaning import current_rows
from claimwright.operators.execution import run_concurrently, materialize
from claimwright.operators.shaping import union_with_label
from claimwright.schemas import CLAIMS, INGESTION_TIME_COLUMN
from claimwright.sources import filesystem
from claimwright.sources.changelog import ChangeLogTable
from claimwright.sources.deliveries import read_landing_rows
from claimwright.sources.tables import read_table
from claimwright.sources.workspace import Workspace

__all__ = ["upsert_claim_deliveries"]


def get_current_claims_table(workspace: Workspace) -> ChangeLogTable:
    """Return the upsert target table, which holds the latest version of each claim."""
    keep_latest = partial(current_rows, dataset=CLAIMS)
    return ChangeLogTable(workspace, "current_claims", F.col("claim_id"), keep_latest)


def upsert_claim_deliveries(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the delivered claims and return all current claims with their `merge_action`.

    The first run seeds the target table from the raw claims. After that only new claims and
    strictly later versions are written, so reprocessing the same files is idempotent. Rows with
    a null claim ID cannot be matched and are appended to `quarantine`, once per source row.
    """
    workspace = workspace or Workspace(spark)
    target = get_current_claims_table(workspace)
    raw = read_table(spark, data_dir, CLAIMS.table)
    has_id = F.col("claim_id").isNotNull()

    def seed_and_read_target() -> DataFrame:
        target.upsert(current_rows(raw.where(has_id), CLAIMS), version=0)
        return target.read()

    def read_delivered() -> DataFrame:
        landing_rows = materialize(read_landing_rows(spark, data_dir, CLAIMS))
        null_key_rows = union_with_label(
            {"stored": raw, "delivered": landing_rows}, "origin"
        ).where(~has_id)
        _append_to_quarantine(workspace, null_key_rows)
        return materialize(current_rows(landing_rows.where(has_id), CLAIMS))

    stored, delivered = run_concurrently(spark, [seed_and_read_target, read_delivered])
    changes = materialize(_get_changed_rows(stored, delivered))
    if not changes.isEmpty():
        target.upsert(changes.drop("merge_action"), target.version() + 1)
    unchanged = stored.join(changes, "claim_id", "left_anti")
    return changes.unionByName(unchanged.withColumn("merge_action", F.lit("unchanged")))


def _append_to_quarantine(workspace: Workspace, rows: DataFrame) -> None:
    """Append the rows that are not already quarantined, preserving duplicates.

    Rows include their source file name and ingestion time, so replays are idempotent, new
    deliveries never remove existing rows, and a retry completes a partial write.
    """
    spark = workspace.spark
    quarantine_path = workspace.path("quarantine")
    if filesystem.exists(spark, quarantine_path):
        rows = rows.exceptAll(
            spark.read.load(quarantine_path, workspace.file_format, rows.schema)
        )
    rows.write.save(quarantine_path, workspace.file_format, mode="append")


def _get_changed_rows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the delivered rows to insert or update. A small batch never shuffles `stored`."""
    stored_at = F.col("stored_at")
    stored_versions = stored.select(
        "claim_id", F.col(INGESTION_TIME_COLUMN).alias("stored_at")
    )
    matched_versions = stored_versions.join(delivered, "claim_id", "left_semi")
    return (
        delivered.join(matched_versions, "claim_id", "left")
        .where(stored_at.isNull() | (F.col(INGESTION_TIME_COLUMN) > stored_at))
        .withColumn(
            "merge_action", F.when(stored_at.isNull(), "inserted").otherwise("updated")
        )
        .drop("stored_at")
    )
