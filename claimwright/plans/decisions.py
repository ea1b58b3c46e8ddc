"""Jobs for the wide-table pipeline, which decides claims using rules only. Label 1 means denied."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import wide
from claimwright.operators import checks, keys, profiling
from claimwright.operators.execution import (
    run_concurrently,
    materialize,
    releases_stages,
)
from claimwright.operators.lineage import add_clean_folder_lineage
from claimwright.schemas import LABEL_COLUMN, RAW_DENIED_VALUE
from claimwright.sources.tables import ClaimTables, read_raw_tables
from claimwright.sources.workspace import Workspace

__all__ = [
    "wide_claims",
    "wide_join_audit",
    "wide_decision_report",
    "wide_layer_report",
]

log = logging.getLogger(__name__)

WIDE_FOLDER = "wide_claims"
EXPECTED_FILLED = (
    "claim_id",
    "patient_id",
    "provider_id",
    "billed_amount",
    "denial_flag",
    "denial_probability",
    "risk_tier",
    "denial_reason_code",
)


@releases_stages
def wide_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    as_of: date = wide.REPORTING_DATE,
) -> DataFrame:
    """Write one wide table of claims, lookups and rule decisions, partitioned by the decision.

    Lookups are not deduplicated, so a duplicate key fans out its claims and logs a warning.
    """
    return write_wide_claims(
        workspace or Workspace(spark), read_raw_tables(spark, data_dir), as_of
    )


def write_wide_claims(workspace: Workspace, raw: ClaimTables, as_of: date) -> DataFrame:
    """Overwrite the wide table, validate the written data in a single scan, and return it."""
    prepared = materialize(wide.prepare_claims(raw.claims, repeats_only=True))
    wide_df = wide.wide_claims(prepared, raw, as_of)
    checks.require_columns(wide_df, wide.OUTPUT_COLUMNS, WIDE_FOLDER)
    lookups = wide.build_lookups(raw)
    expected_counts = keys.compute_join_row_counts(
        prepared, lookups, unparsed_dates=F.count_if("is_date_unparsed")
    )
    write = partial(
        workspace.save_folder,
        WIDE_FOLDER,
        add_clean_folder_lineage(wide_df),
        [LABEL_COLUMN],
    )
    written, (row_counts, unparsed_dates) = run_concurrently(
        workspace.spark, [write, expected_counts.first]
    )
    extra_aggs = {"rows": F.count("*"), "nulls": checks.null_counts(EXPECTED_FILLED)}
    target_range = wide.TARGET_DENIAL_PCT
    stats = profiling.summarize_class_balance(
        written, LABEL_COLUMN, RAW_DENIED_VALUE, target_range, **extra_aggs
    ).first()
    checks.verify_row_count(stats.rows, row_counts[-1], WIDE_FOLDER)
    checks.check_null_counts(stats.nulls, WIDE_FOLDER, warn_only=True)
    if unparsed_dates:
        log.warning("%d claims have a date that could not be parsed", unparsed_dates)
    for lookup, (rows_before, rows_after) in zip(lookups, pairwise(row_counts)):
        if rows_before != rows_after:
            log.warning(
                "Repeated keys in %s turned %d rows into %d",
                lookup.name,
                rows_before,
                rows_after,
            )
    if stats.rate_warning:
        message = "The denial rate of %.2f%% is outside %d%% to %d%%"
        log.warning(message, stats.denial_rate, *wide.TARGET_DENIAL_PCT)
    return written.select(*wide.OUTPUT_COLUMNS)


def wide_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the wide table's lookup joins fan out or fall back to default values."""
    raw = read_raw_tables(spark, data_dir)
    return keys.audit_joins(wide.prepare_claims(raw.claims), wide.build_lookups(raw))


def wide_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule decisions by risk tier and reason, and compare the denial rate to its target."""
    raw = read_raw_tables(spark, data_dir)
    return wide.build_decision_report(wide.prepare_claims(raw.claims), raw)


def wide_layer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wide table in one row: denials, distinct keys, placeholders and mean billed."""
    raw = read_raw_tables(spark, data_dir)
    return wide.build_layer_report(
        wide.wide_claims(wide.prepare_claims(raw.claims), raw)
    )
