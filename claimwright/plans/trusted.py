"""Jobs that build the trusted layer and audit the changes made during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import cleaning
from claimwright.operators import keys, profiling
from claimwright.operators.cleaning import normalize_codes
from claimwright.operators.execution import (
    run_concurrently,
    materialize,
    with_accurate_size_stats,
    releases_stages,
)
from claimwright.operators.lineage import (
    CLEAN_TABLE_LINEAGE_COLUMNS,
    add_clean_table_lineage,
)
from claimwright.operators.shaping import union_with_label
from claimwright.schemas import (
    CLAIMS,
    COSTS,
    DATASETS,
    DIAGNOSES,
    PROVIDERS,
    UNKNOWN_CODE,
    Dataset,
)
from claimwright.sources.tables import (
    ClaimTables,
    read_raw_tables,
    read_table,
    read_tables,
)
from claimwright.sources.workspace import Workspace

__all__ = [
    "build_clean_layer",
    "clean_providers",
    "clean_diagnoses",
    "clean_costs",
    "clean_claims",
    "imputation_summary",
    "procedure_median_estimates",
    "procedure_key_overlap",
]


def _write_clean_table(
    workspace: Workspace, dataset: Dataset, cleaned: DataFrame
) -> DataFrame:
    saved = workspace.save_table(
        f"clean_{dataset.table}", add_clean_table_lineage(cleaned)
    )
    return saved.drop(*CLEAN_TABLE_LINEAGE_COLUMNS)


def write_clean_layer(
    workspace: Workspace, raw: ClaimTables
) -> tuple[DataFrame, ClaimTables]:
    """Overwrite the four `clean_` tables. Return the pre-imputation claims and those tables."""
    tasks = [
        lambda: materialize(cleaning.normalize_claims(raw.claims)),
        lambda: _write_clean_table(
            workspace, PROVIDERS, cleaning.clean_providers(raw.providers)
        ),
        lambda: _write_clean_table(
            workspace, DIAGNOSES, cleaning.clean_diagnoses(raw.diagnoses)
        ),
        lambda: _write_clean_table(
            workspace, COSTS, cleaning.clean_costs(raw.procedure_costs)
        ),
    ]
    normalized_claims, providers, diagnoses, costs = run_concurrently(
        workspace.spark, tasks
    )
    claims = _write_clean_table(
        workspace, CLAIMS, cleaning.clean_claims(normalized_claims, providers)
    )
    return normalized_claims, ClaimTables(claims, providers, diagnoses, costs)


@releases_stages
def build_clean_layer(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write all four trusted tables and return the number of rows affected by each cleaning rule.

    Remaining nulls, duplicate keys and the risk score distribution are reported under
    `reports/clean_layer`.
    """
    workspace = workspace or Workspace(spark)
    raw = read_raw_tables(spark, data_dir)
    normalized_claims, cleaned = write_clean_layer(workspace, raw)
    tables = dict(zip(DATASETS, cleaned))
    null_profiles = {
        d.table: profiling.null_profile(df, df.columns) for d, df in tables.items()
    }
    key_profiles = {d.table: keys.key_uniqueness(df, d.key) for d, df in tables.items()}
    saved_reports = workspace.reports(
        "clean_layer",
        audit=cleaning.build_cleaning_audit(raw, normalized_claims, cleaned),
        remaining_nulls=union_with_label(null_profiles, "table_name"),
        repeated_keys=union_with_label(key_profiles, "table_name").drop(
            "distinct_clean_keys"
        ),
        risk_scores=profiling.value_counts(
            cleaned.claims, ["pre_risk_score"], share="pct"
        ),
        imputation=cleaning.imputation_summary(cleaned.claims),
    )
    return saved_reports["audit"]


def clean_providers(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the trusted providers table: the latest record per provider, with normalized text."""
    cleaned = cleaning.clean_providers(read_table(spark, data_dir, PROVIDERS.table))
    return _write_clean_table(workspace or Workspace(spark), PROVIDERS, cleaned)


def clean_diagnoses(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the trusted diagnoses table, mapping severity to Mild, Moderate, Severe or Unknown."""
    cleaned = cleaning.clean_diagnoses(read_table(spark, data_dir, DIAGNOSES.table))
    return _write_clean_table(workspace or Workspace(spark), DIAGNOSES, cleaned)


@releases_stages
def clean_costs(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the trusted procedure costs table, imputing null costs with the regional median."""
    cleaned = cleaning.clean_costs(read_table(spark, data_dir, COSTS.table))
    return _write_clean_table(workspace or Workspace(spark), COSTS, cleaned)


@releases_stages
def clean_claims(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the trusted claims table.

    Deduplicates claims, flags and imputes missing values, and adds a preliminary risk score.
    """
    claims, providers = read_tables(spark, data_dir, CLAIMS.table, PROVIDERS.table)
    cleaned_providers = with_accurate_size_stats(cleaning.clean_providers(providers))
    cleaned = cleaning.clean_claims(
        cleaning.normalize_claims(claims), cleaned_providers
    )
    return _write_clean_table(workspace or Workspace(spark), CLAIMS, cleaned)


def imputation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trusted claims that contain imputed values."""
    claims = cleaning.normalize_claims(read_table(spark, data_dir, CLAIMS.table))
    return cleaning.imputation_summary(cleaning.add_missing_flags(claims))


def procedure_median_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use quantile sketches to estimate the per-procedure medians that impute null amounts."""
    claims = cleaning.normalize_claims(read_table(spark, data_dir, CLAIMS.table))
    return cleaning.procedure_median_estimates(claims)


def procedure_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report procedure code join coverage between cleaned claims and costs, before labelling."""
    claims, costs = read_tables(spark, data_dir, CLAIMS.table, COSTS.table)
    overlap = keys.summarize_key_overlap(
        cleaning.normalize_claims(claims),
        normalize_codes(costs, [COSTS.key]),
        COSTS.key,
        UNKNOWN_CODE,
    )
    return overlap.withColumnsRenamed(
        {"unknown_rows": "unknown_claims", "coded_rows": "coded_claims"}
    )
