"""Jobs that derive labels and model features from raw claims. A label of 0 means denied."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimwright.claims import cleaning, features, labels
from claimwright.operators import profiling
from claimwright.operators.execution import (
    run_concurrently,
    materialize,
    releases_stages,
)
from claimwright.operators.shaping import create_local_df
from claimwright.schemas import (
    CLAIMS,
    COSTS,
    DENIED,
    DIAGNOSES,
    FEATURES,
    LABEL_COLUMN,
    PROVIDERS,
)
from claimwright.sources.tables import ClaimTables, read_tables
from claimwright.sources.workspace import Workspace

__all__ = [
    "final_risk_scores",
    "risk_score_distribution",
    "label_claims",
    "claim_base",
    "claim_features",
    "provider_risk_features",
    "category_codes",
]

log = logging.getLogger(__name__)

LABELLED_TABLE = "labelled_claims"
BASE_TABLE = "claim_base"
FEATURE_TABLE = "claim_features"


def _prepare_claims_and_keys(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the imputed claims and their keys, both derived from one materialized DataFrame."""
    normalized_df = materialize(cleaning.normalize_claims(raw))
    return cleaning.impute_claims(normalized_df), cleaning.with_known_keys(
        normalized_df
    )


CLEANERS = {
    CLAIMS.table: _prepare_claims_and_keys,
    PROVIDERS.table: lambda raw: materialize(cleaning.clean_providers(raw)),
    DIAGNOSES.table: lambda raw: materialize(cleaning.clean_diagnoses(raw)),
    COSTS.table: lambda raw: materialize(cleaning.clean_costs(raw)),
}


def _load_cleaned_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    tables = zip(names, read_tables(spark, data_dir, *names))
    return run_concurrently(
        spark, (partial(CLEANERS[name], table) for name, table in tables)
    )


def build_claim_star(
    spark: SparkSession, data_dir: str, noise: float = labels.LABEL_NOISE_RATE
) -> features.ClaimStarSchema:
    """Build the star schema by cleaning the four raw tables and labelling the claims."""
    (claims, keys), providers, diagnoses, costs = _load_cleaned_tables(
        spark, data_dir, *ClaimTables._fields
    )
    labelled_df = labels.labelled_claims(claims, costs, noise, keys=keys)
    return features.ClaimStarSchema.of(labelled_df, providers, diagnoses, costs, keys)


def write_labels(
    workspace: Workspace, claims: DataFrame, costs: DataFrame
) -> DataFrame:
    """Label cleaned claims, overwrite the labelled table, and log its class balance."""
    saved_df = workspace.save_table(
        LABELLED_TABLE, labels.labelled_claims(claims, costs)
    )
    balance = profiling.summarize_class_balance(
        saved_df, LABEL_COLUMN, DENIED, labels.EXPECTED_DENIAL_PCT
    ).first()
    level = logging.WARNING if balance.rate_warning else logging.INFO
    log.log(
        level,
        "%d claims denied, %d approved",
        balance.denied_claims,
        balance.approved_claims,
    )
    return saved_df


def write_features(workspace: Workspace, features_df: DataFrame) -> DataFrame:
    """Overwrite the feature table, dropping and reporting rows with a null feature or label."""
    null_report_df = workspace.report(
        "features/left_out", features.find_null_features(features_df)
    )
    null_counts = dict.fromkeys([*FEATURES, LABEL_COLUMN], 0)
    null_counts.update(null_report_df.groupBy("column_name").count().collect())
    complete_df = features.build_feature_table(features_df, null_counts, on_null="drop")
    null_counts_df = create_local_df(
        workspace.spark, null_counts.items(), "column_name string, nulls bigint"
    )
    write_tasks = [
        partial(workspace.save_table, FEATURE_TABLE, complete_df),
        partial(workspace.report, "features/null_counts", null_counts_df),
    ]
    return run_concurrently(workspace.spark, write_tasks)[0]


def final_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's risk score, tier and rule decision from missing data and overbilling."""
    (claims, keys), costs = _load_cleaned_tables(
        spark, data_dir, CLAIMS.table, COSTS.table
    )
    return labels.risk_scores(claims, costs, keys).select(
        "claim_id",
        "billed_amount",
        "expected_cost",
        "billing_ratio",
        "pre_risk_score",
        "billing_points",
        "final_risk_score",
        "risk_tier",
        "rule_flag",
    )


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per risk score, before and after adding the overbilling points."""
    return labels.compute_score_distribution(final_risk_scores(spark, data_dir))


@releases_stages
def label_claims(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the cleaned claims with a training label: the rule decision with 2% label noise."""
    (claims, _), costs = _load_cleaned_tables(
        spark, data_dir, CLAIMS.table, COSTS.table
    )
    return write_labels(workspace or Workspace(spark), claims, costs)


@releases_stages
def claim_base(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the labelled claims joined to the cleaned lookup tables, for features and analysis."""
    base_df = build_claim_star(spark, data_dir).base()
    return (workspace or Workspace(spark)).save_table(BASE_TABLE, base_df)


@releases_stages
def claim_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the model input table of twelve features and the label, excluding incomplete rows."""
    return write_features(
        workspace or Workspace(spark), build_claim_star(spark, data_dir).features()
    )


def provider_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-claim features excluded from the model, such as the provider denial rate."""
    return features.build_analysis_features(
        build_claim_star(spark, data_dir, noise=0).claims
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label encoding of each specialty, diagnosis category and region."""
    return (
        build_claim_star(spark, data_dir)
        .code_book()
        .withColumnRenamed("row_count", "claim_count")
    )
