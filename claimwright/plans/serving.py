"""Jobs that score claims with the stored models and evaluate those models on labelled data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import cleaning, features
from claimwright.claims.statistics import ClaimStatistics
from claimwright.functions.numbers import round_half_up
from claimwright.ml import examples, metrics, trees
from claimwright.ml.runs import SELECTED_RUN, has_run, load_run, selected_run
from claimwright.ml.scoring import DECISION_COLUMNS, Classifier, score_claims
from claimwright.operators.checks import require_columns
from claimwright.operators.execution import run_concurrently, materialize
from claimwright.operators.shaping import create_local_df, union_all
from claimwright.plans.preparation import build_claim_star
from claimwright.schemas import (
    CLAIMS,
    PRODUCTION_RUN_ID,
    FEATURES,
    LABEL_COLUMN,
    MODEL_TABLE,
    PRECHECK_TABLE,
)
from claimwright.sources.deliveries import read_landing_rows
from claimwright.sources.tables import (
    find_table,
    read_raw_tables,
    read_table,
    read_tables,
)
from claimwright.sources.workspace import Workspace

__all__ = [
    "score_new_claims",
    "score_raw_claims",
    "score_delivered_claims",
    "compare_stored_models",
    "model_confusion_matrix",
    "model_class_report",
    "model_feature_importance",
]


def find_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None, run_id: str
) -> Classifier:
    """Load the model for `run_id` from the workspace, falling back to the stored model table.

    The run ID 'selected' is an alias for the best run of the workspace's latest training job.
    """
    if workspace and run_id == SELECTED_RUN:
        return load_run(workspace, selected_run(workspace).run_id)
    if workspace and has_run(workspace, run_id):
        return load_run(workspace, run_id)
    return trees.load_model(read_table(spark, data_dir, MODEL_TABLE), run_id)


def model_and_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None,
    run_id: str,
    source: str = PRECHECK_TABLE,
) -> tuple[Classifier, DataFrame]:
    """Load the model for `run_id`, and the claim IDs and features from the `source` table."""
    model, claims = run_concurrently(
        spark,
        [
            partial(find_model, spark, data_dir, workspace, run_id),
            partial(find_table, spark, data_dir, workspace, source),
        ],
    )
    require_columns(claims, ["claim_id", *FEATURES], source)
    return model, claims.select("claim_id", *FEATURES)


def score_new_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
) -> DataFrame:
    """Predict the denial probability of each claim before it is submitted."""
    predictions = score_claims(*model_and_claims(spark, data_dir, workspace, run_id))
    return predictions.select("claim_id", *DECISION_COLUMNS)


def score_raw_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
) -> DataFrame:
    """Clean the raw claims, compute their features and score them with the deployed model.

    Claims with a null feature are skipped and listed in `reports/unscored_claims`.
    """
    model = find_model(spark, data_dir, workspace, run_id)
    claim_features = build_claim_star(spark, data_dir).features()
    (workspace or Workspace(spark)).report(
        "unscored_claims", features.find_null_features(claim_features)
    )
    predictions = score_claims(model, claim_features.dropna(subset=FEATURES))
    return predictions.select("claim_id", *DECISION_COLUMNS)


def score_delivered_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
    refresh: bool = False,
) -> DataFrame:
    """Score incoming claims, computing their features from statistics of the stored claims.

    The statistics are saved to the workspace on the first run and on `refresh`; other runs never
    read the stored claims. Claims with a null feature are listed in `reports/unscored_deliveries`.
    """
    workspace = workspace or Workspace(spark)
    model = find_model(spark, data_dir, workspace, run_id)
    if refresh or not ClaimStatistics.exist_in(workspace):
        ClaimStatistics.save(workspace, read_raw_tables(spark, data_dir))
    incoming = materialize(
        cleaning.normalize_claims(read_landing_rows(spark, data_dir, CLAIMS))
    )
    claim_features = ClaimStatistics.load(workspace).features(incoming)
    workspace.report("unscored_deliveries", features.find_null_features(claim_features))
    predictions = score_claims(model, claim_features.dropna(subset=FEATURES))
    return predictions.select("claim_id", *FEATURES, *DECISION_COLUMNS)


def _score_claims_with_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score labelled claims with every run. A null placeholder row retains runs with no claims."""
    model_trees, claims = read_tables(spark, data_dir, MODEL_TABLE, PRECHECK_TABLE)
    models = trees.load_models(model_trees)
    scored = trees.score_with_all_models(models, examples.select_labelled(claims))
    placeholders = create_local_df(
        spark, ([run_id] for run_id in models), "run_id string"
    )
    return union_all(
        [
            scored.select("run_id", LABEL_COLUMN, "margin", "predicted_flag"),
            placeholders,
        ]
    )


def compare_stored_models(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Evaluate each stored model on labelled claims, flag the best by ROC AUC and export to CSV."""
    scored = materialize(_score_claims_with_all_runs(spark, data_dir))
    run_metrics = materialize(metrics.evaluate(scored, ["run_id"], F.col("margin")))
    comparison = metrics.mark_best(run_metrics, "roc_auc", "run_id").withColumns(
        {name: round_half_up(F.col(name), 4) for name in metrics.SCORES}
    )
    (workspace or Workspace(spark)).export_csv("stored_model_comparison", comparison)
    return comparison


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's confusion matrix as counts by actual and predicted label."""
    return metrics.confusion_matrix(
        _score_claims_with_all_runs(spark, data_dir), ["run_id"]
    )


def model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's precision, recall and F1, per class and averaged."""
    return metrics.class_report(
        _score_claims_with_all_runs(spark, data_dir), ["run_id"]
    )


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features that each stored model splits on by the mean gain of those splits."""
    return trees.compute_feature_importance(read_table(spark, data_dir, MODEL_TABLE))
