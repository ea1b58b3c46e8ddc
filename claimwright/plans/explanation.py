"""Jobs that explain predictions, using the production model and pre-check claims by default."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimwright.ml import attribution, reasons
from claimwright.ml.permutation import compute_permutation_attributions
from claimwright.ml.reasons import ReasonTemplates, score_with_attributions
from claimwright.ml.scoring import Classifier, denied_only
from claimwright.operators.checks import check_no_nulls
from claimwright.operators.execution import repartition_if_small
from claimwright.operators.lineage import PROCESSED_AT_COLUMN, add_processed_at
from claimwright.plans.serving import model_and_claims
from claimwright.schemas import (
    PRODUCTION_RUN_ID,
    FEATURES,
    PRECHECK_TABLE,
    REASON_TABLE,
)
from claimwright.sources.tables import read_table
from claimwright.sources.workspace import Workspace

__all__ = [
    "explain_claims",
    "tree_attributions",
    "model_agnostic_attributions",
    "global_attribution_ranking",
    "primary_denial_reasons",
    "most_confident_decisions",
]

log = logging.getLogger(__name__)

EXPLANATION_TABLE = "claim_explanations"


def read_wording(spark: SparkSession, data_dir: str) -> ReasonTemplates:
    return ReasonTemplates.from_catalog(read_table(spark, data_dir, REASON_TABLE))


def write_explanations(
    workspace: Workspace, model: Classifier, claims: DataFrame, wording: ReasonTemplates
) -> DataFrame:
    """Overwrite the explanation table. Fails before writing if any feature is null."""
    check_no_nulls(claims, FEATURES, "the claims to explain")
    attributions_df = score_with_attributions(
        model, repartition_if_small(claims, "claim_id")
    )
    explanations_df = reasons.build_explanations(attributions_df, wording)
    saved_df = workspace.save_table(
        EXPLANATION_TABLE, add_processed_at(explanations_df)
    )
    log.info("%s: %d rows", EXPLANATION_TABLE, saved_df.count())
    return saved_df.drop(PROCESSED_AT_COLUMN)


def explained_denials(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None,
    run_id: str,
    wording: ReasonTemplates,
) -> DataFrame:
    """Return explanations for the pre-check claims predicted as denied."""
    model, claims = model_and_claims(spark, data_dir, workspace, run_id)
    return reasons.build_explanations(
        score_with_attributions(model, claims, denied_only), wording
    )


def explain_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
    source: str = PRECHECK_TABLE,
) -> DataFrame:
    """Write each claim's prediction with plain-language reasons for its top three features."""
    model, claims = model_and_claims(spark, data_dir, workspace, run_id, source)
    templates = read_wording(spark, data_dir)
    return write_explanations(workspace or Workspace(spark), model, claims, templates)


def tree_attributions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
) -> DataFrame:
    """Decompose each claim's margin exactly into a base value and twelve feature contributions."""
    model, claims = model_and_claims(spark, data_dir, workspace, run_id)
    attributions_df = attribution.tree_attributions(
        model, model.score(repartition_if_small(claims, "claim_id"))
    )
    return attribution.by_feature(attributions_df, "base_value", "margin")


def model_agnostic_attributions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
) -> DataFrame:
    """Estimate each feature's contribution to the approval probability using only predictions."""
    model, claims = model_and_claims(spark, data_dir, workspace, run_id)
    attributions_df = compute_permutation_attributions(
        model, repartition_if_small(claims, "claim_id")
    )
    return attribution.by_feature(attributions_df, "base_value", "approval_probability")


def global_attribution_ranking(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
) -> DataFrame:
    """Rank features by their mean absolute contribution to the margin."""
    model, claims = model_and_claims(spark, data_dir, workspace, run_id)
    return attribution.compute_global_importance(
        score_with_attributions(model, repartition_if_small(claims, "claim_id"))
    )


def primary_denial_reasons(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
) -> DataFrame:
    """Count predicted denials by primary reason, to show what submitters should fix."""
    templates = read_wording(spark, data_dir)
    denials_df = explained_denials(spark, data_dir, workspace, run_id, templates)
    return reasons.count_primary_reasons(denials_df, templates)


def most_confident_decisions(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    run_id: str = PRODUCTION_RUN_ID,
    k: int = 5,
) -> DataFrame:
    """Explain the highest-confidence denials and approvals, as a spot check on the reasons."""
    model, claims = model_and_claims(spark, data_dir, workspace, run_id)
    most_confident_df = score_with_attributions(
        model, claims, partial(reasons.most_confident, k=k)
    )
    explanations_df = reasons.build_explanations(
        most_confident_df, read_wording(spark, data_dir), "place"
    )
    return explanations_df.select(
        "predicted_status", *explanations_df.drop("predicted_status").columns
    )
