"""End-to-end pipelines from source files to features, letters or rule decisions.

Pipelines can be restarted at any stage. Stages share state only through the workspace: each reads
its upstream tables and overwrites its own outputs.
"""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import features, wide
from claimwright.ml.boosting import BoostSettings
from claimwright.ml.examples import split_examples, subset
from claimwright.ml.gradient_trees import fit_boosted
from claimwright.ml.runs import (
    evaluate_and_save_run,
    load_run,
    select_run,
    selected_run,
)
from claimwright.operators.checks import verify_row_count
from claimwright.operators.execution import (
    run_concurrently,
    releases_stages,
    temporary_stages,
)
from claimwright.operators.lineage import PROCESSED_AT_COLUMN, add_raw_folder_lineage
from claimwright.plans import (
    decisions,
    explanation,
    policies,
    preparation,
    quality,
    training,
    trusted,
)
from claimwright.schemas import DATASETS, INGESTION_TIME_COLUMN, Dataset
from claimwright.sources.deliveries import LandingZone
from claimwright.sources.tables import ClaimTables
from claimwright.sources.workspace import Workspace

__all__ = ["files_to_features", "files_to_letters", "files_to_wide_claims"]

log = logging.getLogger(__name__)


def _read_workspace_tables(workspace: Workspace, *names: str) -> list[DataFrame]:
    return run_concurrently(
        workspace.spark, (partial(workspace.table, name) for name in names)
    )


def _ingest_raw_tables(workspace: Workspace, data_dir: str) -> None:
    landing_zone = LandingZone.open(workspace.spark, data_dir)

    def ingest_dataset(dataset: Dataset) -> None:
        name = f"raw_{dataset.table}"
        written = workspace.save_table(name, landing_zone.timed_lines(dataset))
        verify_row_count(written, landing_zone.lines(dataset).count(), name)

    run_concurrently(
        workspace.spark, (partial(ingest_dataset, dataset) for dataset in DATASETS)
    )


def _clean_tables(workspace: Workspace, data_dir: str) -> None:
    raw = _read_workspace_tables(
        workspace, *(f"raw_{dataset.table}" for dataset in DATASETS)
    )
    trusted.write_clean_layer(workspace, ClaimTables(*raw))


def _label_claims(workspace: Workspace, data_dir: str) -> None:
    claims, costs = _read_workspace_tables(
        workspace, "clean_claims", "clean_procedure_costs"
    )
    preparation.write_labels(workspace, claims, costs)


def _join_lookups(workspace: Workspace, data_dir: str) -> None:
    lookup_names = (f"clean_{dataset.table}" for dataset in DATASETS[1:])
    star_schema = features.ClaimStarSchema.of(
        *_read_workspace_tables(workspace, preparation.LABELLED_TABLE, *lookup_names)
    )
    workspace.save_table(preparation.BASE_TABLE, star_schema.base())


def _derive_features(workspace: Workspace, data_dir: str) -> None:
    candidate_features = features.build_model_features(
        workspace.table(preparation.BASE_TABLE)
    )
    preparation.write_features(workspace, candidate_features)


def _train_model(workspace: Workspace, data_dir: str) -> None:
    split_df = split_examples(
        workspace.table(preparation.FEATURE_TABLE), training.TEST_SHARE
    )
    settings = BoostSettings()
    model = fit_boosted(subset(split_df, "train"), settings)
    test_predictions = model.score(subset(split_df, "test"))
    run = evaluate_and_save_run(
        workspace, "boosted", model, asdict(settings), test_predictions
    )
    select_run(workspace, "boosted", run.run_id, run.metrics["roc_auc"])


def _explain_predictions(workspace: Workspace, data_dir: str) -> None:
    claims = workspace.table(preparation.FEATURE_TABLE)
    model = load_run(workspace, selected_run(workspace).run_id)
    wording = explanation.read_wording(workspace.spark, data_dir)
    explanation.write_explanations(workspace, model, claims, wording)


def _write_letters(workspace: Workspace, data_dir: str) -> None:
    explanations = workspace.table(explanation.EXPLANATION_TABLE)
    wording = explanation.read_wording(workspace.spark, data_dir)
    index = policies.write_lexical_index(workspace, data_dir)
    policies.write_denial_letters(workspace, explanations, wording, index)


STAGES = {
    "raw": _ingest_raw_tables,
    "clean": _clean_tables,
    "labels": _label_claims,
    "base": _join_lookups,
    "features": _derive_features,
    "model": _train_model,
    "explanations": _explain_predictions,
    "letters": _write_letters,
}


def run_stages(workspace: Workspace, data_dir: str, first: str, last: str) -> None:
    """Run the stages from `first` through `last`. A stage reports any missing input table by name."""
    stage_names = list(STAGES)
    if first not in stage_names or last not in stage_names[stage_names.index(first) :]:
        raise ValueError(
            f"Cannot run from {first} to {last}; the stages are {', '.join(stage_names)}"
        )
    for stage in stage_names[stage_names.index(first) : stage_names.index(last) + 1]:
        log.info("Starting stage %s", stage)
        with temporary_stages(workspace.spark):
            STAGES[stage](workspace, data_dir)


def files_to_features(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    start_at: str = "raw",
) -> DataFrame:
    """Process the source CSV files through every layer up to the feature table."""
    workspace = workspace or Workspace(spark)
    run_stages(workspace, data_dir, start_at, "features")
    return workspace.table(preparation.FEATURE_TABLE)


def files_to_letters(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    start_at: str = "raw",
) -> DataFrame:
    """Process the source CSV files, train a new model, and generate a letter per claim."""
    workspace = workspace or Workspace(spark)
    run_stages(workspace, data_dir, start_at, "letters")
    return workspace.table(policies.LETTER_TABLE).drop(PROCESSED_AT_COLUMN)


def _ingest_raw_folders(workspace: Workspace, data_dir: str) -> None:
    landing_zone = LandingZone.open(workspace.spark, data_dir)

    def ingest_dataset(dataset: Dataset) -> None:
        name = f"raw/{dataset.folder}"
        records = landing_zone.timed_lines(dataset).withColumnRenamed(
            INGESTION_TIME_COLUMN, "received_at"
        )
        with_lineage = add_raw_folder_lineage(
            records, F.col("source_file"), dataset.is_phi
        )
        verify_row_count(
            workspace.save_folder(name, with_lineage),
            landing_zone.lines(dataset).count(),
            name,
        )

    run_concurrently(
        workspace.spark, (partial(ingest_dataset, dataset) for dataset in DATASETS)
    )


def _read_raw_folders(workspace: Workspace) -> ClaimTables:
    def read_dataset(dataset: Dataset) -> DataFrame:
        ingestion_time = F.col("received_at").alias(INGESTION_TIME_COLUMN)
        return workspace.folder(f"raw/{dataset.folder}").select(
            *dataset.columns, ingestion_time
        )

    return ClaimTables(*map(read_dataset, DATASETS))


@releases_stages
def files_to_wide_claims(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    start_at: str = "raw",
    as_of: date = wide.REPORTING_DATE,
) -> DataFrame:
    """Ingest the source CSV files into raw folders, audit them, and write the wide table.

    The stages are 'raw', 'audit' and 'wide'. The audit only warns, unless there are no claims.
    Summaries of the audit and the wide table are written to `reports/audit_summary` and
    `reports/wide_layer`.
    """
    workspace = workspace or Workspace(spark)
    if start_at not in ("raw", "audit", "wide"):
        raise ValueError(f"Cannot start at {start_at}; the stages are raw, audit, wide")
    if start_at == "raw":
        _ingest_raw_folders(workspace, data_dir)
    raw = _read_raw_folders(workspace)
    if start_at != "wide":
        workspace.report("audit_summary", quality.audit(workspace, raw))
    written = decisions.write_wide_claims(workspace, raw, as_of)
    workspace.report("wide_layer", wide.build_layer_report(written))
    return written
