"""Training run tracking: persist and load models, parameters and metrics by run id."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from claimwright.errors import MissingInputError
from claimwright.ml import metrics
from claimwright.ml.groves import GroveModel
from claimwright.ml.mllib import MllibModel
from claimwright.ml.scoring import Classifier
from claimwright.ml.trees import BoostedModel
from claimwright.operators.execution import run_concurrently, materialize
from claimwright.operators.shaping import create_local_df
from claimwright.schemas import LABEL_COLUMN
from claimwright.sources import filesystem
from claimwright.sources.workspace import Workspace

log = logging.getLogger(__name__)

RUN_RECORD_SCHEMA = "run_id string, model_type string, parameters map<string, string>, metrics map<string, double>"
# Run id alias for the most recently selected run.
SELECTED_RUN = "selected"
SELECTION_TABLE = "selected_run"
MODEL_TYPES = {
    model_class.__name__: model_class
    for model_class in (BoostedModel, GroveModel, MllibModel)
}


class Run(NamedTuple):
    run_id: str
    metrics: dict[str, float]


def save_run(
    workspace: Workspace,
    name: str,
    model: Classifier,
    parameters: Mapping[str, object],
    run_metrics: Mapping[str, float],
    **tables: DataFrame,
) -> str:
    """Save a model and any result tables under `runs/<run id>`, and return the new run id.

    The run record is written last and acts as the commit marker, so partial runs are not visible.
    """
    spark = workspace.spark
    run_id = f"{name}-{uuid.uuid4().hex[:12]}"
    writes = [
        partial(workspace.save_folder, f"runs/{run_id}/{n}", t)
        for n, t in tables.items()
    ]
    writes.append(partial(model.save, spark, workspace.path("runs", run_id, "model")))
    run_concurrently(spark, writes)
    string_params = {key: str(value) for key, value in parameters.items()}
    record = create_local_df(
        spark,
        [(run_id, type(model).__name__, string_params, run_metrics)],
        RUN_RECORD_SCHEMA,
    )
    workspace.save_folder(f"runs/{run_id}/record", record)
    return run_id


def evaluate_and_save_run(
    workspace: Workspace,
    name: str,
    model: Classifier,
    parameters: Mapping[str, object],
    test_predictions: DataFrame,
    **extra_metrics: float,
) -> Run:
    """Evaluate the test predictions and save the model with those metrics and `extra_metrics`."""
    test_predictions = materialize(
        test_predictions.select(LABEL_COLUMN, "denial_probability", "predicted_flag")
    )
    run_metrics = {
        **metrics.evaluate(test_predictions).select(*metrics.SCORES).first().asDict(),
        **extra_metrics,
    }
    tables = {
        "confusion_matrix": metrics.confusion_matrix(test_predictions),
        "class_report": metrics.class_report(test_predictions),
    }
    if "trees" in parameters:
        tables["feature_importances"] = model.importances(workspace.spark)
    run_id = save_run(workspace, name, model, parameters, run_metrics, **tables)
    log.info("Run %s reached %s", run_id, run_metrics)
    return Run(run_id, run_metrics)


def select_run(
    workspace: Workspace, name: str, run_id: str, roc_auc: float | None
) -> None:
    """Record which run downstream jobs should use. Previously selected runs remain loadable."""
    schema = "model string, run_id string, roc_auc double"
    record = create_local_df(workspace.spark, [(name, run_id, roc_auc)], schema)
    workspace.save_table(SELECTION_TABLE, record)


def selected_run(workspace: Workspace) -> Row:
    """Return the `model`, `run_id` and `roc_auc` of the selected run, which must exist."""
    return workspace.table(SELECTION_TABLE).first()


def has_run(workspace: Workspace, run_id: str) -> bool:
    return filesystem.is_committed(
        workspace.spark, workspace.path("runs", run_id, "record")
    )


def read_run_record(workspace: Workspace, run_id: str) -> DataFrame:
    """Return a single-row DataFrame with the run's parameters and metrics."""
    if not has_run(workspace, run_id):
        raise MissingInputError(f"{workspace.root} has no run {run_id!r}")
    return workspace.folder(f"runs/{run_id}/record")


def load_run(workspace: Workspace, run_id: str) -> Classifier:
    """Load a run's model for scoring. The training data is not required."""
    model_class = MODEL_TYPES[read_run_record(workspace, run_id).first().model_type]
    return model_class.load(workspace.spark, workspace.path("runs", run_id, "model"))
