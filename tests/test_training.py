import itertools
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from claimwright.ml import groves
from claimwright.ml.examples import ClassCounts, split_examples
from claimwright.plans import end_to_end
from claimwright.schemas import FEATURES, LABEL_COLUMN
from claimwright.sources.tables import read_table
from tests.support import assert_tables_equal, column, load, rows


def brute_force_roc_auc(predictions):
    """Compute ROC AUC by comparing every approved claim with every denied one."""
    denied_scores, approved_scores = (
        predictions[predictions[LABEL_COLUMN] == label].denial_probability.to_numpy()
        for label in (0, 1)
    )
    return (1 + np.sign(denied_scores[:, None] - approved_scores).mean()) / 2


def denial_f1(labels, probabilities):
    actual = labels == 0
    predicted = probabilities >= 0.5
    return 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())


def reference_logistic_probabilities(claims):
    """Return each claim's denial probability from a class-balanced L2 logistic regression."""
    labelled = claims[claims[LABEL_COLUMN].isin([0, 1])]
    mean = labelled[list(FEATURES)].mean()
    std = labelled[list(FEATURES)].std(ddof=0)
    design_matrix = ((claims[list(FEATURES)] - mean) / std.replace(0, 1)).assign(
        intercept=1.0
    )
    x = design_matrix.loc[labelled.index].to_numpy()
    y = labelled[LABEL_COLUMN].to_numpy(int)
    weights = (len(y) / (2 * np.bincount(y)))[y]
    penalty = np.diag([1.0] * len(FEATURES) + [0.0])
    beta = np.zeros(len(FEATURES) + 1)
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(x @ beta / 2)
        hessian = x.T @ (x * (weights * p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    return 0.5 - 0.5 * np.tanh(design_matrix @ beta / 2)


def load_precheck_claims(data_dir):
    return load(data_dir, "precheck_claims").to_pandas().set_index("claim_id")


def list_saved_runs(workspace):
    return [
        path.name
        for path in Path(workspace.path("runs").removeprefix("file:")).iterdir()
    ]


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return split_examples(read_table(spark, small_dir, "precheck_claims"), test=0.2)


def test_class_weights():
    class_counts = ClassCounts(denied=20, approved=80)
    assert class_counts.weights("balanced") == (2.5, 0.625)
    assert class_counts.weights("ratio") == (1, 4)
    assert class_counts.weights("none") == (1, 1)


def test_files_to_letters_is_accurate_and_reproducible_on_restart(
    spark, small_dir, workspace
):
    letters = end_to_end.files_to_letters(spark, small_dir, workspace).toArrow()
    labels = dict(
        workspace.table("claim_features").select("claim_id", LABEL_COLUMN).collect()
    )
    predictions = dict(
        zip(letters["claim_id"].to_pylist(), letters["predicted_status"].to_pylist())
    )
    assert predictions.keys() == labels.keys() and len(letters) == len(labels)
    assert (
        np.mean(
            [
                (predictions[claim_id] == "APPROVED") == label
                for claim_id, label in labels.items()
            ]
        )
        > 0.9
    )
    assert_tables_equal(
        end_to_end.files_to_letters(spark, small_dir, workspace, start_at="model"),
        letters,
    )
