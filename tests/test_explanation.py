from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError, MissingInputError
from claimwright.ml import examples, reasons, trees
from claimwright.ml.mllib import fit_logistic
from claimwright.ml.permutation import compute_permutation_attributions
from claimwright.ml.runs import save_run
from claimwright.operators.shaping import create_local_df
from claimwright.plans import explanation, serving
from claimwright.schemas import FEATURES
from claimwright.sources.tables import read_table
from tests import brute_force
from tests.support import load, rows, write_tables


def load_feature_arrays(data_dir):
    claims = load(data_dir, "precheck_claims")
    return claims["claim_id"].to_pylist(), {
        name: claims[name].to_numpy() for name in FEATURES
    }


def pivot_attributions(attributions):
    return attributions.pivot(index="claim_id", columns="feature", values="attribution")


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return each claim's margin and exact Shapley values, computed by enumerating coalitions."""
    claim_ids, claims = load_feature_arrays(data_dir)
    model = brute_force.load_production_trees(data_dir)
    values = brute_force.tree_shapley_values(model, claims)
    return pd.DataFrame(
        {**values, "margin": brute_force.margins(model, claims)}, index=claim_ids
    )


@pytest.fixture(scope="module")
def explained(spark, data_dir):
    return explanation.explain_claims(spark, data_dir).collect()


def test_tree_attributions_match_exact_shapley_values(spark, data_dir, exact):
    actual = explanation.tree_attributions(spark, data_dir).toPandas()
    attributions = pivot_attributions(actual).loc[exact.index, list(FEATURES)]
    np.testing.assert_allclose(attributions, exact[list(FEATURES)], atol=1e-12)
    [base_value] = actual.base_value.unique()
    np.testing.assert_allclose(
        attributions.sum(axis=1) + base_value, exact.margin, atol=1e-12
    )
    np.testing.assert_allclose(actual.margin, exact.margin[actual.claim_id], atol=1e-12)


def test_reasons_are_top_three_features_by_absolute_impact(data_dir, exact, explained):
    catalog = {
        row["feature"]: row for row in load(data_dir, "reason_catalog").to_pylist()
    }
    assert len(explained) == len(exact)
    for row in explained:
        claim = exact.loc[row.claim_id]
        assert row.predicted_status == ("DENIED" if claim.margin <= 0 else "APPROVED")
        assert row.denial_probability == round(1 / (1 + np.exp(claim.margin)), 4)
        impacts = {name: round(claim[name], 6) for name in FEATURES}
        expected = []
        for name in sorted(reversed(FEATURES), key=lambda name: -abs(impacts[name]))[
            :3
        ]:
            text_col = "denial_text" if impacts[name] < 0 else "approval_text"
            expected += [name, catalog[name][text_col], impacts[name]]
        assert list(row[3:]) == expected


def test_impact_rounded_to_zero_uses_approval_text(spark):
    claim_df = create_local_df(spark, [[[-1e-7] * 12]], "attributions array<double>")
    top_reason = F.col("reasons")[0]
    templates = reasons.ReasonTemplates(
        ["against"] * 12, [f"for {name}" for name in FEATURES]
    )
    result_df = reasons.add_top_reasons(claim_df).select(
        templates.text(top_reason["index"], top_reason["impact"])
    )
    assert rows(result_df) == [("for claim_age_days",)]


def test_global_ranking_orders_by_mean_absolute_attribution(spark, data_dir, exact):
    means = {name: round(exact[name].abs().mean(), 6) for name in FEATURES}
    ranking = sorted(FEATURES, key=lambda name: (-means[name], name))
    expected = sorted((name, means[name], ranking.index(name) + 1) for name in FEATURES)
    assert rows(explanation.global_attribution_ranking(spark, data_dir)) == expected


def test_primary_denial_reasons_counts_denied_claims(spark, data_dir, explained):
    catalog = {
        row["feature"]: row for row in load(data_dir, "reason_catalog").to_pylist()
    }
    counts = Counter(
        row.reason_1_feature for row in explained if row.predicted_status == "DENIED"
    )
    actual = rows(explanation.primary_denial_reasons(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == counts
    for feature, count, pct, text in actual:
        assert pct == pytest.approx(100 * count / counts.total(), abs=0.0501)
        assert text == catalog[feature]["denial_text"]


def test_most_confident_decisions(spark, data_dir, explained):
    expected = []
    for status, sign in (("APPROVED", 1), ("DENIED", -1)):
        claims = [row for row in explained if row.predicted_status == status]
        claims.sort(
            key=lambda row, sign=sign: (sign * row.denial_probability, row.claim_id)
        )
        expected += [
            (status, n, *row[:2], *row[3:]) for n, row in enumerate(claims[:5], start=1)
        ]
    assert rows(explanation.most_confident_decisions(spark, data_dir)) == expected


def test_explain_claims_raises_on_invalid_input(spark, odd_dir, tmp_path, workspace):
    names = ("precheck_claims", "model_trees", "reason_catalog")
    tables = {name: load(odd_dir, name) for name in names}
    claims_df = read_table(spark, odd_dir, "precheck_claims")
    with_nulls_df = claims_df.withColumn("cost_diff", F.nullif("cost_diff", F.lit(1.0)))
    error_cases = [
        (
            MissingInputError,
            "no wording for billing_ratio",
            {names[2]: tables[names[2]].slice(1)},
        ),
        (MissingInputError, "production", {names[1]: tables[names[1]].slice(5)}),
        (
            MissingInputError,
            "cost_diff",
            {names[0]: claims_df.drop("cost_diff").toArrow()},
        ),
        (DataQualityError, "cost_diff", {names[0]: with_nulls_df.toArrow()}),
    ]
    for i, (error_type, message, overrides) in enumerate(error_cases):
        data_dir = write_tables(tmp_path / str(i), **{**tables, **overrides})
        with pytest.raises(error_type, match=message):
            explanation.explain_claims(spark, data_dir, workspace)
    assert not workspace.has_table(explanation.EXPLANATION_TABLE)


def test_non_strict_templates_fall_back_to_default_text(spark, odd_dir):
    catalog_df = read_table(spark, odd_dir, "reason_catalog").where(
        "feature <> 'cost_diff'"
    )
    templates = reasons.ReasonTemplates.from_catalog(catalog_df, strict=False)
    assert templates.denial[1] == "cost_diff counted against this claim."


def test_oversized_models_are_not_loaded(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    with pytest.raises(DataQualityError, match="at most 10"):
        serving.score_new_claims(spark, odd_dir)


def test_permutation_attributions_approximate_shapley_values(spark, data_dir):
    claim_ids, claims = load_feature_arrays(data_dir)
    model = brute_force.load_production_trees(data_dir)
    actual = explanation.model_agnostic_attributions(spark, data_dir).toPandas()
    estimates = pivot_attributions(actual).loc[claim_ids, list(FEATURES)].to_numpy()

    def predict_approval_proba(features):
        return 1 / (1 + np.exp(-brute_force.margins(model, features)))

    [base_value] = actual.base_value.unique()
    assert base_value == pytest.approx(predict_approval_proba(claims).mean())
    np.testing.assert_allclose(
        estimates.sum(axis=1) + base_value, predict_approval_proba(claims), atol=1e-8
    )

    # Check the first 60 claims against 2,000 random (permutation, background row) samples each.
    rng = np.random.default_rng(0)
    num_claims = 60
    num_samples = 2000
    feature_positions = rng.random((num_claims, num_samples, len(FEATURES))).argsort()
    background_idx = rng.integers(len(claim_ids), size=(num_claims, num_samples))
    step_probs = [
        predict_approval_proba(
            {
                name: np.where(
                    feature_positions[..., i] < step,
                    values[:num_claims, None],
                    values[background_idx],
                )
                for i, (name, values) in enumerate(claims.items())
            }
        )
        for step in range(len(FEATURES) + 1)
    ]
    expected = np.take_along_axis(
        np.diff(np.dstack(step_probs)), feature_positions, axis=2
    ).mean(axis=1)
    assert np.abs(estimates[:num_claims] - expected).mean() < 0.015


def test_permutation_attributions_require_only_score_method(spark, odd_dir):
    model, claims_df = serving.model_and_claims(spark, odd_dir, None, "production")

    class BlackBoxModel:
        score = staticmethod(model.score)

    expected, actual = (
        [
            row.attributions
            for row in compute_permutation_attributions(m, claims_df)
            .orderBy("claim_id")
            .collect()
        ]
        for m in (model, BlackBoxModel())
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    repartitioned = (
        compute_permutation_attributions(model, claims_df.repartition(3))
        .orderBy("claim_id")
        .collect()
    )
    assert [row.attributions for row in repartitioned] == expected


def test_saved_logistic_run_can_be_served_and_explained(spark, odd_dir, workspace):
    claims_df = examples.select_labelled(read_table(spark, odd_dir, "precheck_claims"))
    age_labelled_df = claims_df.withColumn(
        "denial_flag", (F.col("claim_age_days") < 2).cast("int")
    )
    run_id = save_run(workspace, "logistic", fit_logistic(age_labelled_df), {}, {})
    scored_df = serving.score_new_claims(spark, odd_dir, workspace, run_id)
    statuses = dict(scored_df.select("claim_id", "predicted_status").collect())
    explanations = explanation.explain_claims(
        spark, odd_dir, workspace, run_id
    ).collect()
    assert {row.claim_id: row.predicted_status for row in explanations} == statuses
    for row in explanations:
        assert row.reason_1_feature == "claim_age_days"
        assert (row.reason_1_impact < 0) == (row.predicted_status == "DENIED")
    with pytest.raises(TypeError, match="boosted"):
        explanation.tree_attributions(spark, odd_dir, workspace, run_id)
