"""Model-agnostic Shapley values via permutation sampling (Strumbelj and Kononenko, 2014).

Each permutation replaces a background sample's features with those of the claim being explained,
one at a time, and attributes each change in approval probability to the replaced feature. All
claims share a small, fixed set of permutations, so cost is linear in the row count and no join
is needed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numbers import deterministic_uniform, round_half_up
from claimwright.ml.examples import SEED
from claimwright.ml.scoring import BatchClassifier, Classifier, map_feature_batches
from claimwright.operators.execution import materialize
from claimwright.operators.shaping import create_local_df
from claimwright.schemas import FEATURES

SCORE_BINS = 4096
SCORING_BATCH_ROWS = 60_000


class PermutationSteps(NamedTuple):
    """The steps of all permutations, one per row. The first row is the unmodified claim.

    `background` holds the replacement feature values, with NaN where the claim's value is kept.
    `credit` holds the weight of the step's probability in each feature's estimate.
    """

    background: np.ndarray
    credit: np.ndarray


def compute_permutation_attributions(
    model: Classifier, claims: DataFrame, num_permutations: int = 24, seed: int = SEED
) -> DataFrame:
    """Decompose each claim's `approval_probability` into `base_value` and `attributions`.

    Returns one row per `claim_id`. A feature's true Shapley values average zero over the table,
    so mean-centring the estimates removes most of the error from the small background sample and
    makes the base value the table's mean prediction.
    """
    steps = _plan_permutations(
        _select_background_samples(model, claims, num_permutations, seed), seed
    )
    evaluate = (
        _evaluate_permutations_in_batches
        if isinstance(model, BatchClassifier)
        else _evaluate_permutations_as_rows
    )
    estimates = materialize(evaluate(model, claims, steps))
    raw_attributions = [F.col("sums")[index] for index in range(len(FEATURES))]
    approval = F.col("sums")[len(FEATURES)]
    # Round away floating-point noise that depends on summation order.
    averages = (
        round_half_up(F.avg(value), 10) for value in [*raw_attributions, approval]
    )
    *means, base_value = estimates.agg(*averages).first()
    return estimates.select(
        "claim_id",
        F.array(*(c - F.lit(mean) for c, mean in zip(raw_attributions, means))).alias(
            "attributions"
        ),
        F.lit(base_value).cast("double").alias("base_value"),
        approval.alias("approval_probability"),
    )


def _select_background_samples(
    model: Classifier, claims: DataFrame, num_samples: int, seed: int
) -> np.ndarray:
    """Return the features of claims at evenly spaced quantiles of the score distribution.

    Scores are counted in narrow histogram bins, each with one candidate claim chosen by hash.
    """
    score_bin = F.floor(F.col("denial_probability") * SCORE_BINS)
    # Claims with similar scores can have different features, so subdivide each bin by hash.
    random_key = deterministic_uniform("claim_id", "background", seed)
    candidate = F.min(F.struct(random_key, *FEATURES))
    bins = (
        model.score(claims)
        .groupBy(score_bin, F.floor(random_key * num_samples))
        .agg(F.count("*"), candidate)
    )
    bins = bins.toDF("cell", "part", "claims", "offer").toArrow()
    if not bins.num_rows:
        return np.zeros((0, len(FEATURES)))
    bins = bins.sort_by([("cell", "ascending"), ("part", "ascending")])
    cumulative_counts = bins["claims"].to_numpy().cumsum()
    bin_indices = np.searchsorted(
        cumulative_counts,
        (np.arange(num_samples) + 0.5) / num_samples * cumulative_counts[-1],
    )
    samples = bins["offer"].take(bin_indices).to_pylist()
    return np.array(
        [[sample[name] for name in FEATURES] for sample in samples], dtype=float
    )


def _plan_permutations(backgrounds: np.ndarray, seed: int) -> PermutationSteps:
    """Build one permutation per background sample, reversing every second one (antithetic pairs).

    The background-only step is omitted because it is the same for every claim and cancels out in
    mean-centring. An extra last column of `credit` selects the claim's own probability.
    """
    rng = np.random.default_rng(seed)
    num_features = len(FEATURES)
    background = np.full(
        (1 + len(backgrounds) * (num_features - 1), num_features), np.nan
    )
    weights = np.zeros((len(background), num_features + 1))
    weights[0, num_features] = 1
    order = None
    for sample_index, values in enumerate(backgrounds):
        order = order[::-1] if sample_index % 2 else rng.permutation(num_features)
        weights[0, order[-1]] += 1 / len(backgrounds)
        for coalition_size in range(1, num_features):
            step = sample_index * (num_features - 1) + coalition_size
            background[step, order[coalition_size:]] = values[order[coalition_size:]]
            weights[step, order[coalition_size - 1 : coalition_size + 1]] = np.array(
                [1, -1]
            ) / len(backgrounds)
    return PermutationSteps(background, weights)


def _evaluate_permutations_as_rows(
    model: Classifier, claims: DataFrame, steps: PermutationSteps
) -> DataFrame:
    """Explode the steps into rows that any model can score, then sum weighted scores per claim."""
    schema = "steps array<struct<background: array<double>, credit: array<double>>>"
    steps_subquery = create_local_df(
        claims.sparkSession, [[list(zip(*steps))]], schema
    ).scalar()
    step = F.col("step")
    perturbed = (
        claims.withColumn("steps", steps_subquery)
        .withColumn("step", F.explode("steps"))
        .select(
            "claim_id",
            step["credit"].alias("credit"),
            *(
                F.nanvl(step["background"][i], name).alias(name)
                for i, name in enumerate(FEATURES)
            ),
        )
    )
    approval = 1 - F.col("denial_probability")
    sums = (
        F.sum(approval * F.col("credit")[index]) for index in range(len(FEATURES) + 1)
    )
    return model.score(perturbed).groupBy("claim_id").agg(F.array(*sums).alias("sums"))


def _evaluate_permutations_in_batches(
    model: BatchClassifier, claims: DataFrame, steps: PermutationSteps
) -> DataFrame:
    """Vectorized version of `_evaluate_permutations_as_rows` that avoids exploding rows."""
    background = steps.background.T[:, :, None]
    claims_per_batch = max(1, SCORING_BATCH_ROWS // len(steps.background))

    def compute_weighted_sums(features: np.ndarray) -> np.ndarray:
        sums = np.zeros((steps.credit.shape[1], features.shape[1]))
        for start in range(0, features.shape[1], claims_per_batch):
            batch = slice(start, start + claims_per_batch)
            perturbed = np.where(
                np.isnan(background), features[:, None, batch], background
            )
            approvals = model.approvals(perturbed.reshape(len(FEATURES), -1))
            approvals_by_step = approvals.reshape(len(steps.credit), -1)
            sums[:, batch] = np.einsum("sf,sc->fc", steps.credit, approvals_by_step)
        return sums

    return claims.select(
        "claim_id",
        map_feature_batches(compute_weighted_sums, "array<double>").alias("sums"),
    )
