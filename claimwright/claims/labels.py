"""Rule-based training labels. A label of 0 means the claim is denied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.numbers import deterministic_uniform, percent, round_half_up
from claimwright.functions.rules import first_match
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import with_copies
from claimwright.schemas import DENIED, LABEL_COLUMN

DENIAL_SCORE_THRESHOLD = 5
LABEL_NOISE_RATE = 0.02
EXPECTED_DENIAL_PCT = (5, 50)

# Risk points added when the billing ratio exceeds each threshold.
OVERBILLING_POINTS = {2.0: 4, 1.5: 2}
# Maximum score for each risk tier below Critical.
RISK_TIERS = {"None": 0, "Low": 2, "Medium": 4, "High": 6}

# Scores, ratios and tiers are deliberately excluded to prevent target leakage.
LABELLED_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "diagnosis_code",
    "procedure_code",
    "billed_amount",
    "is_billed_missing",
    "claim_date",
    LABEL_COLUMN,
)


def billing_ratio() -> Column:
    """Return billed amount / expected cost to 4 decimals, or null unless the cost is positive."""
    expected_cost = F.col("expected_cost")
    return F.when(
        expected_cost > 0,
        round_half_up(F.try_divide("billed_amount", expected_cost), 4),
    )


def risk_tier(score: Column, tiers: Mapping[str, int] = RISK_TIERS) -> Column:
    return first_match(
        ((score <= max_score, tier) for tier, max_score in tiers.items()), "Critical"
    )


def threshold_label(
    score: Column, threshold: int = DENIAL_SCORE_THRESHOLD, denied_value: int = DENIED
) -> Column:
    return F.when(score >= threshold, denied_value).otherwise(1 - denied_value)


def risk_scores(
    claims: DataFrame, costs: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Add overbilling points, the final risk score, its tier and `rule_flag` to cleaned claims.

    `keys` optionally provides the claims' join keys in a DataFrame that is cheaper to count.
    """
    expected_costs = costs.select("procedure_code", "expected_cost")
    ratio = F.col("billing_ratio")
    score = F.col("final_risk_score")
    points = first_match(
        ((ratio > threshold, p) for threshold, p in OVERBILLING_POINTS.items()), 0
    )
    return (
        enrich(claims, expected_costs, "procedure_code", counts=keys)
        .withColumn("billing_ratio", billing_ratio())
        .withColumn("billing_points", points)
        .withColumn(
            "final_risk_score", F.col("pre_risk_score") + F.col("billing_points")
        )
        .withColumns(
            {"risk_tier": risk_tier(score), "rule_flag": threshold_label(score)}
        )
    )


def flip_labels(
    df: DataFrame, key: str, rate: float = LABEL_NOISE_RATE, seed: int = 42
) -> DataFrame:
    """Flip each 0/1 label with probability `rate`, deterministically for a given key and seed."""
    should_flip = deterministic_uniform(key, "noise", seed) < rate
    return df.withColumn(
        LABEL_COLUMN,
        F.when(should_flip, 1 - F.col(LABEL_COLUMN)).otherwise(F.col(LABEL_COLUMN)),
    )


def labelled_claims(
    claims: DataFrame,
    costs: DataFrame,
    noise_rate: float = LABEL_NOISE_RATE,
    seed: int = 42,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Label cleaned claims, adding label noise so a model cannot simply memorise the rules."""
    labelled_df = risk_scores(claims, costs, keys).withColumnRenamed(
        "rule_flag", LABEL_COLUMN
    )
    if noise_rate:
        labelled_df = flip_labels(labelled_df, "claim_id", noise_rate, seed)
    return labelled_df.select(*LABELLED_COLUMNS)


def compute_score_distribution(scored_df: DataFrame) -> DataFrame:
    """Count claims per score before (`stage` 'pre') and after ('final') overbilling points."""
    stage_scores = scored_df.withColumnsRenamed(
        {"pre_risk_score": "pre", "final_risk_score": "final"}
    )
    counts = (
        with_copies(stage_scores, "pre", "final")
        .unpivot("copies", ["pre", "final"], "stage", "score")
        .groupBy("stage", "score")
        .agg(F.sum("copies").alias("claim_count"))
    )
    tier = F.when(F.col("stage") == "final", risk_tier(F.col("score")))
    pct = percent(
        F.col("claim_count"), F.sum("claim_count").over(Window.partitionBy("stage")), 1
    )
    return counts.select(
        "stage", "score", tier.alias("risk_tier"), "claim_count", pct.alias("pct")
    )
