"""Convert feature attributions into the top three business-readable reasons for a decision."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.errors import MissingInputError
from claimwright.functions.numbers import round_half_up
from claimwright.ml.attribution import tree_attributions
from claimwright.ml.permutation import compute_permutation_attributions
from claimwright.ml.scoring import DENIED_STATUS, Classifier, denied_only, score_claims
from claimwright.ml.trees import BoostedModel
from claimwright.operators.profiling import value_counts
from claimwright.operators.ranking import top_k_per_group
from claimwright.operators.shaping import alias_columns
from claimwright.schemas import FEATURES

REASON_RANKS = (1, 2, 3)


class ReasonTemplates(NamedTuple):
    """Denial and approval reason text for each feature, in `FEATURES` order."""

    denial: list[str]
    approval: list[str]

    @classmethod
    def from_catalog(cls, catalog: DataFrame, strict: bool = True) -> ReasonTemplates:
        """Load each feature's templates. Missing ones raise if `strict`, else use generic text."""
        rows = (
            catalog.where(F.col("feature").isin(*FEATURES))
            .dropna(subset=["denial_text", "approval_text"])
            .groupBy("feature")
            .agg(F.min(F.array("denial_text", "approval_text")))
        )
        texts = dict(rows.collect())
        missing = [name for name in FEATURES if name not in texts]
        if missing and strict:
            raise MissingInputError(
                f"The reason catalog has no wording for {', '.join(missing)}"
            )
        for name in missing:
            texts[name] = [
                f"{name} counted {direction} this claim."
                for direction in ("against", "for")
            ]
        return cls(*map(list, zip(*(texts[name] for name in FEATURES))))

    def text(self, feature_index: Column, impact: Column) -> Column:
        return F.when(impact < 0, F.lit(self.denial)).otherwise(F.lit(self.approval))[
            feature_index
        ]


def add_top_reasons(
    attributed: DataFrame, count: int = len(REASON_RANKS), decimals: int = 6
) -> DataFrame:
    """Add `reasons`: the `index` and rounded `impact` of the top features by absolute impact.

    Ties go to the higher feature index. Does not shuffle.
    """
    impacts = {
        f"_impact_{index}": round_half_up(F.col("attributions")[index], decimals)
        for index in range(len(FEATURES))
    }
    candidates = (
        F.struct(
            *alias_columns(strength=F.abs(name), index=F.lit(index), impact=F.col(name))
        )
        for index, name in enumerate(impacts)
    )
    reasons = F.slice(F.sort_array(F.array(*candidates), asc=False), 1, count)
    return attributed.withColumns(impacts).withColumn("reasons", reasons).drop(*impacts)


def score_with_attributions(
    model: Classifier,
    claims: DataFrame,
    decision_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Score claims and add `attributions`, exact for boosted trees and sampled otherwise.

    `decision_filter` selects which decisions to return. For boosted trees, only the selected rows
    go through the expensive attribution step.
    """
    decisions = score_claims(model, claims)
    decisions = decision_filter(decisions) if decision_filter else decisions
    if isinstance(model, BoostedModel):
        return tree_attributions(model, decisions)
    attributions = compute_permutation_attributions(model, claims).withColumnRenamed(
        "claim_id", "_id"
    )
    return decisions.join(
        attributions, F.col("claim_id").eqNullSafe(F.col("_id"))
    ).drop("_id")


def build_explanations(
    attributed: DataFrame, templates: ReasonTemplates, *extra_columns: str
) -> DataFrame:
    """Return one row per decision, with the feature, text and impact of each top reason."""
    reason_columns = {}
    for rank in REASON_RANKS:
        reason = F.col("reasons")[rank - 1]
        reason_columns[f"reason_{rank}_feature"] = F.lit(list(FEATURES))[
            reason["index"]
        ]
        reason_columns[f"reason_{rank}_text"] = templates.text(
            reason["index"], reason["impact"]
        )
        reason_columns[f"reason_{rank}_impact"] = reason["impact"]
    return add_top_reasons(attributed).select(
        *extra_columns,
        "claim_id",
        round_half_up(F.col("denial_probability"), 4).alias("denial_probability"),
        "predicted_status",
        *alias_columns(**reason_columns),
    )


def most_confident(decisions: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most confident predictions per status, ranked by probability at 4 decimals."""
    probability = round_half_up(F.col("denial_probability"), 4)
    sort_key = F.when(
        F.col("predicted_status") == DENIED_STATUS, -probability
    ).otherwise(probability)
    return top_k_per_group(decisions, ["predicted_status"], [sort_key, "claim_id"], k)


def count_primary_reasons(
    explanations: DataFrame, templates: ReasonTemplates
) -> DataFrame:
    """Count denied claims by their top reason's feature, and add that feature's denial text."""
    primary_reasons = denied_only(explanations).select(
        F.col("reason_1_feature").alias("feature")
    )
    denial_texts = F.map_from_arrays(F.lit(list(FEATURES)), F.lit(templates.denial))
    counts = value_counts(
        primary_reasons, ["feature"], name="claim_count", share="pct_of_denied"
    )
    return counts.withColumn("business_reason", denial_texts[F.col("feature")])
