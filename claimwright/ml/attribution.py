"""Exact Shapley values for tree models: each feature's contribution to a claim's margin.

Negative values push the prediction toward denial. Attribution adds two columns: `attributions`, an
array in feature order, and `base_value`, the expected margin that they are relative to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numbers import round_half_up
from claimwright.ml.trees import FEATURE_INDEX, BoostedModel, Tree, map_feature_batches
from claimwright.operators.ranking import top_k
from claimwright.operators.shaping import aggregate_to_rows, alias_columns
from claimwright.schemas import FEATURES


class PathCondition(NamedTuple):
    """A decision path's bounds on one feature, and the fraction of cover that satisfies them."""

    at_least: float = -np.inf
    below: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    value: float
    conditions: dict[int, PathCondition]


def _iter_leaves(
    tree: Tree, node_id: int, conditions: dict[int, PathCondition]
) -> Iterator[Leaf]:
    node = tree[node_id]
    if node.feature is None:
        yield Leaf(node.leaf_value, conditions)
        return
    feature = FEATURE_INDEX[node.feature]
    lower, upper, cover_fraction = conditions.get(feature, PathCondition())
    child_bounds = {
        node.left_node: (lower, min(upper, node.threshold)),
        node.right_node: (max(lower, node.threshold), upper),
    }
    for child, bounds in child_bounds.items():
        child_condition = PathCondition(
            *bounds, cover_fraction * tree[child].cover / node.cover
        )
        yield from _iter_leaves(tree, child, {**conditions, feature: child_condition})


def _build_shapley_table(
    leaf: Leaf, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Tabulate the Shapley value of each leaf feature for every bitmask of satisfied conditions.

    A leaf contributes its value times one factor per feature: 1 or 0 if the feature is known, and
    its cover fraction otherwise. For such a product, a feature's Shapley value is the change in its
    own factor times the integral of the other factors as they all move from unknown to known (Owen,
    1972). The integrand is a polynomial, so Gaussian quadrature with the given `points` is exact.
    """
    fractions = np.array([condition.share for condition in leaf.conditions.values()])[
        :, None
    ]
    is_met = (np.arange(2 ** len(fractions)) >> np.arange(len(fractions))[:, None]) & 1
    factors = fractions + (is_met - fractions) * points[:, None, None]
    other_factors = factors.prod(axis=1, keepdims=True) / factors
    return (
        leaf.value
        * (is_met - fractions)
        * (other_factors * weights[:, None, None]).sum(axis=0)
    )


def _sum_leaf_attributions(leaves: list[Leaf], features: np.ndarray) -> np.ndarray:
    points, weights = np.polynomial.legendre.leggauss(len(FEATURES) // 2 + 1)
    totals = np.zeros_like(features)
    for leaf in leaves:
        table = _build_shapley_table(leaf, (points + 1) / 2, weights / 2)
        bitmask = np.zeros(features.shape[1], np.min_scalar_type(table.shape[1] - 1))
        for feature, (lower, upper, _) in reversed(leaf.conditions.items()):
            is_met = (features[feature] >= lower) & (features[feature] < upper)
            bitmask += bitmask + is_met.view(np.uint8)
        for feature, values in zip(
            leaf.conditions, table.take(bitmask, axis=1, mode="clip")
        ):
            totals[feature] += values
    return totals


def tree_attributions(model: BoostedModel, claims: DataFrame) -> DataFrame:
    """Add exact Shapley values of the margin, marginalizing unknown features by node cover."""
    if not isinstance(model, BoostedModel):
        raise TypeError(
            "Exact attributions need boosted trees; use the sampled ones instead"
        )
    leaves = [leaf for tree in model.trees for leaf in _iter_leaves(tree, 0, {})]
    base_value = sum(
        leaf.value * np.prod([c.share for c in leaf.conditions.values()])
        for leaf in leaves
    )
    compute = partial(
        _sum_leaf_attributions, [leaf for leaf in leaves if leaf.conditions]
    )
    return claims.withColumns(
        {
            "attributions": map_feature_batches(compute, "array<double>"),
            "base_value": F.lit(float(base_value)),
        }
    )


def compute_global_importance(attributions_df: DataFrame) -> DataFrame:
    """Rank the features by their mean absolute attribution."""

    def build_importance_columns(index: int, name: str) -> list[Column]:
        mean = F.avg(F.abs(F.col("attributions")[index]))
        return alias_columns(
            feature=F.lit(name), mean_abs_attribution=round_half_up(mean, 6)
        )

    means_df = aggregate_to_rows(
        attributions_df, starmap(build_importance_columns, enumerate(FEATURES))
    )
    ranked_df = top_k(
        means_df, [F.desc("mean_abs_attribution"), "feature"], len(FEATURES)
    )
    return ranked_df.select(*means_df.columns, F.col("place").alias("importance_rank"))


def by_feature(attributions_df: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per claim and feature, with its `attribution` and the given columns."""
    # A non-outer explode would add an empty-array filter, which computes the attributions twice.
    exploded = F.posexplode_outer("attributions").alias("index", "attribution")
    exploded_df = attributions_df.select("claim_id", *columns, exploded)
    feature = F.lit(list(FEATURES))[F.col("index")]
    return exploded_df.select(
        "claim_id", feature.alias("feature"), "attribution", *columns
    )
