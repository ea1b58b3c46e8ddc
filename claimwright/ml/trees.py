"""Boosted tree models and their storage format, a table with one row per tree.

A claim goes left at a split when its feature value is below the threshold. The sum of its leaf
values is its margin, the log-odds of approval.

Trees are evaluated on Arrow batches. As nested CASE expressions they exceed the JVM's method size
limit for compilation and run over ten times slower.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError, MissingInputError
from claimwright.ml.scoring import map_feature_batches
from claimwright.operators.shaping import alias_columns, create_local_df
from claimwright.schemas import APPROVED, DENIED, FEATURES

# Models are serialized to every executor, so cap the number of nodes loaded at once.
MAX_NODES = 2_000_000

TREE_LAYOUT = (
    "tree_id bigint, run_id string, nodes array<struct<node: int, feature: string, "
    "threshold: double, left_node: int, right_node: int, leaf_value: double, cover: double, "
    "gain: double>>"
)
FEATURE_INDEX = {name: index for index, name in enumerate(FEATURES)}


class Node(NamedTuple):
    """A split node, or a leaf if `feature` is None. `cover` is its total training weight."""

    node: int
    feature: str | None = None
    threshold: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None
    cover: float | None = None
    gain: float | None = None


Tree = Sequence[Node]


def predicted_flag(margin: Column) -> Column:
    return F.when(margin <= 0, DENIED).otherwise(APPROVED)


@dataclass(frozen=True)
class BoostedModel:
    trees: Sequence[Tree]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the margin for each claim (column) of a feature matrix."""
        total = np.zeros(features.shape[1])
        split_cache: dict[tuple[str, float], np.ndarray] = {}
        for tree in self.trees:
            leaf_values = np.array([node.leaf_value or 0.0 for node in tree])
            total += leaf_values.take(
                _find_leaf_indices(tree, 0, features, split_cache)
            )
        return total

    def approvals(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(self.margins(features) / 2)

    def score(self, claims: DataFrame) -> DataFrame:
        """Add `margin`, `denial_probability` and `predicted_flag`."""
        margin = F.col("margin")
        return claims.withColumn(
            "margin", map_feature_batches(self.margins, "double")
        ).withColumns(
            {
                "denial_probability": 1 / (1 + F.exp(margin)),
                "predicted_flag": predicted_flag(margin),
            }
        )

    def to_table(self, spark: SparkSession, run_id: str = "model") -> DataFrame:
        rows = (
            (tree_id, run_id, list(tree)) for tree_id, tree in enumerate(self.trees)
        )
        return create_local_df(spark, rows, TREE_LAYOUT)

    def importances(self, spark: SparkSession) -> DataFrame:
        return compute_feature_importance(self.to_table(spark)).select(
            "feature", "importance"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.to_table(spark).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedModel:
        return load_model(spark.read.schema(TREE_LAYOUT).parquet(folder), "model")


def _find_leaf_indices(
    tree: Tree,
    index: int,
    features: np.ndarray,
    split_cache: dict[tuple[str, float], np.ndarray],
) -> np.ndarray:
    """Return each claim's leaf index under a node, using branchless small-integer arithmetic.

    `split_cache` stores the mask of claims that go right at each split, since trees share splits.
    """
    node = tree[index]
    if node.feature is None:
        return np.array([index], dtype=np.min_scalar_type(len(tree)))
    split_key = node.feature, node.threshold
    if split_key not in split_cache:
        split_cache[split_key] = (
            features[FEATURE_INDEX[node.feature]] >= node.threshold
        ).view(np.uint8)
    left = _find_leaf_indices(tree, node.left_node, features, split_cache)
    right = _find_leaf_indices(tree, node.right_node, features, split_cache)
    return left + split_cache[split_key] * (right - left)


def load_models(trees: DataFrame) -> dict[str, BoostedModel]:
    """Load all models from a tree table, keyed by run id."""
    node_count = trees.agg(F.sum(F.size("nodes"))).first()[0] or 0
    if node_count > MAX_NODES:
        raise DataQualityError(
            f"The models have {node_count} nodes; load at most {MAX_NODES} at once"
        )
    rows = sorted(
        trees.select("run_id", "tree_id", "nodes").collect(), key=lambda row: row[:2]
    )
    return {
        run_id: BoostedModel(
            [[Node(**node.asDict()) for node in row.nodes] for row in run_rows]
        )
        for run_id, run_rows in groupby(rows, key=lambda row: row.run_id)
    }


def load_model(trees: DataFrame, run_id: str) -> BoostedModel:
    models = load_models(trees.where(F.col("run_id") == run_id))
    if not models:
        raise MissingInputError(f"There is no model with the run id {run_id!r}")
    return models[run_id]


def score_with_all_models(
    models: dict[str, BoostedModel], claims: DataFrame
) -> DataFrame:
    """Return `margin` and `predicted_flag` for each claim and `run_id`, in a single scan."""
    if not models:
        raise MissingInputError("There is no stored model")

    def compute_margins(features: np.ndarray) -> np.ndarray:
        return np.array([model.margins(features) for model in models.values()])

    margins = F.posexplode(map_feature_batches(compute_margins, "array<double>")).alias(
        "run_id", "margin"
    )
    return claims.select("*", margins).withColumns(
        {
            "run_id": F.lit(list(models))[F.col("run_id")],
            "predicted_flag": predicted_flag(F.col("margin")),
        }
    )


def compute_feature_importance(trees: DataFrame) -> DataFrame:
    """Rank the features used in each run by mean split gain, normalized within the run."""
    run_window = Window.partitionBy("run_id")
    rank_window = run_window.orderBy(F.desc("importance"), "feature")
    return (
        trees.select("run_id", F.inline("nodes"))
        .where(F.col("feature").isNotNull())
        .groupBy("run_id", "feature")
        .agg(*alias_columns(split_count=F.count("*"), mean_gain=F.avg("gain")))
        .withColumn(
            "importance", F.try_divide("mean_gain", F.sum("mean_gain").over(run_window))
        )
        .withColumn("importance_rank", F.row_number().over(rank_window))
    )
