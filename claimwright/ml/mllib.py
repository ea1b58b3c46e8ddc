"""Logistic regression and random forest training with Spark ML, within its scaling limits."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.ml.examples import SEED, ClassCounts
from claimwright.ml.groves import GroveModel, refit_forest
from claimwright.ml.passes import training_set
from claimwright.ml.scoring import build_importance_table, with_prediction
from claimwright.operators.execution import repartition_if_small
from claimwright.schemas import DENIED, FEATURES, LABEL_COLUMN

# The maximum tree depth that Spark ML supports.
MAX_TREE_DEPTH = 30
# Spark ML caches four bytes per claim per tree. Above this row count, train on binned blocks.
MAX_SPARK_ML_ROWS = 250_000
FEATURE_SUBSET_STRATEGIES = {"sqrt": math.sqrt, "log2": math.log2}
CLASSIFIER_COLUMNS = {
    "labelCol": LABEL_COLUMN,
    "weightCol": "_weight",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw_prediction",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. A `max_depth` of None means `MAX_TREE_DEPTH`."""

    trees: int = 200
    max_depth: int | None = 8
    min_leaf: int = 4
    split_features: str = "sqrt"

    @property
    def depth_limit(self) -> int:
        return self.max_depth or MAX_TREE_DEPTH

    @property
    def features_tried(self) -> int:
        return math.ceil(FEATURE_SUBSET_STRATEGIES[self.split_features](len(FEATURES)))


@dataclass(frozen=True)
class MllibModel:
    """A fitted Spark ML pipeline of feature preprocessing stages and a classifier."""

    stages: PipelineModel

    def score(self, claims: DataFrame) -> DataFrame:
        scored = self.stages.transform(claims).select(*claims.columns, "_probability")
        probability = vector_to_array(F.col("_probability"))[DENIED]
        return with_prediction(scored, probability).drop("_probability")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return a random forest's feature importances (mean decrease in impurity)."""
        return build_importance_table(
            spark, self.stages.stages[-1].featureImportances.toArray()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.stages.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MllibModel:
        return cls(PipelineModel.load(folder))


def _fit_balanced(
    train: DataFrame, class_counts: ClassCounts, *stages: Estimator
) -> MllibModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_vector")
    weighted = train.withColumn("_weight", class_counts.weight_column())
    return MllibModel(Pipeline(stages=[assembler, *stages]).fit(weighted))


def fit_logistic(
    train: DataFrame, c: float = 1.0, max_iterations: int = 1000
) -> MllibModel:
    """Fit a class-balanced logistic regression with an L2 penalty of ||w||^2 / (2c).

    The penalty is defined on features scaled by their population standard deviation. Spark uses
    the sample standard deviation and averages the loss, so `regParam` is adjusted to compensate.
    """
    class_counts = ClassCounts.of(train).require_both()
    num_rows = sum(class_counts)
    scaler = StandardScaler(inputCol="_vector", outputCol="_scaled", withMean=True)
    regression = LogisticRegression(
        featuresCol="_scaled",
        regParam=(num_rows - 1) / num_rows / (c * num_rows),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-7,
        **CLASSIFIER_COLUMNS,
    )
    return _fit_balanced(train, class_counts, scaler, regression)


def fit_forest(
    train: DataFrame, settings: ForestSettings = ForestSettings()
) -> MllibModel | GroveModel:
    """Fit a random forest with balanced class weights.

    Large inputs use the `groves` trainer, which recomputes bootstrap samples to avoid storing them.
    """
    class_counts = ClassCounts.of(train).require_both()
    if (
        sum(class_counts) > MAX_SPARK_ML_ROWS
        and settings.split_features in FEATURE_SUBSET_STRATEGIES
    ):
        with training_set(train.withColumn("fold", F.lit(0))) as training_data:
            return refit_forest(training_data, settings)
    forest = RandomForestClassifier(
        featuresCol="_vector",
        numTrees=settings.trees,
        maxDepth=settings.depth_limit,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy=settings.split_features,
        seed=SEED,
        **CLASSIFIER_COLUMNS,
    )
    # Bootstrap sampling depends on row order, so sort to keep it deterministic across retries.
    sorted_train = repartition_if_small(train, "claim_id").sortWithinPartitions(
        "claim_id"
    )
    return _fit_balanced(sorted_train, class_counts, forest)
