"""Classifier interfaces and helpers that convert predicted probabilities into decisions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError
from claimwright.functions.rules import first_match
from claimwright.operators.checks import require_columns
from claimwright.operators.shaping import create_local_df
from claimwright.schemas import APPROVED, DENIED, FEATURES

DENIED_STATUS = "DENIED"
APPROVED_STATUS = "APPROVED"
DECISION_COLUMNS = ("denial_probability", "predicted_status", "risk_level")
# The denial probability that a claim must exceed for each risk level above LOW.
RISK_LEVELS = {"HIGH": 0.6, "MEDIUM": 0.35}


class Classifier(Protocol):
    """A fitted model that predicts claim denial."""

    def score(self, claims: DataFrame) -> DataFrame:
        """Add `denial_probability` and `predicted_flag`."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Persist everything needed for scoring."""


@runtime_checkable
class BatchClassifier(Protocol):
    """A model that can also score a NumPy feature matrix inside a Spark task."""

    def approvals(self, features: np.ndarray) -> np.ndarray:
        """Return the approval probability for each claim (matrix column)."""


def map_feature_batches(
    batch_fn: Callable[[np.ndarray], np.ndarray], return_type: str
) -> Column:
    """Apply `batch_fn` to the feature columns as an Arrow UDF.

    `batch_fn` receives a matrix with one row per feature and one column per claim. It returns
    either one value per claim, or a matrix with one column per claim, converted to an array column.
    """

    def evaluate(*columns: pa.Array) -> pa.Array:
        for name, column in zip(FEATURES, columns):
            if column.null_count:
                raise DataQualityError(f"A claim cannot be scored without its {name}")
        result = batch_fn(
            np.array([column.to_numpy() for column in columns], dtype=np.float64)
        )
        if result.ndim == 1:
            return pa.array(result)
        offsets = np.arange(0, result.size + 1, len(result), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.T.ravel())

    return F.arrow_udf(evaluate, return_type)(*FEATURES)


def with_prediction(claims: DataFrame, denial_probability: Column) -> DataFrame:
    """Add `denial_probability` and `predicted_flag`, predicting denial at 0.5 or above."""
    flag = F.when(F.col("denial_probability") >= 0.5, DENIED).otherwise(APPROVED)
    scored = claims.withColumn("denial_probability", denial_probability)
    return scored.withColumn("predicted_flag", flag)


def build_importance_table(spark: SparkSession, gains: np.ndarray) -> DataFrame:
    """Normalize `gains`, given in `FEATURES` order, into a feature importance table."""
    importances = gains / (gains.sum() or 1)
    return create_local_df(
        spark, zip(FEATURES, importances), "feature string, importance double"
    )


def score_claims(model: Classifier, claims: DataFrame) -> DataFrame:
    """Add the denial probability, predicted status and risk level. Supports streaming input."""
    require_columns(claims, FEATURES, "the claims to score")
    status = F.when(F.col("predicted_flag") == DENIED, DENIED_STATUS).otherwise(
        APPROVED_STATUS
    )
    risk_rules = (
        (F.col("denial_probability") > threshold, level)
        for level, threshold in RISK_LEVELS.items()
    )
    return model.score(claims).withColumns(
        {"predicted_status": status, "risk_level": first_match(risk_rules, "LOW")}
    )


def denied_only(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("predicted_status") == DENIED_STATUS)
