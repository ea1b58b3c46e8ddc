"""Training data preparation: label filtering, splitting, feature scaling and class weighting."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError
from claimwright.functions.rules import first_match
from claimwright.operators.checks import require_columns
from claimwright.operators.execution import materialize
from claimwright.operators.sampling import stratified_split
from claimwright.schemas import APPROVED, DENIED, FEATURES, LABEL_COLUMN

NUM_FOLDS = 5
SEED = 42

ClassWeighting = Literal["balanced", "ratio", "none"]


class ClassCounts(NamedTuple):
    """Row counts, indexed by label."""

    denied: int
    approved: int

    @classmethod
    def of(cls, claims: DataFrame) -> ClassCounts:
        label = F.col(LABEL_COLUMN)
        return cls(
            *claims.agg(
                F.count_if(label == DENIED), F.count_if(label == APPROVED)
            ).first()
        )

    def require_both(self) -> ClassCounts:
        if not all(self):
            raise DataQualityError(
                f"Training needs claims of both classes, but got {self}"
            )
        return self

    def weights(self, weighting: ClassWeighting = "balanced") -> tuple[float, float]:
        """Return the class weights, indexed by label.

        'balanced' gives each class half of the total weight. 'ratio' weights approved claims by the
        approved-to-denied ratio, which favours the majority class and exists for comparison only.
        """
        if weighting == "balanced":
            return tuple(sum(self) / (2 * max(count, 1)) for count in self)
        return 1.0, self.approved / max(self.denied, 1) if weighting == "ratio" else 1.0

    def weight_column(self, weighting: ClassWeighting = "balanced") -> Column:
        """Return a column with each row's class weight, or null if its label is not valid."""
        weights = enumerate(self.weights(weighting))
        return first_match(
            (F.col(LABEL_COLUMN) == label, weight) for label, weight in weights
        )


def is_labelled() -> Column:
    return F.col(LABEL_COLUMN).isNotNull() & F.col(LABEL_COLUMN).isin(DENIED, APPROVED)


def select_labelled(claims: DataFrame) -> DataFrame:
    """Select the ID, features and label of claims with a valid label."""
    columns = ["claim_id", *FEATURES, LABEL_COLUMN]
    require_columns(claims, columns, "the training data")
    return claims.where(is_labelled()).select(*columns)


def split_examples(
    claims: DataFrame, test: float, validation: float = 0.0
) -> DataFrame:
    """Assign each labelled claim a `subset` and `fold`, and materialize the result for reuse."""
    split_df = stratified_split(
        select_labelled(claims),
        "claim_id",
        LABEL_COLUMN,
        test,
        validation,
        NUM_FOLDS,
        SEED,
    )
    return materialize(split_df)


def subset(examples: DataFrame, *names: str) -> DataFrame:
    return examples.where(F.col("subset").isin(*names))


def standardize(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Standardize the features using the training set's mean and population standard deviation.

    Features with zero variance in the training set are centred but not scaled.
    """
    stats = train_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - F.lit(mean)) / (stddev or 1.0)
            for name, (mean, stddev) in zip(FEATURES, stats)
        }
    )
