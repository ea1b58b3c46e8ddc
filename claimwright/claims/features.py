"""Model inputs and analysis features, built on labelled claims and their trusted lookups.

Group figures are aggregated and joined back rather than taken from windows: a third of all claims
have the diagnosis UNKNOWN, and a window would send them to one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.claims.cleaning import LOOKUP_KEYS
from claimwright.claims.labels import LABELLED_COLUMNS, billing_ratio
from claimwright.errors import DataQualityError
from claimwright.functions.numbers import money_mean, round_half_up
from claimwright.functions.rules import first_match
from claimwright.operators.cleaning import flag_sentinel
from claimwright.operators.encoding import code_book, ordinal_encode
from claimwright.operators.execution import (
    run_concurrently,
    materialize,
    with_accurate_size_stats,
    materialize_if_shuffled,
)
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import alias_columns, union_all, with_copies
from claimwright.schemas import DENIED, FEATURES, LABEL_COLUMN, UNKNOWN_CODE

HIGH_COST_RATIO = 1.5
# Severity as a number. Everything else, the unknown included, counts as moderate.
SEVERITY_SCORES = {"Mild": 1, "Moderate": 2, "Severe": 3}
# The coded attributes, and the code that stands for a missing value.
MISSING_CATEGORY_CODES = {
    "provider_specialty": 0,
    "diag_category": 0,
    "proc_region": -1,
}
LOOKUP_COLUMNS = (
    "provider_specialty",
    "diag_category",
    "diag_severity",
    "average_cost",
    "expected_cost",
    "proc_region",
)


class ClaimStarSchema(NamedTuple):
    """Labelled claims with their prices, and the two lookups that are still to be joined.

    `keys` has each claim's id, date and lookup keys, and is cheap to read. All counting is done on
    it, so the claims themselves are computed only when the result is.
    """

    claims: DataFrame
    keys: DataFrame
    specialties: DataFrame
    conditions: DataFrame
    prices: DataFrame

    @classmethod
    def of(
        cls,
        labelled: DataFrame,
        providers: DataFrame,
        diagnoses: DataFrame,
        costs: DataFrame,
        keys: DataFrame | None = None,
    ) -> ClaimStarSchema:
        if keys is None:
            keys = labelled = materialize_if_shuffled(labelled)
        prices = costs.selectExpr(
            "procedure_code", "average_cost", "expected_cost", "region AS proc_region"
        )
        return cls(
            enrich(labelled, prices, "procedure_code", counts=keys),
            keys,
            providers.selectExpr("provider_id", "specialty AS provider_specialty"),
            diagnoses.selectExpr(
                "diagnosis_code",
                "category AS diag_category",
                "severity AS diag_severity",
            ),
            prices,
        )

    def base(self) -> DataFrame:
        """Each claim with all of its lookups. A lookup without a match leaves nulls."""
        return (
            self.claims.transform(
                enrich, self.specialties, "provider_id", counts=self.keys
            )
            .transform(enrich, self.conditions, "diagnosis_code", counts=self.keys)
            .select(*LABELLED_COLUMNS, *LOOKUP_COLUMNS)
        )

    def volumes(self, how: str = "left") -> list[DataFrame]:
        """The claims' totals per provider and per diagnosis, each joined to its lookup."""
        lookups = {"provider_id": self.specialties, "diagnosis_code": self.conditions}
        return [
            _aggregate_claim_counts(self.keys, key).join(table, key, how)
            for key, table in lookups.items()
        ]

    def features(self, book: DataFrame | None = None) -> DataFrame:
        """`model_features` of the base, but with the lookups joined to counts and not to claims."""
        return _assemble_features(self.claims, *self.volumes(), book)

    def code_book(self) -> DataFrame:
        """The codes of all attribute values in the base, found without building it."""
        lookups = self.specialties, self.conditions, self.prices
        counted = (
            with_copies(self.keys, key).join(table, key)
            for key, table in zip(LOOKUP_KEYS, lookups)
        )
        return code_book(union_all(counted), list(MISSING_CATEGORY_CODES), "copies")


def add_cost_features(claims: DataFrame) -> DataFrame:
    """Compare the bill with its benchmark. Without one, the claim counts as billed at par."""
    priced = F.col("expected_cost") > 0
    surplus = F.col("billed_amount") - F.col("expected_cost")
    return claims.withColumns(
        {
            "billing_ratio": F.when(priced, billing_ratio()).otherwise(1.0),
            "cost_diff": F.when(priced, surplus).otherwise(0.0),
        }
    ).withColumn(
        "high_cost_flag", (F.col("billing_ratio") > HIGH_COST_RATIO).cast("int")
    )


def add_severity_score(claims: DataFrame) -> DataFrame:
    cases = (
        (F.col("diag_severity") == name, score)
        for name, score in SEVERITY_SCORES.items()
    )
    return claims.withColumn(
        "severity_score", first_match(cases, SEVERITY_SCORES["Moderate"])
    )


def integrity_features(claims: DataFrame) -> DataFrame:
    """The three gaps as 0/1 flags, and their sum."""
    flags = {"is_proc_missing": "procedure_code", "is_diag_missing": "diagnosis_code"}
    return (
        flag_sentinel(claims, flags, UNKNOWN_CODE)
        .withColumn("is_billed_missing", F.col("is_billed_missing").cast("int"))
        .withColumn(
            "missing_flag_count", sum(map(F.col, ["is_billed_missing", *flags]))
        )
    )


def cast_count_feature(count: Column) -> Column:
    """A count as the 32-bit feature that the models take. One that doesn't fit is an error."""
    message = F.format_string(
        "A count of %d claims does not fit a 32-bit feature", count
    )
    return (
        F.when(count > 2**31 - 1, F.raise_error(message)).otherwise(count).cast("int")
    )


def _aggregate_claim_counts(claims: DataFrame, *by: str) -> DataFrame:
    """Per group: its `count` of rows, its identified claims, and the date of the newest claim."""
    totals = alias_columns(
        count=F.count("*"), volume=F.count("claim_id"), newest=F.max("claim_date")
    )
    return claims.groupBy(*by).agg(*totals)


def compute_provider_stats(base: DataFrame, denied_value: int = DENIED) -> DataFrame:
    """Each provider's volume, denial rate, mean bill, and risk as volume times rate."""
    denials = F.count_if(F.col(LABEL_COLUMN) == denied_value)
    records = base.groupBy("provider_id").agg(
        *alias_columns(
            identified=F.count("claim_id"),
            provider_claim_count=cast_count_feature(F.count("claim_id")),
            provider_denial_rate=round_half_up(denials / F.count("*"), 4),
            provider_avg_billed=round_half_up(money_mean(F.col("billed_amount")), 4),
        )
    )
    risk = round_half_up(F.col("identified") * F.col("provider_denial_rate"), 4)
    return with_accurate_size_stats(
        records.withColumn("provider_risk_score", risk).drop("identified")
    )


def build_analysis_features(base: DataFrame) -> DataFrame:
    """Features for analysts only. The provider's record comes from the label and would leak it."""
    base = materialize_if_shuffled(base)
    return (
        enrich(base, compute_provider_stats(base), "provider_id")
        .transform(integrity_features)
        .withColumn("claim_month", F.month("claim_date"))
        .transform(
            ordinal_encode,
            "proc_region",
            MISSING_CATEGORY_CODES["proc_region"],
            code_book(base, ["proc_region"]),
        )
        .select(
            "claim_id",
            "provider_id",
            "provider_claim_count",
            "provider_denial_rate",
            "provider_avg_billed",
            "provider_risk_score",
            "missing_flag_count",
            "claim_month",
            "proc_region_enc",
        )
    )


def build_model_features(base: DataFrame, book: DataFrame | None = None) -> DataFrame:
    """The id, the twelve features and the label of every claim, whether complete or not.

    Pass the code `book` of the training data to encode later claims the same way.
    """
    base = materialize_if_shuffled(base)
    providers = _aggregate_claim_counts(base, "provider_id", "provider_specialty")
    diagnoses = _aggregate_claim_counts(
        base, "diagnosis_code", "diag_category", "diag_severity"
    )
    return _assemble_features(base, providers, diagnoses, book)


def build_lookup_features(
    providers: DataFrame, diagnoses: DataFrame, book: DataFrame | None
) -> list[DataFrame]:
    """From their volumes, the features that depend only on the provider or on the diagnosis.

    Both tables keep each key's `count` of rows and `newest` date.
    """

    def derive(volumes: DataFrame, column: str, volume: str) -> DataFrame:
        coded = ordinal_encode(
            materialize(volumes), column, MISSING_CATEGORY_CODES[column], book
        )
        coded = coded.withColumn(volume, cast_count_feature(F.col("volume"))).drop(
            column, "volume"
        )
        # Columns known to be filled let later checks for nulls run ahead of the joins.
        return materialize(coded).fillna(0)

    diagnoses = add_severity_score(diagnoses).drop("diag_severity")
    steps = [
        partial(derive, providers, "provider_specialty", "provider_claim_count"),
        partial(derive, diagnoses, "diag_category", "diag_claim_count"),
    ]
    return run_concurrently(providers.sparkSession, steps)


def add_claim_level_features(claims: DataFrame, newest: date | None) -> DataFrame:
    """Add the features that follow from a priced claim itself, and its age on the day `newest`."""
    aged = claims.withColumn("claim_age_days", F.datediff(F.lit(newest), "claim_date"))
    return integrity_features(add_cost_features(aged))


def _assemble_features(
    claims: DataFrame,
    providers: DataFrame,
    diagnoses: DataFrame,
    book: DataFrame | None,
) -> DataFrame:
    """Work out each feature once per provider or diagnosis, and hand it to their claims."""
    providers, diagnoses = build_lookup_features(providers, diagnoses, book)
    [newest] = diagnoses.agg(F.max("newest")).first()
    for key, table in {"provider_id": providers, "diagnosis_code": diagnoses}.items():
        lookup = table.drop("count", "newest")
        claims = enrich(claims, lookup, key, "inner", null_safe=True, counts=table)
    return add_claim_level_features(claims, newest).select(
        "claim_id", *FEATURES, LABEL_COLUMN
    )


def find_null_features(features: DataFrame) -> DataFrame:
    """One row per `claim_id` and `column_name` of a feature or label that is null."""
    checked = [name for name in (*FEATURES, LABEL_COLUMN) if name in features.columns]
    has_gap = reduce(or_, (F.col(name).isNull() for name in checked))
    names = F.array_compact(
        F.array(*(F.when(F.col(name).isNull(), name) for name in checked))
    )
    return features.where(has_gap).select(
        "claim_id", F.explode(names).alias("column_name")
    )


def build_feature_table(
    features: DataFrame,
    null_counts: Mapping[str, int],
    on_null: Literal["raise", "drop"] = "raise",
) -> DataFrame:
    """The rows that are fit for training, given the number of `feature_gaps` per column.

    A null label always raises. Claims with a null feature raise too, or are dropped.
    """
    refused = [LABEL_COLUMN] if on_null == "drop" else [*FEATURES, LABEL_COLUMN]
    found = [name for name in refused if null_counts.get(name)]
    if found:
        raise DataQualityError(
            f"The feature table would have nulls in {', '.join(found)}"
        )
    return features.dropna(subset=FEATURES)
