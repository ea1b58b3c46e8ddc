"""Statistics of historical claims, persisted separately to compute features for new claims."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.claims import cleaning, features
from claimwright.operators.execution import (
    run_concurrently,
    materialize,
    temporary_stages,
)
from claimwright.operators.joins import enrich
from claimwright.schemas import FEATURES
from claimwright.sources import filesystem
from claimwright.sources.tables import ClaimTables
from claimwright.sources.workspace import Workspace

STATISTICS_DIR = "claim_statistics"
# Default features for providers and diagnoses absent from both historical claims and lookup tables.
UNSEEN_KEY_DEFAULTS = {
    "provider_claim_count": 0,
    "provider_specialty_enc": 0,
    "diag_claim_count": 0,
    "diag_category_enc": 0,
    "severity_score": features.SEVERITY_SCORES["Moderate"],
}


class ClaimStatistics(NamedTuple):
    """Median amounts, expected costs, per-key features, category codes and latest claim date."""

    medians: DataFrame
    benchmarks: DataFrame
    providers: DataFrame
    diagnoses: DataFrame
    code_book: DataFrame
    newest: DataFrame

    @classmethod
    def save(cls, workspace: Workspace, raw: ClaimTables) -> None:
        """Compute and persist statistics from the raw tables, writing the latest date last."""
        spark = workspace.spark
        steps = [
            lambda: materialize(cleaning.normalize_claims(raw.claims)),
            lambda: materialize(cleaning.clean_providers(raw.providers)),
            lambda: materialize(cleaning.clean_diagnoses(raw.diagnoses)),
            lambda: materialize(cleaning.clean_costs(raw.procedure_costs)),
        ]
        with temporary_stages(spark):
            normalized_df, *lookups = run_concurrently(spark, steps)
            star_schema = features.ClaimStarSchema.of(
                cleaning.with_known_keys(normalized_df), *lookups
            )
            steps = [
                partial(cleaning.amount_medians, normalized_df),
                star_schema.code_book,
            ]
            medians, category_codes = run_concurrently(spark, steps)
            # Use a full outer join so providers and diagnoses with no claims keep their attributes.
            providers, diagnoses = features.build_lookup_features(
                *star_schema.volumes("full"), category_codes
            )
            benchmarks = star_schema.prices.select("procedure_code", "expected_cost")
            latest_date_df = diagnoses.agg(F.max("newest").alias("claim_date"))
            lookup_features = (
                table.drop("count", "newest") for table in (providers, diagnoses)
            )
            *writes, final_write = (
                partial(workspace.save_folder, f"{STATISTICS_DIR}/{name}", table)
                for name, table in zip(
                    cls._fields,
                    [
                        medians,
                        benchmarks,
                        *lookup_features,
                        category_codes,
                        latest_date_df,
                    ],
                )
            )
            run_concurrently(spark, writes)
            final_write()

    @classmethod
    def exist_in(cls, workspace: Workspace) -> bool:
        folders = (workspace.path(STATISTICS_DIR, name) for name in cls._fields)
        return all(
            filesystem.is_committed(workspace.spark, folder) for folder in folders
        )

    @classmethod
    def load(cls, workspace: Workspace) -> ClaimStatistics:
        return cls(
            *(workspace.folder(f"{STATISTICS_DIR}/{name}") for name in cls._fields)
        )

    def features(self, normalized_df: DataFrame) -> DataFrame:
        """Return the id and features of persisted normalized claims, each computed independently."""
        claims = cleaning.impute_claims(normalized_df, self.medians)
        keys = cleaning.with_known_keys(normalized_df)
        lookups = self.providers, self.diagnoses, self.benchmarks
        for key, lookup in zip(cleaning.LOOKUP_KEYS, lookups):
            claims = enrich(claims, lookup, key, counts=keys)
        latest_date = self.newest.first().claim_date
        return features.add_claim_level_features(
            claims.fillna(UNSEEN_KEY_DEFAULTS), latest_date
        ).select("claim_id", *FEATURES)
