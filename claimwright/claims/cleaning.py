"""Cleaned layer: deduplicate by key, normalize values, and flag nulls before imputing them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from claimwright.functions.rules import Rule, sum_rule_points
from claimwright.functions.text import clean_code
from claimwright.operators import cleaning
from claimwright.operators.dedup import dedup_by_key
from claimwright.operators.execution import materialize, materialize_if_shuffled
from claimwright.operators.joins import enrich
from claimwright.operators.profiling import null_count
from claimwright.operators.quantiles import SKETCH_ACCURACY
from claimwright.operators.shaping import (
    alias_columns,
    join_summaries,
    union_with_label,
)
from claimwright.schemas import (
    CLAIMS,
    COSTS,
    DATASETS,
    DIAGNOSES,
    LABEL_COLUMN,
    INGESTION_TIME_COLUMN,
    PROVIDERS,
    UNKNOWN_CODE,
    UNKNOWN_NAME,
    Dataset,
)
from claimwright.sources.tables import ClaimTables

LOOKUP_KEYS = ("provider_id", "diagnosis_code", "procedure_code")

# Canonical severity values and the source values that map to each.
SEVERITY_ALIASES = {
    "Mild": ("MILD", "LOW"),
    "Moderate": ("MODERATE", "MEDIUM"),
    "Severe": ("SEVERE", "HIGH", "CRITICAL"),
}

# Each missing-value flag is set when all of its columns are null.
MISSING_FLAG_COLUMNS = {
    "is_billed_missing": ["billed_amount"],
    "is_proc_missing": ["procedure_code"],
    "is_diag_missing": ["diagnosis_code"],
    "is_provider_missing": ["provider_id"],
    "is_date_missing": ["claim_date"],
    "is_both_missing": ["billed_amount", "procedure_code"],
    "is_total_blackout": ["procedure_code", "provider_id"],
}

# Risk points added for each missing-value flag.
MISSING_FLAG_POINTS = {
    "is_proc_missing": 3,
    "is_billed_missing": 2,
    "is_diag_missing": 2,
    "is_provider_missing": 2,
    "is_date_missing": 1,
    "is_total_blackout": 1,
}

# Lookup table columns whose nulls are imputed during cleaning.
IMPUTED_COLUMNS = {
    PROVIDERS.table: ("location", "specialty"),
    DIAGNOSES.table: ("category",),
    COSTS.table: ("expected_cost", "average_cost", "region"),
}


def current_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest row for each normalized key, leaving non-key columns unchanged.

    Deduplicating on the raw key would keep variant spellings and cause fan-out in later joins.
    """
    selected_df = raw.select(*dataset.columns, INGESTION_TIME_COLUMN)
    latest_df = dedup_by_key(
        selected_df, [clean_code(dataset.key)], order_by=[INGESTION_TIME_COLUMN]
    )
    return cleaning.normalize_codes(latest_df, [dataset.key])


def clean_providers(raw: DataFrame) -> DataFrame:
    return (
        current_rows(raw, PROVIDERS)
        .transform(cleaning.normalize_names, ["doctor_name", "specialty", "location"])
        .transform(cleaning.fill_sentinel, ["specialty", "location"], UNKNOWN_NAME)
        .select(*PROVIDERS.columns)
    )


def clean_diagnoses(raw: DataFrame) -> DataFrame:
    return (
        current_rows(raw, DIAGNOSES)
        .transform(cleaning.normalize_names, ["category"])
        .transform(cleaning.fill_sentinel, ["category"], UNKNOWN_NAME)
        .transform(cleaning.map_vocabulary, "severity", SEVERITY_ALIASES, UNKNOWN_NAME)
        .select(*DIAGNOSES.columns)
    )


def clean_costs(raw: DataFrame) -> DataFrame:
    """Deduplicate procedure costs and impute missing costs with the regional median.

    Null regions are filled last so they are not grouped with a source value of 'Unknown'.
    """
    return (
        current_rows(raw, COSTS)
        .transform(cleaning.normalize_names, ["region"])
        .transform(
            cleaning.impute_group_median, ["average_cost", "expected_cost"], by="region"
        )
        .transform(cleaning.fill_sentinel, ["region"], UNKNOWN_NAME)
        .select(*COSTS.columns)
    )


def normalize_claims(raw: DataFrame) -> DataFrame:
    """Deduplicate claims, normalize codes, and set invalid dates and negative amounts to null."""
    return (
        current_rows(raw, CLAIMS)
        .drop(LABEL_COLUMN, INGESTION_TIME_COLUMN)
        .transform(cleaning.normalize_codes, ["patient_id", *LOOKUP_KEYS])
        .transform(cleaning.cast_columns, {"claim_date": DateType()})
        .withColumn("was_negative", F.col("billed_amount") < 0)
        .transform(cleaning.null_negative, "billed_amount")
    )


def add_missing_flags(claims: DataFrame) -> DataFrame:
    return cleaning.flag_missing(claims, MISSING_FLAG_COLUMNS)


def pre_risk_score(claims: DataFrame) -> DataFrame:
    """Add `pre_risk_score`, the total risk points for missing fields (0 to 11)."""
    rules = [
        Rule(flag, points, F.col(flag)) for flag, points in MISSING_FLAG_POINTS.items()
    ]
    return claims.withColumn("pre_risk_score", sum_rule_points(rules))


def impute_claims(tidy: DataFrame, medians: DataFrame | None = None) -> DataFrame:
    """Flag, impute and score missing values in normalized claims.

    Equivalent to `clean_claims` without its two region columns, which avoids the provider join.
    Missing amounts are imputed from `medians`, which defaults to `amount_medians` of the input.
    """
    tidy = materialize_if_shuffled(tidy.drop("was_negative"))
    medians = amount_medians(tidy) if medians is None else medians
    return (
        add_missing_flags(tidy)
        .transform(
            cleaning.fill_with_medians, "billed_amount", "procedure_code", medians
        )
        .transform(with_known_keys)
        .transform(pre_risk_score)
    )


def amount_medians(tidy: DataFrame) -> DataFrame:
    return cleaning.group_medians(tidy, "billed_amount", by="procedure_code")


def with_known_keys(claims: DataFrame) -> DataFrame:
    """Fill null lookup keys with the `UNKNOWN_CODE` sentinel.

    Applied to persisted normalized claims, this yields the cleaned claims' keys without a join.
    """
    return cleaning.fill_sentinel(claims, LOOKUP_KEYS, UNKNOWN_CODE)


def fill_missing_region(
    claims: DataFrame, providers: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Fall back to the provider's location for claims with no procedure, and so no cost region."""
    locations = providers.select(
        "provider_id", F.col("location").alias("provider_location")
    )
    fallback = F.coalesce("provider_location", F.lit(UNKNOWN_NAME))
    return enrich(claims, locations, "provider_id", counts=keys).withColumn(
        "recovered_region", F.when(F.col("is_proc_missing"), fallback)
    )


def clean_claims(tidy: DataFrame, providers: DataFrame) -> DataFrame:
    """Build the cleaned claims from the output of `normalize_claims` and the cleaned providers."""
    tidy = materialize_if_shuffled(tidy)
    claims = fill_missing_region(impute_claims(tidy), providers, with_known_keys(tidy))
    return claims.select(*claims.drop("pre_risk_score").columns, "pre_risk_score")


def imputation_summary(claims: DataFrame) -> DataFrame:
    """Count claims by missing-value flag. Accepts flagged or fully cleaned claims."""
    return claims.agg(
        *alias_columns(
            total_claims=F.count("*"),
            billed_imputed=F.count_if("is_billed_missing"),
            proc_unknown=F.count_if("is_proc_missing"),
            diag_unknown=F.count_if("is_diag_missing"),
            provider_unknown=F.count_if("is_provider_missing"),
            date_missing=F.count_if("is_date_missing"),
            both_missing=F.count_if("is_both_missing"),
            total_blackout=F.count_if("is_total_blackout"),
            region_recovered=F.count_if("is_proc_missing"),
        )
    )


def procedure_median_estimates(claims: DataFrame) -> DataFrame:
    """Compute approximate median fill values per procedure in one scan of the normalized claims."""
    estimates = materialize(
        claims.rollup("procedure_code").agg(
            *alias_columns(
                known_amounts=F.count("billed_amount"),
                amounts_to_fill=null_count("billed_amount"),
                median=F.percentile_approx("billed_amount", 0.5, SKETCH_ACCURACY),
                is_overall=F.grouping("procedure_code") == 1,
            )
        )
    )
    overall_median = estimates.where("is_overall").select("median").scalar()
    return estimates.where(~F.col("is_overall")).select(
        "procedure_code",
        "known_amounts",
        "amounts_to_fill",
        F.coalesce("median", overall_median).alias("fill_value"),
        F.when(F.col("known_amounts") > 0, "procedure")
        .otherwise("overall")
        .alias("fill_source"),
    )


def build_cleaning_audit(
    raw: ClaimTables, tidy: DataFrame, cleaned: ClaimTables
) -> DataFrame:
    """Count the rows affected by each cleaning rule, with one row per table and `measure`."""

    def count_corrections(dataset: Dataset, raw_df: DataFrame) -> DataFrame:
        if dataset is CLAIMS:
            return tidy.agg(F.count_if("was_negative").alias("negatives_nulled"))
        null_counts = {
            f"{name}_filled": null_count(name)
            for name in IMPUTED_COLUMNS[dataset.table]
        }
        return current_rows(raw_df, dataset).agg(*alias_columns(**null_counts))

    def audit_table(
        dataset: Dataset, raw_df: DataFrame, cleaned_df: DataFrame
    ) -> DataFrame:
        counts = join_summaries(
            count_corrections(dataset, raw_df),
            raw_df.agg(F.count("*").alias("rows_in")),
            cleaned_df.agg(F.count("*").alias("rows_out")),
        )
        counts = counts.withColumn(
            "duplicates_removed", F.col("rows_in") - F.col("rows_out")
        )
        return counts.unpivot([], counts.columns, "measure", "row_count")

    audits = map(audit_table, DATASETS, raw, cleaned)
    return union_with_label(dict(zip(ClaimTables._fields, audits)), "table_name")
