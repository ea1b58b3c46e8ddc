"""Wide track: join claims to uncleaned lookup tables and apply denial rules. Label 1 means denied."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from claimwright.functions.numbers import money_mean, money_sum, percent, round_half_up
from claimwright.functions.parsing import iso_date
from claimwright.functions.rules import (
    Rule,
    first_match,
    first_matching_rule,
    sum_rule_points,
)
from claimwright.operators import cleaning
from claimwright.operators.dedup import dedup_latest
from claimwright.operators.execution import materialize
from claimwright.operators.joins import Lookup, enrich, enrich_with_defaults
from claimwright.operators.profiling import count_distinct_with_null
from claimwright.operators.shaping import alias_columns, with_copies
from claimwright.schemas import (
    CLAIMS,
    LABEL_COLUMN,
    INGESTION_TIME_COLUMN,
    RAW_DENIED_VALUE,
    UNKNOWN_CODE,
)
from claimwright.sources.tables import ClaimTables

REPORTING_DATE = date(2026, 7, 1)
DENIAL_POINTS_THRESHOLD = 3
OVERBILLING_FACTOR = 2
TARGET_DENIAL_PCT = (20, 45)

# Denial probability indexed by points. The last entry applies to 6 or more points.
PROBABILITY_BY_POINTS = (0.05, 0.20, 0.40, 0.65, 0.78, 0.88, 0.95)
# Minimum probability for each risk tier above LOW.
RISK_TIERS = {"HIGH": 0.70, "MEDIUM": 0.40}

MISSING_CODE_FLAGS = {
    "is_diagnosis_missing": "diagnosis_code",
    "is_procedure_missing": "procedure_code",
}
OUTPUT_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "claim_date",
    "claim_age_days",
    "diagnosis_code",
    "procedure_code",
    "billed_amount",
    "average_cost",
    "expected_cost",
    "specialty",
    "location",
    "diagnosis_category",
    "diagnosis_severity",
    "is_diagnosis_missing",
    "is_procedure_missing",
    "denial_flag",
    "denial_probability",
    "risk_tier",
    "denial_reason_code",
)
ALERT_COLUMNS = (
    "claim_id",
    "provider_id",
    INGESTION_TIME_COLUMN,
    "denial_points",
    "denial_reason_code",
    "risk_tier",
)


def standardize_submissions(claims: DataFrame) -> DataFrame:
    """Normalize codes, fill and flag missing ones, and zero invalid amounts. Supports streaming."""
    return (
        claims.transform(cleaning.normalize_codes, MISSING_CODE_FLAGS.values())
        .transform(cleaning.fill_sentinel, MISSING_CODE_FLAGS.values(), UNKNOWN_CODE)
        .transform(cleaning.flag_sentinel, MISSING_CODE_FLAGS, UNKNOWN_CODE)
        .transform(cleaning.zero_fill, "billed_amount")
    )


def prepare_claims(raw_claims: DataFrame, repeats_only: bool = False) -> DataFrame:
    """Keep the latest record per raw claim id and standardize it for the lookup joins.

    `repeats_only` is passed to `dedup_latest` and does not affect the result.
    """
    raw_date = F.col("claim_date")
    versions = raw_claims.select(*CLAIMS.columns, INGESTION_TIME_COLUMN)
    return (
        dedup_latest(
            versions, ["claim_id"], INGESTION_TIME_COLUMN, repeats_only=repeats_only
        )
        .drop(LABEL_COLUMN, INGESTION_TIME_COLUMN)
        .transform(standardize_submissions)
        .withColumn(
            "is_date_unparsed", raw_date.isNotNull() & iso_date(raw_date).isNull()
        )
        .transform(cleaning.cast_columns, {"claim_date": DateType()})
    )


def build_lookups(raw_tables: ClaimTables) -> list[Lookup]:
    """Return the three lookups in join order. The doctor's name is PII and is excluded."""
    diagnosis_renames = {
        "category": "diagnosis_category",
        "severity": "diagnosis_severity",
    }
    return [
        Lookup(
            "providers",
            raw_tables.providers,
            "provider_id",
            dict.fromkeys(["specialty", "location"], UNKNOWN_CODE),
        ),
        Lookup(
            "diagnoses",
            raw_tables.diagnoses.withColumnsRenamed(diagnosis_renames),
            "diagnosis_code",
            dict.fromkeys(diagnosis_renames.values(), UNKNOWN_CODE),
        ),
        Lookup(
            "procedure_costs",
            raw_tables.procedure_costs,
            "procedure_code",
            dict.fromkeys(["average_cost", "expected_cost"], 0.0),
        ),
    ]


def apply_denial_rules(claims: DataFrame) -> DataFrame:
    """Add `denial_points` and the first matching `denial_reason_code`. Requires `average_cost`."""
    billed = F.col("billed_amount")
    avg_cost = F.col("average_cost")
    rules = [
        Rule("R01_MISSING_DIAGNOSIS", 3, F.col("is_diagnosis_missing") == 1),
        Rule("R02_MISSING_PROCEDURE", 3, F.col("is_procedure_missing") == 1),
        Rule("R03_MISSING_BILLED_AMOUNT", 2, billed == 0),
        Rule(
            "R04_EXTREME_OVERBILLING",
            2,
            (avg_cost > 0) & (billed > OVERBILLING_FACTOR * avg_cost),
        ),
    ]
    return claims.withColumns(
        {
            "denial_points": sum_rule_points(rules),
            "denial_reason_code": first_matching_rule(rules, "NONE"),
        }
    )


def points_to_decision(
    claims: DataFrame, threshold: int = DENIAL_POINTS_THRESHOLD
) -> DataFrame:
    """Derive the denial flag, denial probability and risk tier from `denial_points`."""
    points = F.col("denial_points")
    probabilities = F.lit(list(PROBABILITY_BY_POINTS))
    tiers = (
        (F.col("denial_probability") >= min_prob, tier)
        for tier, min_prob in RISK_TIERS.items()
    )
    return claims.withColumns(
        {
            LABEL_COLUMN: (points >= threshold).cast("int"),
            "denial_probability": probabilities[
                F.least(points, F.size(probabilities) - 1)
            ],
        }
    ).withColumn("risk_tier", first_match(tiers, "LOW"))


def denial_alerts(raw_claims: DataFrame, costs: DataFrame) -> DataFrame:
    """Return alerts for denied claims, with the raw record in `submission`. Supports streaming."""
    return (
        raw_claims.withColumn(
            "submission", F.struct(*CLAIMS.columns, INGESTION_TIME_COLUMN)
        )
        .transform(standardize_submissions)
        .transform(
            enrich, costs.select("procedure_code", "average_cost"), "procedure_code"
        )
        .transform(apply_denial_rules)
        .transform(points_to_decision)
        .where(F.col(LABEL_COLUMN) == RAW_DENIED_VALUE)
        .select(*ALERT_COLUMNS, "submission")
    )


def claim_age(claims: DataFrame, as_of: date) -> DataFrame:
    return claims.withColumn("claim_age_days", F.datediff(F.lit(as_of), "claim_date"))


def wide_claims(
    prepared_claims: DataFrame, raw_tables: ClaimTables, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Join prepared claims to the lookups and add decisions. Duplicate lookup keys fan out rows."""
    return (
        enrich_with_defaults(prepared_claims, build_lookups(raw_tables))
        .transform(apply_denial_rules)
        .transform(points_to_decision)
        .transform(claim_age, as_of)
        .select(*OUTPUT_COLUMNS)
    )


def build_decision_report(
    prepared_claims: DataFrame, raw_tables: ClaimTables
) -> DataFrame:
    """Aggregate the rows of `wide_claims` by decision and add the overall denial rate.

    Duplicate lookup keys are pre-aggregated into weights to avoid materializing the join fan-out.
    """
    weighted_lookups = []
    for lookup in build_lookups(raw_tables):
        rule_defaults = {
            name: 0.0 for name in lookup.defaults if name == "average_cost"
        }
        table = with_copies(lookup.table, lookup.key, *rule_defaults, name=lookup.name)
        weighted_lookups.append(
            Lookup(lookup.name, table, lookup.key, {**rule_defaults, lookup.name: 1})
        )
    weight = F.col("providers") * F.col("diagnoses") * F.col("procedure_costs")
    report = materialize(
        enrich_with_defaults(prepared_claims, weighted_lookups)
        .transform(apply_denial_rules)
        .transform(points_to_decision)
        .groupBy(LABEL_COLUMN, "risk_tier", "denial_reason_code")
        .agg(
            *alias_columns(
                row_count=F.sum(weight),
                missing_diagnosis=F.sum(weight * F.col("is_diagnosis_missing")),
                missing_procedure=F.sum(weight * F.col("is_procedure_missing")),
                avg_billed=round_half_up(
                    money_sum(weight * F.col("billed_amount")) / F.sum(weight), 2
                ),
            )
        )
    )
    rate = report.agg(
        percent(F.sum(F.col("row_count") * F.col(LABEL_COLUMN)), F.sum("row_count"), 2)
    )
    return report.withColumn("denial_rate", rate.scalar()).withColumn(
        "rate_warning", ~F.col("denial_rate").between(*TARGET_DENIAL_PCT)
    )


def build_layer_report(
    claims: DataFrame, denied_value: int = RAW_DENIED_VALUE
) -> DataFrame:
    """Return one row of summary statistics for a layer of labeled claims."""
    denied_count = F.count_if(F.col(LABEL_COLUMN) == denied_value)
    return claims.agg(
        *alias_columns(
            total_rows=F.count("*"),
            denied_rows=denied_count,
            denial_rate=percent(denied_count, F.count("*"), 2),
            unique_providers=count_distinct_with_null("provider_id"),
            unique_diagnoses=count_distinct_with_null("diagnosis_code"),
            unique_procedures=count_distinct_with_null("procedure_code"),
            unknown_diagnoses=F.count_if(F.col("diagnosis_code") == UNKNOWN_CODE),
            unknown_procedures=F.count_if(F.col("procedure_code") == UNKNOWN_CODE),
            avg_billed=round_half_up(money_mean(F.col("billed_amount")), 2),
        )
    )
