"""Jobs that profile the raw tables and run data quality checks before cleaning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import reports
from claimwright.functions.numbers import percent
from claimwright.operators import keys, profiling
from claimwright.operators.checks import require_non_empty
from claimwright.operators.execution import run_concurrently
from claimwright.operators.ranking import preview
from claimwright.operators.shaping import (
    alias_columns,
    join_summaries,
    union_with_label,
    union_all,
)
from claimwright.schemas import (
    CLAIMS,
    DATASETS,
    LABEL_COLUMN,
    INGESTION_TIME_COLUMN,
    RAW_DENIED_VALUE,
)
from claimwright.sources.tables import (
    ClaimTables,
    read_raw_tables,
    read_table,
    register_views,
)
from claimwright.sources.workspace import Workspace

__all__ = [
    "profile_raw_tables",
    "explore_raw_claims",
    "audit_raw_claims",
    "key_uniqueness",
    "null_profile",
    "duplicate_claim_ids",
    "duplicate_claim_rows",
    "billed_histogram",
    "billed_distribution",
    "code_format_audit",
    "join_coverage",
    "unlisted_keys",
]

log = logging.getLogger(__name__)

CODE_COLUMNS = ("diagnosis_code", "procedure_code")
ID_COLUMNS = ("claim_id", "patient_id", "provider_id")
PLAUSIBLE_DENIAL_PCT = (5, 50)
HISTOGRAM_BINS = 100
WARNING_EXAMPLES = 10


def profile_raw_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Profile the nulls, range and mean of every source column in the four raw tables."""
    raw = read_raw_tables(spark, data_dir)
    (workspace or Workspace(spark)).reports(
        "profile",
        amounts=profiling.summarize_distribution(raw.claims, "billed_amount").select(
            "negative", "extreme"
        ),
        repeated_claim_ids=keys.find_duplicate_keys(raw.claims, "claim_id"),
    )
    profiles = {
        name: profiling.profile_columns(table.drop(INGESTION_TIME_COLUMN))
        for name, table in raw._asdict().items()
    }
    return union_with_label(profiles, "table_name")


def explore_raw_claims(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Summarize a new load: row count, distinct ids, null rates and anomalous amounts.

    Writes previews and initial reports to `reports/explore` and registers the tables as temp views.
    """
    raw = read_raw_tables(spark, data_dir)
    claims = raw.claims
    register_views(raw)
    (workspace or Workspace(spark)).reports(
        "explore",
        price_check=reports.price_check(claims, raw.procedure_costs),
        amount_histogram=profiling.compute_histogram(
            claims, "billed_amount", HISTOGRAM_BINS
        ),
        amount_quartiles=profiling.summarize_distribution(claims, "billed_amount"),
        diagnoses_per_severity=profiling.value_counts(raw.diagnoses, ["severity"]),
        top_providers=reports.top_providers(claims),
        billing_by_severity=reports.claims_by_severity(claims, raw.diagnoses),
        **{f"{name}_preview": preview(table) for name, table in raw._asdict().items()},
    )
    row_count = F.count("*")
    billed_amount = F.col("billed_amount")
    null_pct_aggs = {
        f"{name}_null_pct": percent(profiling.null_count(name), row_count, 2)
        for name in [*ID_COLUMNS, "billed_amount"]
    }
    anomaly_aggs = {
        "negative_amounts": F.count_if(billed_amount < 0),
        "extreme_amounts": F.count_if(
            billed_amount > profiling.EXTREME_AMOUNT_THRESHOLD
        ),
    }
    is_duplicate = F.col("count") > 1
    claim_id_aggs = alias_columns(
        unique_claims=F.count("claim_id"), repeated_claim_ids=F.count_if(is_duplicate)
    )
    return join_summaries(
        claims.agg(
            *alias_columns(total_rows=row_count, **null_pct_aggs, **anomaly_aggs)
        ),
        claims.groupBy("claim_id").count().agg(*claim_id_aggs),
        claims.agg(F.count_distinct("provider_id").alias("unique_providers")),
        claims.agg(F.count_distinct("patient_id").alias("unique_patients")),
    ).select(
        "total_rows",
        "unique_claims",
        "unique_providers",
        "unique_patients",
        *null_pct_aggs,
        *anomaly_aggs,
        "repeated_claim_ids",
    )


def audit_raw_claims(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Audit the raw claims for duplicates, invalid amounts and label issues before cleaning.

    A missing table or an empty load fails the job. Non-fatal findings are logged as warnings with
    sample rows and written in full to `reports/audit`.
    """
    return audit(workspace or Workspace(spark), read_raw_tables(spark, data_dir))


def audit(workspace: Workspace, raw: ClaimTables) -> DataFrame:
    """Run the `audit_raw_claims` checks on tables that are already loaded."""
    spark, claims = workspace.spark, raw.claims
    require_non_empty(claims, CLAIMS.table)
    findings = workspace.reports(
        "audit",
        table_shapes=profiling.profile_table_shapes(raw._asdict()),
        sparse_columns=profiling.null_profile(claims, CLAIMS.columns).where(
            "status = 'HIGH'"
        ),
        repeated_claim_ids=keys.find_duplicate_keys(claims, "claim_id"),
        badly_formatted_codes=profiling.find_code_format_violations(
            claims, "claim_id", CODE_COLUMNS
        ),
        unlisted_keys=_compute_join_coverage(raw).where(F.col("unmatched_keys") > 0),
    )
    del findings["table_shapes"]
    sample_tasks = (
        preview(finding, WARNING_EXAMPLES).collect for finding in findings.values()
    )
    for name, sample_rows in zip(findings, run_concurrently(spark, sample_tasks)):
        if sample_rows:
            sample_dicts = [row.asDict() for row in sample_rows]
            log.warning(
                "The raw claims have %s, such as %s",
                name.replace("_", " "),
                sample_dicts,
            )

    amount_stats_df = profiling.describe_numeric(claims, "billed_amount")
    return join_summaries(
        claims.agg(
            *alias_columns(
                total_claims=F.count("*"),
                unique_providers=profiling.count_distinct_with_null("provider_id"),
                unique_diagnoses=profiling.count_distinct_with_null("diagnosis_code"),
                unique_procedures=profiling.count_distinct_with_null("procedure_code"),
                duplicates=F.count("*")
                - profiling.count_distinct_with_null("claim_id"),
            )
        ),
        amount_stats_df.toDF(*(f"amount_{name}" for name in amount_stats_df.columns)),
        profiling.count_amount_anomalies(claims, "billed_amount"),
        profiling.summarize_class_balance(
            claims, LABEL_COLUMN, RAW_DENIED_VALUE, PLAUSIBLE_DENIAL_PCT
        ),
    ).drop("imbalance")


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw table's shape and its number of duplicate rows by key."""
    tables = zip(DATASETS, read_raw_tables(spark, data_dir))
    audits = {
        dataset.table: keys.key_uniqueness(table, dataset.key)
        for dataset, table in tables
    }
    return union_with_label(audits, "table_name")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each claim column and recommend whether to drop, impute or escalate."""
    claims = read_table(spark, data_dir, CLAIMS.table)
    require_non_empty(claims, CLAIMS.table)
    return profiling.null_profile(claims, CLAIMS.columns)


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw, unnormalized claim ids that appear in more than one row."""
    return keys.find_duplicate_keys(
        read_table(spark, data_dir, CLAIMS.table), "claim_id"
    )


def duplicate_claim_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rows of repeated claim ids, so that resends can be told from corrections."""
    return keys.find_duplicate_rows(
        read_table(spark, data_dir, CLAIMS.table), "claim_id"
    )


def billed_histogram(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of the billed amounts."""
    claims = read_table(spark, data_dir, CLAIMS.table)
    histogram_df = profiling.compute_histogram(claims, "billed_amount", bins)
    return histogram_df.withColumnRenamed("row_count", "claim_count")


def billed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the billed amounts in one scan, with approximate quartiles and 90th percentile."""
    claims = read_table(spark, data_dir, CLAIMS.table)
    return profiling.summarize_distribution(claims, "billed_amount").withColumnsRenamed(
        {
            "present": "claims_with_amount",
            "missing": "missing_amount",
            "negative": "negative_amounts",
            "extreme": "extreme_amounts",
            "min": "min_billed",
            "mean": "mean_billed",
            "max": "max_billed",
        }
    )


def code_format_audit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count the codes that would fail a lookup join because of lowercase letters or padding."""
    claims = read_table(spark, data_dir, CLAIMS.table)
    violations_df = profiling.find_code_format_violations(
        claims, "claim_id", CODE_COLUMNS
    )
    (workspace or Workspace(spark)).report("badly_formatted_codes", violations_df)
    return profiling.code_format_audit(claims, CODE_COLUMNS)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the claims' join keys that have a match in each lookup table."""
    return _compute_join_coverage(read_raw_tables(spark, data_dir))


def _compute_join_coverage(raw: ClaimTables) -> DataFrame:
    lookups = zip(raw[1:], (dataset.key for dataset in DATASETS[1:]))
    return union_all(
        keys.join_coverage(raw.claims, table, key) for table, key in lookups
    )


def unlisted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims' join keys missing from their lookup table, with affected row counts."""
    raw = read_raw_tables(spark, data_dir)
    unmatched_by_key = {
        dataset.key: keys.count_key_usage(raw.claims, table, dataset.key)
        .where(~F.col("listed"))
        .select(F.col(dataset.key).alias("key_value"), "row_count")
        for dataset, table in zip(DATASETS[1:], raw[1:])
    }
    return union_with_label(unmatched_by_key, "key_column")
