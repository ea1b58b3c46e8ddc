"""Jobs that build reports, views and the dashboard from the raw, uncleaned tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.claims import reports, views
from claimwright.operators import profiling
from claimwright.operators.execution import run_concurrently
from claimwright.operators.ranking import top_k
from claimwright.operators.shaping import join_summaries
from claimwright.sources.tables import (
    read_raw_tables,
    read_table,
    read_tables,
    register_views,
    table_path,
)
from claimwright.sources.workspace import Workspace

__all__ = [
    "analyze_raw_claims",
    "publish_report_views",
    "refresh_dashboard",
    "claims_per_provider",
    "claims_per_diagnosis",
    "claims_by_specialty",
    "claims_by_region",
    "claims_by_category",
    "claims_by_severity",
    "monthly_trend",
    "monthly_reach_estimates",
    "overpricing_by_specialty",
    "raw_risk_distribution",
    "imputation_readiness",
    "claims_with_provider",
    "price_check",
    "missing_billed_claims",
    "high_cost_claims",
    "top_overpriced_claims",
    "top_providers",
]

DASHBOARD_KEY_COLUMNS = (
    "claim_id",
    "patient_id",
    "provider_id",
    "procedure_code",
    "billed_amount",
)
DASHBOARD_COSTLIEST = 20


def analyze_raw_claims(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Profile raw claims, recommend a strategy for null amounts, and write two summary tables."""
    workspace = workspace or Workspace(spark)
    summary_jobs = (claims_per_provider, claims_per_diagnosis)
    run_concurrently(
        spark, (partial(job, spark, data_dir, workspace) for job in summary_jobs)
    )
    claims = read_table(spark, data_dir, "claims")
    null_strategy = profiling.recommend_null_strategy(claims, "billed_amount").select(
        F.col("null_count").alias("null_billed_count"),
        F.col("null_pct").alias("null_billed_pct"),
        F.col("strategy").alias("decision"),
        "rationale",
    )
    return join_summaries(reports.build_volume_summary(claims), null_strategy)


def publish_report_views(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish four reports as catalog views over the raw tables, without copying any data."""
    workspace = workspace or Workspace(spark)
    raw = read_raw_tables(spark, data_dir)
    register_views(raw)
    source_tables = {
        name: workspace.attach_table(f"source_{name}", table_path(data_dir, name))
        for name in raw._fields
    }
    return views.publish_views(workspace, source_tables)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write the data for the ten dashboard tiles to `reports/dashboard` and return the KPIs."""
    raw = read_raw_tables(spark, data_dir)
    claims, providers, diagnoses, costs = raw
    high_cost = reports.high_cost_claims(raw)
    sort_order = [F.desc("billed_amount"), *map(F.asc_nulls_last, high_cost.columns)]
    tiles = (workspace or Workspace(spark)).reports(
        "dashboard",
        headline=reports.build_kpi_summary(claims),
        by_specialty=reports.claims_by_specialty(claims, providers).dropna(
            subset="specialty"
        ),
        by_region=reports.claims_by_region(claims, costs).dropna(subset="region"),
        by_category=reports.claims_by_category(claims, diagnoses),
        monthly_trend=reports.monthly_trend(claims).drop("missing_amount_count"),
        overpricing=reports.overpricing_by_specialty(claims, costs, providers),
        risk_distribution=reports.raw_risk_distribution(claims, costs),
        null_counts=profiling.null_profile(
            claims, DASHBOARD_KEY_COLUMNS, decimals=1
        ).select("column_name", "null_count", "null_pct"),
        costliest_claims=top_k(high_cost, sort_order, DASHBOARD_COSTLIEST),
        imputation_readiness=reports.imputation_readiness(claims, costs),
    )
    return tiles["headline"]


def claims_per_provider(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write claim counts and billed amounts per provider to the `provider_summary` table."""
    summary = reports.claims_per_provider(
        *read_tables(spark, data_dir, "claims", "providers")
    )
    return (workspace or Workspace(spark)).save_table("provider_summary", summary)


def claims_per_diagnosis(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write claim count and mean billed amount per diagnosis to the `diagnosis_summary` table."""
    summary = reports.claims_per_diagnosis(
        *read_tables(spark, data_dir, "claims", "diagnoses")
    )
    return (workspace or Workspace(spark)).save_table("diagnosis_summary", summary)


def claims_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts, billed amounts and null amount counts by specialty."""
    return reports.claims_by_specialty(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def claims_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean billed amount with the mean expected cost for each pricing region."""
    return reports.claims_by_region(
        *read_tables(spark, data_dir, "claims", "procedure_costs")
    )


def claims_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and mean billed amount by diagnosis category and severity."""
    return reports.claims_by_category(
        *read_tables(spark, data_dir, "claims", "diagnoses")
    )


def claims_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and mean billed amount by severity, to compare cost across levels."""
    return reports.claims_by_severity(
        *read_tables(spark, data_dir, "claims", "diagnoses")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and total billed amount by service month."""
    return reports.monthly_trend(read_table(spark, data_dir, "claims")).drop(
        "missing_amount_count"
    )


def monthly_reach_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient and provider counts by month, without shuffling IDs."""
    return reports.monthly_reach_estimates(read_table(spark, data_dir, "claims"))


def overpricing_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of claims billed above 1.5 times the expected cost, by specialty."""
    tables = read_tables(spark, data_dir, "claims", "procedure_costs", "providers")
    return reports.overpricing_by_specialty(*tables)


def raw_risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw claims by the first denial risk rule they match."""
    return reports.raw_risk_distribution(
        *read_tables(spark, data_dir, "claims", "procedure_costs")
    )


def imputation_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims whose null billed amount can be imputed from the expected cost."""
    return reports.imputation_readiness(
        *read_tables(spark, data_dir, "claims", "procedure_costs")
    )


def claims_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw claim with the provider's name, specialty and location."""
    return reports.claims_with_provider(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed amounts with the expected cost, where positive, and flag overpriced claims."""
    return reports.price_check(
        *read_tables(spark, data_dir, "claims", "procedure_costs")
    )


def missing_billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with a null billed amount, along with the procedure's expected cost."""
    return reports.missing_billed_claims(
        *read_tables(spark, data_dir, "claims", "procedure_costs")
    )


def high_cost_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of claims by billed amount, with provider, diagnosis and expected cost."""
    return reports.high_cost_claims(read_raw_tables(spark, data_dir))


def top_overpriced_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 25 claims by ratio of billed amount to expected cost."""
    return reports.get_top_overpriced(
        *read_tables(spark, data_dir, "claims", "procedure_costs")
    )


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 providers by claim count and the top 15 by mean billed amount."""
    return reports.top_providers(read_table(spark, data_dir, "claims"))
