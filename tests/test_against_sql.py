"""Compare each job that can be expressed in SQL with its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimwright.plans import (
    decisions,
    decisions_sql,
    end_to_end,
    end_to_end_sql,
    ingest,
    ingest_sql,
    policies,
    policies_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    serving,
    serving_sql,
    trusted,
    trusted_sql,
    upsert,
    upsert_sql,
)
from claimwright.streaming import jobs, jobs_sql
from tests.support import force_large_table_paths, assert_tables_equal, query

REFERENCE_SQL_BY_JOB = {
    ingest.ingest_inferred_tables: ingest_sql.INFERRED_COLUMNS,
    ingest.ingest_claims_typed: ingest_sql.LANDING_CLAIMS,
    ingest.ingest_providers_typed: ingest_sql.LANDING_PROVIDERS,
    ingest.ingest_diagnoses_typed: ingest_sql.LANDING_DIAGNOSES,
    ingest.ingest_costs_typed: ingest_sql.LANDING_COSTS,
    quality.profile_raw_tables: quality_sql.COLUMN_PROFILES,
    quality.explore_raw_claims: quality_sql.CLAIMS_OVERVIEW,
    quality.audit_raw_claims: quality_sql.RAW_CLAIMS_AUDIT,
    quality.key_uniqueness: quality_sql.KEY_UNIQUENESS,
    quality.null_profile: quality_sql.NULL_PROFILE,
    quality.duplicate_claim_ids: quality_sql.DUPLICATE_CLAIM_IDS,
    quality.duplicate_claim_rows: quality_sql.DUPLICATE_CLAIM_ROWS,
    quality.billed_histogram: quality_sql.BILLED_HISTOGRAM,
    quality.code_format_audit: quality_sql.CODE_FORMAT_AUDIT,
    quality.join_coverage: quality_sql.JOIN_COVERAGE,
    quality.unlisted_keys: quality_sql.UNMATCHED_KEYS,
    reporting.refresh_dashboard: reporting_sql.KPI_SUMMARY,
    reporting.claims_per_provider: reporting_sql.CLAIMS_PER_PROVIDER,
    reporting.claims_per_diagnosis: reporting_sql.CLAIMS_PER_DIAGNOSIS,
    reporting.claims_by_specialty: reporting_sql.CLAIMS_BY_SPECIALTY,
    reporting.claims_by_region: reporting_sql.CLAIMS_BY_REGION,
    reporting.claims_by_category: reporting_sql.CLAIMS_BY_CATEGORY,
    reporting.claims_by_severity: reporting_sql.CLAIMS_BY_SEVERITY,
    reporting.monthly_trend: reporting_sql.MONTHLY_TREND,
    reporting.overpricing_by_specialty: reporting_sql.OVERPRICING_BY_SPECIALTY,
    reporting.raw_risk_distribution: reporting_sql.RAW_RISK_DISTRIBUTION,
    reporting.imputation_readiness: reporting_sql.IMPUTATION_READINESS,
    reporting.claims_with_provider: reporting_sql.CLAIMS_WITH_PROVIDER,
    reporting.price_check: reporting_sql.PRICE_CHECK,
    reporting.missing_billed_claims: reporting_sql.MISSING_BILLED_CLAIMS,
    reporting.high_cost_claims: reporting_sql.HIGH_COST_CLAIMS,
    reporting.top_overpriced_claims: reporting_sql.TOP_OVERPRICED_CLAIMS,
    reporting.top_providers: reporting_sql.TOP_PROVIDERS,
    trusted.build_clean_layer: trusted_sql.CLEANING_AUDIT,
    trusted.clean_providers: trusted_sql.CLEAN_PROVIDERS,
    trusted.clean_diagnoses: trusted_sql.CLEAN_DIAGNOSES,
    trusted.clean_costs: trusted_sql.CLEAN_COSTS,
    trusted.clean_claims: trusted_sql.CLEAN_CLAIMS,
    trusted.imputation_summary: trusted_sql.IMPUTATION_SUMMARY,
    trusted.procedure_key_overlap: trusted_sql.PROCEDURE_KEY_OVERLAP,
    decisions.wide_claims: decisions_sql.WIDE_CLAIMS,
    decisions.wide_join_audit: decisions_sql.WIDE_JOIN_AUDIT,
    decisions.wide_decision_report: decisions_sql.WIDE_DECISION_REPORT,
    decisions.wide_layer_report: decisions_sql.WIDE_LAYER_REPORT,
    preparation.final_risk_scores: preparation_sql.FINAL_RISK_SCORES,
    preparation.risk_score_distribution: preparation_sql.RISK_SCORE_DISTRIBUTION,
    preparation.label_claims: preparation_sql.LABELLED_CLAIMS,
    preparation.claim_base: preparation_sql.CLAIM_BASE,
    preparation.claim_features: preparation_sql.CLAIM_FEATURES,
    preparation.provider_risk_features: preparation_sql.PROVIDER_RISK_FEATURES,
    preparation.category_codes: preparation_sql.CATEGORY_CODES,
    serving.score_new_claims: serving_sql.PRECHECK_DECISIONS,
    serving.score_raw_claims: serving_sql.RAW_CLAIM_DECISIONS,
    serving.compare_stored_models: serving_sql.STORED_MODEL_COMPARISON,
    serving.model_confusion_matrix: serving_sql.CONFUSION_MATRICES,
    serving.model_class_report: serving_sql.CLASS_REPORTS,
    serving.model_feature_importance: serving_sql.FEATURE_IMPORTANCES,
    policies.nearest_passages: policies_sql.NEAREST_PASSAGES,
    upsert.upsert_claim_deliveries: upsert_sql.MERGED_CLAIMS,
    jobs.stream_ingest_claim_files: jobs_sql.STREAMED_CLAIMS,
    jobs.stream_latest_claims: jobs_sql.LATEST_CLAIMS,
    jobs.stream_denial_alerts: jobs_sql.DENIAL_ALERTS,
    jobs.stream_monthly_trend: reporting_sql.MONTHLY_TREND_WITH_GAPS,
    jobs.stream_score_claims: jobs_sql.PRECHECK_RESPONSES,
    end_to_end.files_to_features: end_to_end_sql.LANDING_CLAIM_FEATURES,
    end_to_end.files_to_wide_claims: end_to_end_sql.LANDING_WIDE_CLAIMS,
}

# Together, these jobs cover every code path specific to large tables.
SIZE_DEPENDENT_JOBS = (
    quality.duplicate_claim_rows,
    reporting.high_cost_claims,
    reporting.top_providers,
    trusted.clean_claims,
    decisions.wide_claims,
    preparation.claim_features,
    preparation.category_codes,
    serving.compare_stored_models,
    upsert.upsert_claim_deliveries,
    jobs.stream_denial_alerts,
)


def job_name(job):
    return job.__name__


def submit_jobs(spark, data_dir, selected_jobs):
    """Return a future for each job. Small jobs mostly wait, so several run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
            for job in selected_jobs
        }


def get_selected_jobs(request, test_func):
    cases = (
        item
        for item in request.session.items
        if item.originalname == test_func.__name__
    )
    return dict.fromkeys(case.callspec.params["job"] for case in cases)


@pytest.fixture(scope="module", params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    return submit_jobs(
        spark, data_dir, get_selected_jobs(request, test_job_matches_its_sql)
    )


@pytest.fixture(scope="module")
def large_results(spark, request, odd_dir):
    with force_large_table_paths(spark):
        return submit_jobs(
            spark, odd_dir, get_selected_jobs(request, test_large_table_paths_agree)
        )


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
def test_job_matches_its_sql(data_dir, results, job):
    assert_tables_equal(
        results[job].result(), query(data_dir, REFERENCE_SQL_BY_JOB[job])
    )


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=job_name)
def test_large_table_paths_agree(odd_dir, large_results, job):
    assert_tables_equal(
        large_results[job].result(), query(odd_dir, REFERENCE_SQL_BY_JOB[job])
    )
