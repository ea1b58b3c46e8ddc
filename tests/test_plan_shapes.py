"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from claimwright.plans import (
    decisions,
    explanation,
    policies,
    preparation,
    quality,
    reporting,
    serving,
    trusted,
)
from tests.support import force_large_table_paths, get_physical_plan

SQL_ONLY_JOBS = (
    quality.key_uniqueness,
    quality.duplicate_claim_rows,
    quality.join_coverage,
    reporting.claims_by_specialty,
    reporting.claims_with_provider,
    reporting.high_cost_claims,
    reporting.overpricing_by_specialty,
    trusted.imputation_summary,
    decisions.wide_join_audit,
)


@pytest.mark.parametrize("job", SQL_ONLY_JOBS, ids=lambda job: job.__name__)
def test_large_table_plans_have_no_broadcast_cartesian_window_or_python_udf(
    spark, odd_dir, job
):
    with force_large_table_paths(spark):
        plan = get_physical_plan(job(spark, odd_dir))
    assert not re.search("Broadcast|Cartesian|Window|Python", plan)


def test_grouped_reports_aggregate_claims_before_join(spark, small_dir):
    plan = get_physical_plan(reporting.claims_by_specialty(spark, small_dir))
    assert plan.index("Join") < plan.index("partial_count(claim_id")
    assert (
        "ReadSchema: struct<claim_id:string,provider_id:string,billed_amount:double>"
        in plan
    )


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    missing_billed_plan = get_physical_plan(
        reporting.missing_billed_claims(spark, small_dir)
    )
    assert "IsNull(billed_amount)" in missing_billed_plan
    high_cost_plan = get_physical_plan(reporting.high_cost_claims(spark, small_dir))
    assert "GreaterThanOrEqual(billed_amount" in high_cost_plan


def test_scoring_does_not_shuffle(spark, small_dir):
    plan = get_physical_plan(serving.score_new_claims(spark, small_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_attributions_are_computed_once(spark, small_dir):
    plan = get_physical_plan(explanation.tree_attributions(spark, small_dir))
    assert "Python" not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "job", [policies.nearest_passages, explanation.most_confident_decisions]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_physical_plan(job(spark, small_dir))
    )


@pytest.fixture
def stages(monkeypatch):
    """Capture the DataFrames materialized to Parquet as intermediate results."""
    materialized_dfs = []
    write_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        materialized_dfs.append(writer._df)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return materialized_dfs


@pytest.mark.parametrize(
    "job", [trusted.clean_claims, preparation.claim_features, decisions.wide_claims]
)
def test_large_claims_table_is_materialized_once(spark, odd_dir, stages, job):
    with force_large_table_paths(spark):
        job(spark, odd_dir)
    assert sum("claim_id" in df.columns for df in stages) == 1


def test_lexical_search_applies_partial_limit_before_shuffle(spark, small_dir, stages):
    policies.retrieve_policies_for_reasons(spark, small_dir)
    [plan] = (get_physical_plan(df) for df in stages if "similarity" in df.columns)
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert re.search(r"WindowGroupLimit.*Partial", plan[plan.index("Exchange") :])


def test_high_cost_view_salts_provider_join_key(spark, odd_dir, workspace):
    reporting.publish_report_views(spark, odd_dir, workspace)
    with force_large_table_paths(spark):
        plan = get_physical_plan(
            spark.table(workspace.catalog_name("vw_high_cost_claims"))
        )
    [join_keys] = re.findall(r"SortMergeJoin \[(provider_id.*?)\]", plan)
    assert "salt" in join_keys
