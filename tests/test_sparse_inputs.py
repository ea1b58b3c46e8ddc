"""Test jobs against valid but empty or sparse input tables."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from claimwright.errors import MissingInputError
from claimwright.plans import explanation, ingest, policies, serving, upsert
from claimwright.retrieval.letters import NO_MATCH_TEXT
from claimwright.streaming import jobs
from tests import odd_data
from tests.support import column, rows, write_tables

EDGE_CASE_TABLES = odd_data.tables()


@pytest.fixture
def data_with(tmp_path):
    return lambda **overrides: write_tables(
        tmp_path / "data", **{**EDGE_CASE_TABLES, **overrides}
    )


def select_policy_files(*file_names):
    return EDGE_CASE_TABLES["policy_documents"].filter(
        pc.field("file_name").isin(file_names)
    )


def test_models_are_listed_without_labelled_claims(spark, data_with):
    unlabelled_claims = EDGE_CASE_TABLES["precheck_claims"].filter(
        pc.field("denial_flag").is_null()
    )
    data_dir = data_with(precheck_claims=unlabelled_claims)
    assert rows(serving.compare_stored_models(spark, data_dir)) == [
        (run_id, 0, 0, 0, 0, 0, None, run_id == "baseline")
        for run_id in ("baseline", "constant", "production")
    ]
    assert (
        column(serving.model_confusion_matrix(spark, data_dir), "claim_count")
        == [0] * 12
    )


def test_jobs_handle_no_predicted_denials(spark, data_with):
    leaf = pa.array(
        [[{"node": 0, "leaf_value": 1.0, "cover": 1.0}]], pa.list_(odd_data.NODE_TYPE)
    )
    model = pa.table({"tree_id": [1], "run_id": ["production"], "nodes": leaf})
    data_dir = data_with(model_trees=model)
    assert explanation.primary_denial_reasons(spark, data_dir).isEmpty()
    quality_rows = rows(policies.retrieval_quality(spark, data_dir))
    assert quality_rows == [(slot, 0, None, "Review") for slot in (1, 2, 3)]


def test_letters_use_fallback_text_without_policy_chunks(spark, data_with):
    data_dir = data_with(policy_documents=select_policy_files("blank.txt", "empty.txt"))
    denials_df = policies.policy_letters(spark, data_dir).where(
        "predicted_status = 'DENIED'"
    )
    assert set(column(denials_df, "policy_1_text")) == {NO_MATCH_TEXT}


@pytest.mark.parametrize("job", [policies.chunk_policies, policies.build_policy_index])
def test_policy_jobs_raise_without_text_files(spark, data_with, job):
    with pytest.raises(MissingInputError, match=".txt"):
        job(spark, data_with(policy_documents=select_policy_files("old.bak")))


def test_scoring_and_explanation_handle_empty_precheck_claims(spark, data_with):
    data_dir = data_with(
        precheck_claims=EDGE_CASE_TABLES["precheck_claims"].slice(0, 0)
    )
    assert explanation.explain_claims(spark, data_dir).isEmpty()
    assert explanation.model_agnostic_attributions(spark, data_dir).isEmpty()
    assert jobs.stream_score_claims(spark, data_dir).isEmpty()


def test_ingest_and_upsert_handle_no_landing_files(spark, data_with):
    data_dir = data_with(landing_files=EDGE_CASE_TABLES["landing_files"].slice(0, 0))
    assert ingest.ingest_claims_typed(spark, data_dir).isEmpty()
    assert ingest.ingest_inferred_tables(spark, data_dir).isEmpty()
    merged_df = upsert.upsert_claim_deliveries(spark, data_dir)
    assert set(column(merged_df, "merge_action")) == {"unchanged"}


@pytest.mark.parametrize(
    "job",
    [jobs.stream_latest_claims, jobs.stream_denial_alerts, jobs.stream_monthly_trend],
)
def test_streaming_jobs_handle_empty_claims(spark, data_with, job):
    assert job(
        spark, data_with(claims=EDGE_CASE_TABLES["claims"].slice(0, 0))
    ).isEmpty()
