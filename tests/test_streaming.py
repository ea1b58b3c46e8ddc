"""Streaming results must match batch results regardless of arrival order, batch size or restarts."""

import os

import pytest

from claimwright.errors import MissingInputError
from claimwright.plans import reporting_sql
from claimwright.streaming import jobs, jobs_sql
from tests.odd_data import LANDING_FILES
from tests.support import assert_tables_equal, hour, load, query, write_tables

STREAMING_CASES = [
    (jobs.stream_ingest_claim_files, "landing_files", jobs_sql.STREAMED_CLAIMS),
    (jobs.stream_latest_claims, "claims", jobs_sql.LATEST_CLAIMS),
    (jobs.stream_denial_alerts, "claims", jobs_sql.DENIAL_ALERTS),
    (jobs.stream_monthly_trend, "claims", reporting_sql.MONTHLY_TREND_WITH_GAPS),
    (jobs.stream_score_claims, "precheck_claims", jobs_sql.PRECHECK_RESPONSES),
]


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    STREAMING_CASES,
    ids=[case[0].__name__ for case in STREAMING_CASES],
)
def test_stream_resumes_after_a_crash(
    spark, odd_dir, workspace, tmp_path, job, source, sql
):
    static_tables = {
        name: load(odd_dir, name) for name in ("procedure_costs", "model_trees")
    }
    data_dir = write_tables(tmp_path / "data", **static_tables)
    source_dir = tmp_path / "data" / f"{source}.parquet"
    table = load(odd_dir, source)
    first_batch, second_batch, third_batch = (
        table.take(list(range(i, len(table), 3))) for i in (2, 1, 0)
    )

    write_tables(source_dir, first=first_batch)
    job(spark, data_dir, workspace)
    # Delete the checkpoint commit files to simulate a crash between writing and committing a batch.
    for commit_file in (tmp_path / "workspace/checkpoints").glob("*/commits/*0*"):
        commit_file.unlink()
    duplicate_batches = {"resent": first_batch} if source == "claims" else {}
    write_tables(
        source_dir, second=second_batch, third=third_batch, **duplicate_batches
    )

    assert_tables_equal(
        job(spark, data_dir, workspace, files_per_batch=1), query(data_dir, sql)
    )
    assert_tables_equal(job(spark, data_dir, workspace), query(data_dir, sql))


def test_stream_ingests_claim_files_from_landing_directory(
    spark, odd_dir, workspace, tmp_path
):
    landing_dir = tmp_path / "data/landing_files/claims"
    landing_dir.mkdir(parents=True)
    source_file, _, received_hour, text = LANDING_FILES[0]
    for file_name, modified_hour in (
        (source_file, received_hour),
        ("long overdue.csv", -9000),
    ):
        (landing_dir / file_name).write_text(text)
        os.utime(landing_dir / file_name, (hour(modified_hour).timestamp(),) * 2)
        ingested_df = jobs.stream_ingest_claim_files(
            spark, str(tmp_path / "data"), workspace
        )
    expected = query(
        odd_dir,
        f"FROM ({jobs_sql.STREAMED_CLAIMS}) WHERE source_file = '{source_file}'",
    )
    assert_tables_equal(
        ingested_df.where(ingested_df.source_file == source_file), expected
    )
    assert ingested_df.count() == 2 * len(expected)


def test_scoring_stream_raises_on_missing_model(spark, odd_dir):
    with pytest.raises(MissingInputError, match="retired"):
        jobs.stream_score_claims(spark, odd_dir, run_id="retired")
