"""Test batch job side effects and results that have no exact SQL equivalent."""

import bisect
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimwright import cli
from claimwright.claims.features import cast_count_feature
from claimwright.claims.views import VIEWS
from claimwright.errors import DataQualityError, MissingInputError
from claimwright.plans import (
    decisions,
    end_to_end,
    preparation,
    quality,
    reporting,
    reporting_sql,
    serving,
    trusted,
    trusted_sql,
    upsert,
)
from claimwright.schemas import CLAIMS
from claimwright.session import get_shared_dir
from claimwright.sources.tables import ClaimTables
from tests.odd_data import CLAIM_HEADER
from tests.support import (
    assert_tables_equal,
    column,
    hour,
    load,
    query,
    make_raw_table,
    rows,
    write_tables,
)


def list_report_names(workspace, job_name):
    report_dir = Path(workspace.path("reports", job_name).removeprefix("file:"))
    return {path.name for path in report_dir.iterdir()}


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    tables = {name: load(odd_dir, name).slice(0, 0) for name in ClaimTables._fields}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("job", [quality.audit_raw_claims, quality.null_profile])
def test_quality_checks_reject_empty_input(spark, empty_dir, job):
    with pytest.raises(DataQualityError, match="claims is empty"):
        job(spark, empty_dir)


def test_empty_tables_return_zero_counts_or_no_rows(spark, empty_dir):
    kpi_df = reporting.refresh_dashboard(spark, empty_dir)
    assert rows(kpi_df) == [(0, 0, 0, None, None, 0, None, None)]
    assert rows(reporting.imputation_readiness(spark, empty_dir)) == [(0, 0, 0, None)]
    assert rows(quality.explore_raw_claims(spark, empty_dir)) == [
        (0,) * 4 + (None,) * 4 + (0,) * 3
    ]
    assert rows(trusted.procedure_key_overlap(spark, empty_dir)) == [(0, 0, 0, 0)]
    assert column(trusted.build_clean_layer(spark, empty_dir), "row_count") == [0] * 19
    assert decisions.wide_claims(spark, empty_dir).isEmpty()
    assert preparation.claim_features(spark, empty_dir).isEmpty()
    assert rows(reporting.monthly_reach_estimates(spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]


def test_analysis_recommends_missing_amount_action_and_writes_summaries(
    spark, odd_dir, workspace
):
    result = reporting.analyze_raw_claims(spark, odd_dir, workspace).first()
    assert result[:3] == (21, 10, 7)
    assert (str(result.date_from), str(result.date_to)) == ("1970-01-01", "2025-12-31")
    assert result[5:8] == (5, 23.81, "ESCALATE") and "23.81%" in result.rationale
    summary_queries = {
        "provider_summary": reporting_sql.CLAIMS_PER_PROVIDER,
        "diagnosis_summary": reporting_sql.CLAIMS_PER_DIAGNOSIS,
    }
    for name, sql in summary_queries.items():
        assert_tables_equal(workspace.table(name), query(odd_dir, sql))


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_published_views_match_reference_sql(spark, request, workspace, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = reporting.publish_report_views(spark, data_dir, workspace)
    view_metadata = {row[0]: row[1:] for row in rows(published_df)}
    assert view_metadata.keys() == VIEWS.keys()
    for view in VIEWS:
        expected = query(
            data_dir, getattr(reporting_sql, view.removeprefix("vw_").upper())
        )
        assert_tables_equal(spark.table(workspace.catalog_name(view)), expected)
        assert view_metadata[view] == (False, expected.num_columns, expected.num_rows)


def test_views_reflect_appended_data(spark, odd_dir, workspace, tmp_path):
    data_dir = tmp_path / "data"
    write_tables(
        data_dir, **{name: load(odd_dir, name) for name in ClaimTables._fields[1:]}
    )
    unbilled_claims = make_raw_table(
        CLAIMS, [("C1", None, None, None, None, None, None, None, 1)]
    )
    write_tables(data_dir / "claims.parquet", first=unbilled_claims)
    published_rows = rows(reporting.publish_report_views(spark, data_dir, workspace))
    assert (
        rows(reporting.publish_report_views(spark, data_dir, workspace))
        == published_rows
    )
    write_tables(data_dir / "claims.parquet", second=unbilled_claims)
    spark.catalog.refreshTable(workspace.catalog_name("source_claims"))
    assert spark.table(workspace.catalog_name("vw_missing_billed_claims")).count() == 2


def test_dashboard_writes_ten_reports(spark, small_dir, workspace):
    reporting.refresh_dashboard(spark, small_dir, workspace)
    assert len(list_report_names(workspace, "dashboard")) == 10
    assert None not in column(
        workspace.folder("reports/dashboard/by_specialty"), "specialty"
    )
    costliest_df = workspace.folder("reports/dashboard/costliest_claims").orderBy(
        "place"
    )
    amounts = query(small_dir, reporting_sql.HIGH_COST_CLAIMS)[
        "billed_amount"
    ].to_pylist()
    assert column(costliest_df, "billed_amount") == sorted(amounts, reverse=True)[:20]


def test_audit_warns_with_examples(spark, odd_dir, workspace, caplog):
    quality.audit_raw_claims(spark, odd_dir, workspace)
    for warning in (
        "sparse columns",
        "repeated claim ids",
        "formatted codes",
        "unlisted keys",
    ):
        assert warning in caplog.text
    assert "' d1'" in caplog.text
    assert ("claims", 21, 9) in rows(workspace.folder("reports/audit/table_shapes"))


def test_clean_layer_has_audit_columns_and_validation_reports(
    spark, odd_dir, workspace
):
    trusted.build_clean_layer(spark, odd_dir, workspace)
    for name in ClaimTables._fields:
        clean_df = spark.table(workspace.catalog_name(f"clean_{name}"))
        assert clean_df.columns[-2:] == ["cleaned_at", "silver_version"]
        assert "ingestion_time" not in clean_df.columns
    duplicate_keys_df = workspace.folder("reports/clean_layer/repeated_keys")
    assert column(duplicate_keys_df, "surplus_rows_null_as_key") == [0] * 4
    report_names = list_report_names(workspace, "clean_layer")
    assert report_names >= {"remaining_nulls", "risk_scores", "imputation"}


def test_wide_claims_partitions_output_and_logs_warnings(
    spark, odd_dir, workspace, tmp_path, caplog
):
    decisions.wide_claims(spark, odd_dir, workspace)
    partitions = {
        path.name for path in (tmp_path / "workspace/wide_claims").glob("denial_flag=*")
    }
    assert partitions == {"denial_flag=0", "denial_flag=1"}
    output_columns = workspace.folder("wide_claims").columns
    assert "_silver_timestamp" in output_columns and "doctor_name" not in output_columns
    for warning in (
        "could not be parsed",
        "Repeated keys in providers",
        "nulls in claim_id",
    ):
        assert warning in caplog.text


def test_label_noise_flips_two_percent_of_each_class(spark, medium_dir):
    labelled_df = preparation.label_claims(spark, medium_dir)
    labels = dict(labelled_df.select("claim_id", "denial_flag").collect())
    scored_df = preparation.final_risk_scores(spark, medium_dir)
    rule_flags = scored_df.select("claim_id", "rule_flag").collect()
    for flag in (0, 1):
        flips = [
            labels[claim_id] != flag
            for claim_id, rule_flag in rule_flags
            if rule_flag == flag
        ]
        assert abs(sum(flips) - 0.02 * len(flips)) <= 1 + 0.6 * len(flips) ** 0.5


def test_claims_excluded_from_features_are_reported(spark, odd_dir, workspace):
    features_df = preparation.claim_features(spark, odd_dir, workspace)
    excluded_rows = rows(workspace.folder("reports/features/left_out"))
    assert ("C6", "claim_age_days") in excluded_rows
    assert (
        features_df.count() + len(excluded_rows)
        == query(odd_dir, trusted_sql.CLEAN_CLAIMS).num_rows
    )


def assert_approx_quantile(value, sorted_values, quantile):
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = 1 + 0.001 * len(sorted_values)
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, medium_dir):
    amounts = sorted(
        load(medium_dir, "claims")["billed_amount"].drop_null().to_pylist()
    )
    result = quality.billed_distribution(spark, medium_dir).first()
    assert result.claims_with_amount == len(amounts)
    assert (result.min_billed, result.max_billed) == (amounts[0], amounts[-1])
    for percentile in (25, 50, 75, 90):
        assert_approx_quantile(result[f"p{percentile}"], amounts, percentile / 100)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    claims_sql = trusted_sql.FLAGGED_CLAIMS
    sql = f"SELECT procedure_code, list(billed_amount) FROM ({claims_sql}) GROUP BY 1"
    amounts_by_code = dict(zip(*query(data_dir, sql).to_pydict().values()))
    non_null_by_code = {
        code: sorted(a for a in amounts if a is not None)
        for code, amounts in amounts_by_code.items()
    }
    all_amounts = sorted(
        amount for amounts in non_null_by_code.values() for amount in amounts
    )
    estimates = rows(trusted.procedure_median_estimates(spark, data_dir))
    assert len(estimates) == len(amounts_by_code)
    for code, non_null_count, null_count, median, source in estimates:
        assert (non_null_count, non_null_count + null_count) == (
            len(non_null_by_code[code]),
            len(amounts_by_code[code]),
        )
        assert source == ("procedure" if non_null_count else "overall")
        assert_approx_quantile(median, non_null_by_code[code] or all_amounts, 0.5)


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_dir):
    sql = f"""
    SELECT period, count(*) AS row_count, count(DISTINCT patient_id) AS approx_patients,
           count(DISTINCT provider_id) AS approx_providers
    FROM (SELECT *, unnest(['all', coalesce(strftime(day, '%Y-%m'), 'undated')]) AS period
          FROM (SELECT *, {reporting_sql.CLAIM_DAY} AS day FROM claims))
    GROUP BY period"""
    assert_tables_equal(
        reporting.monthly_reach_estimates(spark, odd_dir), query(odd_dir, sql)
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    claims_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("patient_id"),
        F.lit(None).cast("string").alias("provider_id"),
        F.when(F.col("id") % 2 == 0, "2025-01-01").alias("claim_date"),
    )
    estimates = []
    for num_partitions in (3, 7):
        claims_df.repartition(num_partitions).write.parquet(
            f"{tmp_path}/claims.parquet", mode="append"
        )
        estimates.append(
            rows(reporting.monthly_reach_estimates(spark, tmp_path).drop("row_count"))
        )
    assert estimates[0] == estimates[1]
    for period, patient_count, provider_count in estimates[0]:
        assert patient_count == pytest.approx(
            200_000 if period == "all" else 100_000, rel=0.03
        )
        assert provider_count == 0


def test_upsert_is_idempotent(spark, odd_dir, workspace):
    merged_df = upsert.upsert_claim_deliveries(spark, odd_dir, workspace)
    actions = dict(merged_df.select("claim_id", "merge_action").collect())
    assert [actions[claim_id] for claim_id in ("N1", "C1", "C2", "C5")] == [
        "inserted",
        "updated",
        "unchanged",
        "unchanged",
    ]
    table = upsert.get_current_claims_table(workspace)
    version = table.version()
    rerun_df = upsert.upsert_claim_deliveries(spark, odd_dir, workspace)
    assert (
        set(column(rerun_df, "merge_action")) == {"unchanged"}
        and table.version() == version
    )
    assert_tables_equal(table.read(), merged_df.drop("merge_action"))
    origins = column(workspace.folder("quarantine"), "origin")
    assert sorted(origins) == ["delivered", "delivered", "stored", "stored"]


def make_landing_table(file_name, *lines):
    csv_text = "\n".join([CLAIM_HEADER, *lines])
    record = {
        "file_name": file_name,
        "dataset": "claims",
        "received_at": hour(20),
        "csv_text": csv_text,
    }
    return pa.Table.from_pylist([record])


def test_quarantine_stores_rejected_rows_once_per_delivery(
    spark, odd_dir, workspace, tmp_path
):
    first_batch = make_landing_table("a.csv", "A1,M1", ",M1")
    second_batch = make_landing_table("b.csv", "B1", ",M1", ",M2", ",M2")
    for batch_index, landing_files in enumerate(
        [first_batch, second_batch, second_batch]
    ):
        tables = {"claims": load(odd_dir, "claims"), "landing_files": landing_files}
        data_dir = write_tables(tmp_path / str(batch_index), **tables)
        merged_df = upsert.upsert_claim_deliveries(spark, data_dir, workspace)
    assert {"A1", "B1"} <= set(column(merged_df, "claim_id"))
    assert rows(
        workspace.folder("quarantine").groupBy("source_file", "patient_id").count()
    ) == [
        (None, "M9", 2),
        ("a.csv", "M1", 1),
        ("b.csv", "M1", 1),
        ("b.csv", "M2", 2),
    ]


def test_deliveries_are_scored_from_saved_statistics(
    spark, odd_dir, workspace, tmp_path
):
    features_by_claim = {
        row[0]: row[1:-1] for row in rows(preparation.claim_features(spark, odd_dir))
    }
    serving.score_delivered_claims(spark, odd_dir, workspace)
    landing_files = make_landing_table(
        "later.csv",
        " c3,M3,P2,D3,T1,150.01,2025-02-28",
        "C14,M7,p5,D5,T6,,2025-06-15",
        "X1,M1,P7,D77,T1,,2026-01-10",
        "X2,M1,P1,D1,T1,5,soon",
    )
    new_batch_dir = write_tables(
        tmp_path, landing_files=landing_files, model_trees=load(odd_dir, "model_trees")
    )
    scored_rows = rows(serving.score_delivered_claims(spark, new_batch_dir, workspace))
    # T1 has historical amounts of 110, 150, 150.01, 200 and 200.01, and an expected cost of 100.
    unseen_claim_features = pytest.approx(
        (1.5001, 50.01, 1, 0, 0, 2, 0, 0, 1, 0, 0, -10)
    )
    assert [row[1:13] for row in scored_rows] == [
        features_by_claim["C14"],
        features_by_claim["C3"],
        unseen_claim_features,
    ]
    assert rows(workspace.folder("reports/unscored_deliveries")) == [
        ("X2", "claim_age_days")
    ]
    with pytest.raises(MissingInputError, match="retired"):
        serving.score_delivered_claims(spark, new_batch_dir, workspace, "retired")


def test_count_feature_raises_on_integer_overflow(spark):
    counts_df = spark.range(2**31 - 1, 2**31 + 1, numPartitions=2).select(
        cast_count_feature(F.col("id"))
    )
    assert counts_df.first()[0] == 2**31 - 1
    with pytest.raises(PySparkException, match="2147483648 claims"):
        counts_df.collect()


def test_jobs_that_write_tables_leave_no_staging_dirs(spark, odd_dir):
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"), "claimwright")
    initial_staging_dirs = set(scratch_dir.glob("stage-*"))
    assert trusted.clean_claims(spark, odd_dir).count() == 16
    assert set(scratch_dir.glob("stage-*")) == initial_staging_dirs


def test_wide_pipeline_writes_reports_and_can_be_restarted(spark, odd_dir, workspace):
    with pytest.raises(MissingInputError, match="raw/claims"):
        end_to_end.files_to_wide_claims(spark, odd_dir, workspace, start_at="audit")
    wide_table = end_to_end.files_to_wide_claims(spark, odd_dir, workspace).toArrow()
    assert workspace.folder("reports/audit_summary").first().total_claims == 12
    assert (
        workspace.folder("reports/wide_layer").first().total_rows
        == len(wide_table)
        == 9
    )
    assert set(column(workspace.folder("raw/claims"), "_is_phi")) == {True}
    assert_tables_equal(
        end_to_end.files_to_wide_claims(spark, "gone", workspace, "wide"), wide_table
    )


def test_stages_report_missing_inputs_and_can_be_restarted(spark, odd_dir, workspace):
    with pytest.raises(MissingInputError, match="clean_claims"):
        end_to_end.files_to_features(spark, odd_dir, workspace, start_at="labels")
    with pytest.raises(ValueError, match="the stages are"):
        end_to_end.files_to_features(spark, odd_dir, workspace, start_at="letters")
    end_to_end.run_stages(workspace, odd_dir, "raw", "base")
    restarted_df = end_to_end.files_to_features(
        spark, odd_dir, workspace, start_at="labels"
    )
    assert_tables_equal(restarted_df, end_to_end.files_to_features(spark, odd_dir))


def test_cli_runs_job_with_options(spark, odd_dir, workspace, capsys):
    args = ["--data", odd_dir, "--workspace", workspace.root, "--bins", "4", "--save"]
    cli.main(["billed_histogram", *args])
    assert "lower_edge" in capsys.readouterr().out
    assert workspace.folder("reports/billed_histogram").count() == 4


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)
