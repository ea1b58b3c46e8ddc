"""Test jobs on eight synthetic claims against manually calculated results."""

from functools import partial

import pyarrow as pa
import pytest

from claimwright.operators.execution import run_concurrently
from claimwright.plans import (
    decisions,
    preparation,
    quality,
    reporting,
    serving,
    trusted,
)
from claimwright.schemas import CLAIMS, COSTS, DIAGNOSES, FEATURES, PROVIDERS
from tests.odd_data import NODE_TYPE
from tests.support import column, make_raw_table, rows, write_tables

CLAIM_ROWS = [
    ("A", "M1", "P1", "D1", "T1", 150.0, "2025-01-10", 0, 1),
    ("B", "M1", "P1", "D1", "T1", 150.4, "2025-02-10", 1, 1),
    ("C", "M2", "P2", " d1", "T1", None, "2025-02-30", 1, 1),
    ("D", "M2", "P2", "D2", "T2", 20.1, "2025-03-01", 0, 1),
    ("E", "M3", "p1", None, "t1", 300.0, "2025-03-05", 0, 1),
    ("F", "M3", None, "D1", None, -10.0, None, None, 1),
    ("F", "M3", None, "D1", None, -10.0, None, None, 1),
    (None, "M4", "P9", "D1", "T3", 200_000.0, "2025-03-11", 1, 1),
]
PROVIDER_ROWS = [
    ("P1", "Dr One", "Skin", "Hill", 1),
    ("P2", "Dr Two", None, "Dale", 1),
    ("P2", "Dr Two", "bones", "Dale", 2),
]
DIAGNOSIS_ROWS = [("D1", "Rash", "Low", 1), ("D2", None, "critical", 1)]
COST_ROWS = [
    ("T1", 90.0, 100.0, "west", 1),
    ("T2", 10.0, 10.0, "East", 1),
    ("T2", None, 20.0, " WEST", 2),
    ("T3", 0.0, 0.0, None, 1),
    ("T4", 30.005, None, "North", 1),
]

# Each test case is (job, columns to compare, expected rows).
EXPECTED_RESULTS = [
    (
        reporting.price_check,
        "claim_id expected_cost billing_ratio pricing_flag",
        [
            ("A", 100, 1.5, "NORMAL"),
            ("B", 100, 1.5, "OVERPRICED"),
            ("C", 100, None, "NORMAL"),
            ("D", 10, 2.01, "OVERPRICED"),
            ("D", 20, 1.01, "NORMAL"),
        ],
    ),
    (
        reporting.top_overpriced_claims,
        "place claim_id billing_ratio",
        [(1, "D", 2.01), (2, "A", 1.5), (3, "B", 1.5), (4, "D", 1.01), (5, "C", None)],
    ),
    (
        reporting.top_providers,
        "ranking place provider_id total_claims avg_billed",
        [
            ("amount", 1, "P9", 1, 200_000),
            ("amount", 2, "p1", 1, 300),
            ("amount", 3, "P1", 2, 150.2),
            ("amount", 4, "P2", 2, 20.1),
            ("volume", 1, "P1", 2, 150.2),
            ("volume", 2, "P2", 2, 20.1),
            ("volume", 3, "P9", 1, 200_000),
            ("volume", 4, "p1", 1, 300),
        ],
    ),
    (
        reporting.overpricing_by_specialty,
        "*",
        [
            (None, 3, 1.51, 1, 33.3),
            ("Skin", 2, 1.5, 1, 50),
            ("bones", 3, 1.51, 1, 33.3),
        ],
    ),
    (
        reporting.claims_by_specialty,
        "*",
        [
            (None, 5, 40_060.02, 200_300.1, 1),
            ("Skin", 2, 150.2, 300.4, 0),
            ("bones", 2, 20.1, 20.1, 1),
        ],
    ),
    (reporting.missing_billed_claims, "claim_id expected_cost", [("C", 100)]),
    (
        reporting.high_cost_claims,
        "patient_id doctor_name billing_ratio",
        [("M4", None, None)],
    ),
    (quality.duplicate_claim_ids, "*", [("F", 2)]),
    (
        trusted.clean_costs,
        "*",
        [
            ("T1", 90, 100, "West"),
            ("T2", 90, 20, "West"),
            ("T3", 0, 0, "Unknown"),
            ("T4", 30.01, 20, "North"),
        ],
    ),
    (
        trusted.clean_diagnoses,
        "*",
        [("D1", "Rash", "Mild"), ("D2", "Unknown", "Severe")],
    ),
    (
        preparation.final_risk_scores,
        "claim_id pre_risk_score billing_points risk_tier rule_flag",
        [
            (None, 0, 0, "None", 1),
            ("A", 0, 0, "None", 1),
            ("B", 0, 2, "Low", 1),
            ("C", 3, 2, "High", 0),
            ("D", 0, 0, "None", 1),
            ("E", 2, 4, "High", 0),
            ("F", 9, 0, "Critical", 0),
        ],
    ),
    (
        preparation.claim_base,
        "claim_id billed_amount provider_specialty diag_category expected_cost proc_region",
        [
            (None, 200_000, None, "Rash", 0, "Unknown"),
            ("A", 150, "Skin", "Rash", 100, "West"),
            ("B", 150.4, "Skin", "Rash", 100, "West"),
            ("C", 150.4, "Bones", "Rash", 100, "West"),
            ("D", 20.1, "Bones", "Unknown", 20, "West"),
            ("E", 300, "Skin", None, 100, "West"),
            ("F", 150.4, None, "Rash", None, None),
        ],
    ),
    (
        preparation.provider_risk_features,
        "*",
        [
            (None, "P9", 0, 0, 200_000, 0, 0, 3, 0),
            ("A", "P1", 3, 0.3333, 200.1333, 0.9999, 0, 1, 1),
            ("B", "P1", 3, 0.3333, 200.1333, 0.9999, 0, 2, 1),
            ("C", "P2", 2, 0.5, 85.25, 1, 1, None, 1),
            ("D", "P2", 2, 0.5, 85.25, 1, 0, 3, 1),
            ("E", "P1", 3, 0.3333, 200.1333, 0.9999, 1, 3, 1),
            ("F", "UNKNOWN", 1, 1, 150.4, 1, 2, None, -1),
        ],
    ),
    (
        preparation.claim_features,
        "claim_id billing_ratio provider_specialty_enc severity_score "
        "diag_claim_count claim_age_days",
        [
            (None, 1, 0, 1, 4, 0),
            ("A", 1.5, 1, 1, 4, 60),
            ("B", 1.504, 1, 1, 4, 29),
            ("D", 1.005, 0, 3, 1, 10),
            ("E", 3, 1, 2, 1, 6),
        ],
    ),
    (
        decisions.wide_decision_report,
        "*",
        [
            (0, "LOW", "NONE", 5, 0, 0, 40_068.12, 18.18, True),
            (0, "MEDIUM", "R03_MISSING_BILLED_AMOUNT", 2, 0, 0, 0, 18.18, True),
            (0, "MEDIUM", "R04_EXTREME_OVERBILLING", 2, 0, 0, 20.1, 18.18, True),
            (1, "HIGH", "R01_MISSING_DIAGNOSIS", 1, 1, 0, 300, 18.18, True),
            (1, "HIGH", "R02_MISSING_PROCEDURE", 1, 0, 1, 0, 18.18, True),
        ],
    ),
    (decisions.wide_layer_report, "*", [(11, 2, 18.18, 5, 3, 4, 1, 1, 18_243.71)]),
    (
        quality.unlisted_keys,
        "key_column key_value row_count",
        [
            ("diagnosis_code", None, 1),
            ("diagnosis_code", " d1", 1),
            ("procedure_code", None, 2),
            ("procedure_code", "t1", 1),
            ("provider_id", None, 2),
            ("provider_id", "P9", 1),
            ("provider_id", "p1", 1),
        ],
    ),
    (
        decisions.wide_join_audit,
        "*",
        [
            (1, "providers", 7, 9, True, 5),
            (2, "diagnoses", 9, 9, False, 3),
            (3, "procedure_costs", 9, 11, True, 4),
        ],
    ),
    (
        serving.model_class_report,
        "report_line precision_score recall_score f1_score support",
        [
            ("accuracy", None, None, 0.6, 25),
            ("approved", 0.5, 0.5, 0.5, 10),
            ("denied", 2 / 3, 2 / 3, 2 / 3, 15),
            ("macro", 7 / 12, 7 / 12, 7 / 12, 25),
            ("weighted", 0.6, 0.6, 0.6, 25),
        ],
    ),
    (
        serving.model_confusion_matrix,
        "actual_flag predicted_flag claim_count",
        [(0, 0, 10), (0, 1, 5), (1, 0, 5), (1, 1, 5)],
    ),
    (
        serving.compare_stored_models,
        "*",
        [("production", 25, 0.6, 0.6667, 0.6667, 0.6667, 0.5833, True)],
    ),
    (
        serving.model_feature_importance,
        "*",
        [("production", "billing_ratio", 1, 3, 1, 1)],
    ),
    (
        serving.score_new_claims,
        "predicted_status risk_level denial_probability",
        [("APPROVED", "LOW", 0.268941421)] * 10 + [("DENIED", "MEDIUM", 0.5)] * 20,
    ),
    (
        reporting.claims_per_provider,
        "*",
        [
            (None, None, None, None, 2, -10, -20),
            ("P1", "Dr One", "Skin", "Hill", 2, 150.2, 300.4),
            ("P2", "Dr Two", None, "Dale", 2, 20.1, 20.1),
            ("P2", "Dr Two", "bones", "Dale", 2, 20.1, 20.1),
            ("P9", None, None, None, 0, 200_000, 200_000),
            ("p1", None, None, None, 1, 300, 300),
        ],
    ),
    (
        reporting.claims_per_diagnosis,
        "*",
        [
            (None, None, None, 1, 300),
            (" d1", None, None, 1, None),
            ("D1", "Rash", "Low", 4, 40_056.08),
            ("D2", None, "critical", 1, 20.1),
        ],
    ),
    (
        reporting.claims_by_region,
        "*",
        [
            (None, 3, 50_070, 0, 200_280, None),
            (" WEST", 1, 20.1, 20, 20.1, 0.5),
            ("East", 1, 20.1, 10, 20.1, 101),
            ("west", 3, 150.2, 100, 300.4, 50.2),
        ],
    ),
    (reporting.claims_by_category, "*", [("Rash", "Low", 4, 40_056.08)]),
    (reporting.claims_by_severity, "*", [("Low", 4, 40_056.08), ("critical", 1, 20.1)]),
    (
        reporting.monthly_trend,
        "*",
        [("2025-01", 1, 150), ("2025-02", 1, 150), ("2025-03", 2, 200_320)],
    ),
    (
        reporting.raw_risk_distribution,
        "*",
        [
            ("High", "Missing Bill", 1),
            ("High", "Overpriced", 2),
            ("Low", "Normal", 3),
            ("Medium", "Missing Identity", 2),
        ],
    ),
    (reporting.imputation_readiness, "*", [(1, 1, 0, 100)]),
    (
        reporting.claims_with_provider,
        "claim_id doctor_name specialty",
        [
            (None, None, None),
            ("A", "Dr One", "Skin"),
            ("B", "Dr One", "Skin"),
            ("C", "Dr Two", None),
            ("C", "Dr Two", "bones"),
            ("D", "Dr Two", None),
            ("D", "Dr Two", "bones"),
            ("E", None, None),
            ("F", None, None),
            ("F", None, None),
        ],
    ),
    (reporting.refresh_dashboard, "*", [(8, 4, 4, 200_601, 28_657, 1, 12.5, 87.5)]),
    (
        quality.key_uniqueness,
        "*",
        [
            ("claims", "claim_id", 8, 9, 1, 6, 2, 1, 6),
            ("diagnoses", "diagnosis_code", 2, 4, 0, 2, 0, 0, 2),
            ("procedure_costs", "procedure_code", 5, 5, 0, 4, 1, 1, 4),
            ("providers", "provider_id", 3, 5, 0, 2, 1, 1, 2),
        ],
    ),
    (
        quality.null_profile,
        "*",
        [
            ("billed_amount", 1, 12.5, "HIGH", "IMPUTE"),
            ("claim_date", 2, 25, "HIGH", "ESCALATE"),
            ("claim_id", 1, 12.5, "HIGH", "IMPUTE"),
            ("denial_flag", 2, 25, "HIGH", "ESCALATE"),
            ("diagnosis_code", 1, 12.5, "HIGH", "IMPUTE"),
            ("patient_id", 0, 0, "OK", "DROP"),
            ("procedure_code", 2, 25, "HIGH", "ESCALATE"),
            ("provider_id", 2, 25, "HIGH", "ESCALATE"),
        ],
    ),
    (
        quality.duplicate_claim_rows,
        "claim_id billed_amount duplicate_count",
        [("F", -10, 2)] * 2,
    ),
    (
        quality.billed_histogram,
        "bin claim_count",
        [(1, 6), *((bin_number, 0) for bin_number in range(2, 100)), (100, 1)],
    ),
    (
        quality.join_coverage,
        "*",
        [
            ("diagnosis_code", 4, 2, 50),
            ("procedure_code", 5, 2, 60),
            ("provider_id", 5, 3, 40),
        ],
    ),
    (
        trusted.clean_providers,
        "*",
        [("P1", "Dr One", "Skin", "Hill"), ("P2", "Dr Two", "Bones", "Dale")],
    ),
    (trusted.imputation_summary, "*", [(7, 2, 1, 1, 1, 2, 1, 1, 1)]),
    (trusted.procedure_key_overlap, "*", [(1, 6, 3, 3)]),
    (
        preparation.risk_score_distribution,
        "*",
        [
            ("final", 0, "None", 3, 42.9),
            ("final", 2, "Low", 1, 14.3),
            ("final", 5, "High", 1, 14.3),
            ("final", 6, "High", 1, 14.3),
            ("final", 9, "Critical", 1, 14.3),
            ("pre", 0, None, 4, 57.1),
            ("pre", 2, None, 1, 14.3),
            ("pre", 3, None, 1, 14.3),
            ("pre", 9, None, 1, 14.3),
        ],
    ),
    (
        preparation.category_codes,
        "*",
        [
            ("diag_category", "Rash", 0, 5),
            ("diag_category", "Unknown", 1, 1),
            ("proc_region", "Unknown", 0, 1),
            ("proc_region", "West", 1, 5),
            ("provider_specialty", "Bones", 0, 2),
            ("provider_specialty", "Skin", 1, 3),
        ],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # A single decision stump: claims with billing_ratio >= 2 get a margin of exactly 0 (denied).
    split = {
        "feature": "billing_ratio",
        "threshold": 2.0,
        "left_node": 1,
        "right_node": 2,
    }
    leaves = [{"node": 1, "leaf_value": 1.0}, {"node": 2, "leaf_value": 0.0}]
    stump = [{"node": 0, **split, "gain": 3.0}, *leaves]
    precheck_data = {
        "claim_id": [f"Q{i}" for i in range(30)],
        **dict.fromkeys(FEATURES, [2, 3, 2, 1, 1, 2] * 5),
        "denial_flag": [0, 0, 1, 0, 1, None] * 5,
    }
    nodes = pa.array([stump], pa.list_(NODE_TYPE))
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        claims=make_raw_table(CLAIMS, CLAIM_ROWS),
        providers=make_raw_table(PROVIDERS, PROVIDER_ROWS),
        diagnoses=make_raw_table(DIAGNOSES, DIAGNOSIS_ROWS),
        procedure_costs=make_raw_table(COSTS, COST_ROWS),
        precheck_claims=pa.table(precheck_data),
        model_trees=pa.table(
            {"tree_id": [1], "run_id": ["production"], "nodes": nodes}
        ),
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_job(job, columns):
        return job, rows(job(spark, data_dir).select(*columns.split()))

    return dict(
        run_concurrently(
            spark,
            (partial(run_job, job, columns) for job, columns, _ in EXPECTED_RESULTS),
        )
    )


def round_floats(records):
    return [
        [round(value, 9) if isinstance(value, float) else value for value in row]
        for row in records
    ]


@pytest.mark.parametrize("case", EXPECTED_RESULTS, ids=lambda case: case[0].__name__)
def test_job_returns_expected_rows(results, case):
    job, _, expected = case
    assert round_floats(results[job]) == round_floats(expected)


def test_explore_raw_claims_creates_views_and_reports(spark, data_dir, workspace):
    def read_report(name):
        return workspace.folder(f"reports/explore/{name}")

    quality.explore_raw_claims(spark, data_dir, workspace)
    row_counts = {"claims": 8, "providers": 3, "diagnoses": 2, "procedure_costs": 5}
    for table, row_count in row_counts.items():
        assert spark.table(f"raw_{table}").count() == row_count
        assert read_report(f"{table}_preview").count() == min(row_count, 5)
    assert [row[-1] for row in rows(read_report("amount_histogram")) if row[-1]] == [
        6,
        1,
    ]
    assert rows(read_report("amount_quartiles").select("p25", "p50", "p75")) == [
        (-10, 150, 300)
    ]
    assert rows(read_report("diagnoses_per_severity")) == [("Low", 1), ("critical", 1)]
    assert rows(read_report("billing_by_severity")) == [
        ("Low", 4, 40_056.08),
        ("critical", 1, 20.1),
    ]
    assert (
        read_report("top_providers").count(),
        read_report("price_check").count(),
    ) == (8, 5)


def test_profiling_and_code_format_audit_write_reports(spark, data_dir, workspace):
    quality.profile_raw_tables(spark, data_dir, workspace)
    assert rows(workspace.folder("reports/profile/amounts")) == [(2, 1)]
    assert rows(workspace.folder("reports/profile/repeated_claim_ids")) == [("F", 2)]
    quality.code_format_audit(spark, data_dir, workspace)
    malformed_df = workspace.folder("reports/badly_formatted_codes").orderBy("claim_id")
    assert (column(malformed_df, "claim_id"), column(malformed_df, "code")) == (
        ["C", "E"],
        [" d1", "t1"],
    )
