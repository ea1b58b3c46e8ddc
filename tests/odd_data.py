"""Small versions of every table, populated with edge-case rows.

All names, IDs, texts and malformed lines are synthetic test data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from claimwright.schemas import CLAIMS, COSTS, DIAGNOSES, FEATURES, PROVIDERS
from tests.support import TIMESTAMP_TYPE, hour, make_raw_table

CLAIM_ROWS = [
    # Three case and whitespace variants of one claim ID, with a tie on the latest load time.
    ("c1", "M1", "P1", "D1", "T1", 100.0, "2025-01-31", 0, 1),
    ("C1", "M1", "P1", "D1", "T1", 110.0, "2025-01-31", 0, 2),
    (" c1 ", "M1", "p1 ", " d1", "t1", 120.0, "2025-01-31", 1, 2),
    # Exact duplicates, plus a correction in the same load with a null amount.
    ("C2", "M2", "P1", "D2", "T1", 150.0, "2025-02-01", 1, 3),
    ("C2", "M2", "P1", "D2", "T1", 150.0, "2025-02-01", 1, 3),
    ("C2", "M2", "P1", "D2", "T1", None, "2025-02-01", 1, 3),
    # Boundary values for the overbilling thresholds.
    ("C3", "M3", "P2", "D3", "T1", 150.01, "2025-02-28", 2, 4),
    ("C4", "M3", "P2", "D3", "T1", 200.0, "2025-02-29", -1, 4),
    ("C5", None, "P2", "D4", "T1", 200.01, "2024-02-29", None, 4),
    ("C6", "M4", None, None, None, None, None, None, 5),
    ("C7", "M4", "P3", "unknown", " Unknown ", 0.0, "1970-01-01", 0, 5),
    ("C8", "", "P9", "", "", -5.0, "2025-1-5", 0, 6),
    ("C9", "M5", "P3", "D1\t", "T2", 1.005, "20250105", 1, 6),
    ("C10", "M5", "P4", "D9", "T3", None, "2025-01-05 00:00", 1, 7),
    ("C11", "M6", "P4", " ", "T4", 250_000.0, "2025-12-31\n", 0, 7),
    ("C12", "M6", "P1", "D2", None, 40.25, "2025-12-31", 0, 8),
    ("C13", "M7", "P1", None, "T5", 80.25, "2025-12-01", 1, 8),
    ("C14", "M7", "p5", "D5", "T6", None, "2025-06-15", 0, 9),
    ("é15", "M8", "P1", "D1", "T9", 999.99, "pending", 0, 9),
    (None, "M9", "P1", "D1", "T1", 500.0, "2025-03-03", 1, 1),
    (None, "M9", "P2", None, "T2", None, "2025-03-04", 0, 2),
]
PROVIDER_ROWS = [
    ("P1", "dr  ada o'quill-marsh", " heart CARE ", "north-town", 1),
    ("P1", "Dr Ada Quill", "éye care", None, 2),
    ("P1", "Dr Ada Quill", "éye care", None, 2),
    (" p2", None, None, "ŁAKE  side", 1),
    ("P2", "Dr Bo", "Zoology", "", 1),
    ("P3", "Dr Cy, Jr", "UNKNOWN", "Hill", 1),
    ("P5", "Dr Di", "", "Dale", 1),
    ("P7", "Dr Idle", "Skin", "Dale", 1),
    (None, "Dr Nobody", "Skin", "Dale", 1),
]
DIAGNOSIS_ROWS = [
    ("D1", "bones", " high", 1),
    ("D1", "BONES", "Low", 2),
    ("d2 ", None, "n/a", 1),
    ("D3", "", None, 1),
    ("D4", "Ödem", "critical", 1),
    ("D5", "UNKNOWN", "medium", 1),
    (None, "lost", "mild", 1),
]
COST_ROWS = [
    ("T1", 100.0, 100.0, "east", 2),
    ("T1", 50.0, 80.0, "West", 1),
    ("T1", 50.0, 80.0, "West", 1),
    ("T2", 0.0, 0.0, "EAST ", 1),
    ("T3", None, None, "East", 1),
    ("T4", 10.005, -1.0, None, 1),
    ("T5", None, None, None, 1),
    ("t6", 30.0, None, "south", 1),
    ("T7", 70.0, 75.5, "unknown", 1),
    (None, 5.0, 5.0, "East", 1),
]

CLAIM_HEADER = ",".join(CLAIMS.columns)
LANDING_FILES = [
    (
        "claims_1.csv",
        "claims",
        3,
        f"{CLAIM_HEADER}\n"
        "c1,M1,P1,D1,T1,130,2025-01-31,0\n"
        "C2,M2,P1,D2,T1,1,2025-02-01,1\n"
        "C5,M3,P2,D4,T1,2,2025-02-01,1\n"
        "\n"
        'N1,"M ""x"", y",P1,D1,T1,"1,200.50",2025-04-01,1\n'
        "N2,M2,P2,,T2,tbc,2025-04-02,1.0,surplus\n"
        "N3,M3\n"
        "N3,M3\n"
        ",M4, p1 ,D1,T1,-7.5,2025-04-03,-1\n"
        ",,,\n"
        'N4,"",P1,D\\1,#T1,NaN,2025-04-04,99999999999\n'
        "N5,M5,P1,D1,T1,12d,2025-04-05,",
    ),
    (
        "_late +50%: é.csv",
        "claims",
        9,
        f"{CLAIM_HEADER}\r\nN1,M1,P1,D1,T1,.5,2025-04-01,0\r\n\r\n",
    ),
    ("claims_empty.csv", "claims", 4, f"{CLAIM_HEADER}\n"),
    (
        "providers_1.csv",
        "providers",
        1,
        f'{",".join(PROVIDERS.columns)}\nP1,"Quill, ""Ada""",éye care,Hill\nP2,Dr Bo\n',
    ),
    (
        "diagnosis_1.csv",
        "diagnosis",
        1,
        f"{','.join(DIAGNOSES.columns)}\nD1,7,\nD2,-8\n",
    ),
    (
        "cost_1.csv",
        "cost",
        1,
        f"{','.join(COSTS.columns)}\nT1,90,100.5,2025-01-31\nT2,1.5,x,\n",
    ),
]

POLICY_DOCUMENTS = {
    "rules.txt": "Rule 1\r\nThe CHARGE must match  the tariff.\r\n\r\nRule 2\rA form\xa0is due.",
    "copy.txt": "Rule 1\nThe CHARGE must match the tariff.\n\nRule 2\nA form\xa0is due.",
    ".hidden é.txt": " ".join(
        f"Sentence {n} is about billing ratio and age." for n in range(90)
    ),
    "tabs.txt": "\t".join(f"w{n % 7}" for n in range(400)),
    "marks.txt": "§ – §",
    "blank.txt": " \n\t ",
    "empty.txt": "",
    "old.bak": "cost diff counts against",
}

NODE_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": pa.float64(),
        "cover": pa.float64(),
        "gain": pa.float64(),
    }
)


def make_random_tree(rng: np.random.Generator, depth: int) -> list[dict]:
    """Build a random unbalanced decision tree.

    Splits use only a few features so that they repeat along a path. Thresholds are whole numbers
    so that feature values can equal them exactly.
    """
    nodes = []

    def add_subtree(remaining_depth: int) -> dict:
        node = {"node": len(nodes)}
        nodes.append(node)
        if remaining_depth == 0 or (remaining_depth < depth and rng.random() < 0.2):
            node.update(
                leaf_value=rng.integers(-4, 5) / 8, cover=float(rng.integers(1, 50))
            )
        else:
            left = add_subtree(remaining_depth - 1)
            right = add_subtree(remaining_depth - 1)
            node.update(
                feature=FEATURES[rng.choice([0, 1, 2, 5, 11])],
                threshold=float(rng.integers(1, 4)),
                left_node=left["node"],
                right_node=right["node"],
                cover=left["cover"] + right["cover"],
                gain=float(rng.integers(1, 9)),
            )
        return node

    add_subtree(depth)
    return nodes


def _make_embeddings(rng: np.random.Generator, count: int) -> pa.Array:
    valid = (rng.normal(size=(count, 384)) * rng.uniform(0.1, 9, (count, 1))).tolist()
    invalid = [None, [0.0] * 384, [1.0] * 256, [None, *[1.0] * 383]]
    return pa.array([*valid, valid[0], valid[0], *invalid], pa.list_(pa.float32()))


def tables() -> dict[str, pa.Table]:
    rng = np.random.default_rng(7)
    depths = {"production": [0, 1, 3, 4, 4], "baseline": [1, 2], "constant": [0]}
    trees = [
        (run_id, make_random_tree(rng, depth))
        for run_id in depths
        for depth in depths[run_id]
    ]
    feature_values = rng.integers(0, 4, (len(FEATURES), 60), dtype=np.int32)
    file_names, datasets, hours, csv_texts = zip(*LANDING_FILES)
    passages = _make_embeddings(rng, 20)
    questions = _make_embeddings(rng, 5)
    return {
        "claims": make_raw_table(CLAIMS, CLAIM_ROWS),
        "providers": make_raw_table(PROVIDERS, PROVIDER_ROWS),
        "diagnoses": make_raw_table(DIAGNOSES, DIAGNOSIS_ROWS),
        "procedure_costs": make_raw_table(COSTS, COST_ROWS),
        "landing_files": pa.table(
            {
                "file_name": file_names,
                "dataset": datasets,
                "received_at": pa.array(map(hour, hours), TIMESTAMP_TYPE),
                "csv_text": csv_texts,
            }
        ),
        "precheck_claims": pa.table(
            {
                "claim_id": [f"Q{i}" for i in range(60)],
                **{
                    name: feature_values[i] * (1.0 if i < 2 else 1)
                    for i, name in enumerate(FEATURES)
                },
                "denial_flag": pa.array(
                    [0, 1, 1, None, 1, 0, 1, 2, 1, 1] * 6, pa.int32()
                ),
                "submitted_at": pa.array(map(hour, range(60)), TIMESTAMP_TYPE),
            }
        ),
        "model_trees": pa.table(
            {
                "tree_id": range(len(trees), 0, -1),
                "run_id": [run_id for run_id, _ in trees],
                "nodes": pa.array([nodes for _, nodes in trees], pa.list_(NODE_TYPE)),
            }
        ),
        "reason_catalog": pa.table(
            {
                "feature": FEATURES,
                "denial_text": [
                    " ",
                    "Zzz qqq.",
                    *(f"The {n} is at fault." for n in FEATURES[2:]),
                ],
                "approval_text": ["?!", *["The charge matches the tariff."] * 11],
            }
        ),
        "policy_documents": pa.table(
            {
                "file_name": list(POLICY_DOCUMENTS),
                "policy_text": list(POLICY_DOCUMENTS.values()),
            }
        ),
        "passage_vectors": pa.table(
            {
                "passage_id": range(len(passages), 0, -1),
                "source_doc": [f"circular_{i % 3}" for i in range(len(passages))],
                "embedding": passages,
            }
        ),
        "question_vectors": pa.table(
            {
                "question_id": range(len(questions) + 1),
                "embedding": pa.concat_arrays([questions, passages[:1]]),
            }
        ),
    }
