import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from claimwright.llm import documents, row_lookup
from claimwright.llm.exact_duplicates import drop_exact_duplicates
from claimwright.llm.row_lookup import join_without_shuffle
from claimwright.operators.execution import materialize, temporary_stages
from claimwright.operators.shaping import create_local_df
from tests.llm import corpus
from tests.support import force_large_table_paths, get_physical_plan, rows, settings

RECORDS = [(None if n % 3 == 0 else n % 70, f"text {n}") for n in range(200)]
LABELS = {None: 1, 1: None, 2: 0, 68: 1, 999: 0}
EXPECTED_MATCHES = [
    (doc_id, text, LABELS[doc_id]) for doc_id, text in RECORDS if doc_id in LABELS
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("lookup") / "two words")
    small_row_group_options = {
        "parquet.block.size": 1,
        "parquet.page.size.row.check.min": 10,
    }
    corpus.make_corpus(spark, RECORDS).write.options(**small_row_group_options).parquet(
        data_dir
    )
    return spark.read.parquet(data_dir)


@pytest.fixture(scope="module")
def keys(spark):
    return create_local_df(spark, LABELS.items(), "doc_id long, label int")


def same(df, expected):
    return sorted(rows(df), key=repr) == sorted(expected, key=repr)


def test_joins_without_shuffle_regardless_of_file_splits(
    spark, docs, keys, monkeypatch
):
    monkeypatch.setattr(row_lookup, "BLOCK_ROWS", 16)
    with force_large_table_paths(spark):
        matched_df = join_without_shuffle(docs, keys, ["doc_id"], "inner")
        unmatched_df = join_without_shuffle(
            docs.where("doc_id > 1"), keys, ["doc_id"], "left_anti"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert "Exchange" not in get_physical_plan(matched_df) + get_physical_plan(
            unmatched_df
        )
        assert same(matched_df, EXPECTED_MATCHES)
        assert same(
            unmatched_df,
            [row for row in RECORDS if row[0] not in LABELS and row[0] > 1],
        )


def test_distinguishes_exploded_rows_with_same_file_position(docs, keys):
    exploded_df = docs.select(
        F.explode(F.array("doc_id", F.lit(500))).alias("doc_id"), "text"
    )
    assert same(
        join_without_shuffle(exploded_df, keys, ["doc_id"], "inner"), EXPECTED_MATCHES
    )


def test_handles_empty_keys_and_empty_input(docs, keys):
    assert same(
        join_without_shuffle(docs, keys.limit(0), ["doc_id"], "left_anti"), RECORDS
    )
    assert same(join_without_shuffle(docs.limit(0), keys, ["doc_id"], "inner"), [])


def test_raises_when_staged_matches_are_deleted(spark, docs, keys):
    with temporary_stages(spark):
        unmatched_df = join_without_shuffle(docs, keys, ["doc_id"], "left_anti")
    with pytest.raises(PythonException, match="are gone"):
        unmatched_df.collect()


def test_deduplicates_edge_case_rows_without_broadcasting_keys(spark, monkeypatch):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", 0)
    conflicting_columns = dict.fromkeys(
        ["block", "place", "_match", "_metadata"], F.lit("mine")
    )
    docs = materialize(
        corpus.make_edge_case_corpus(spark).withColumns(conflicting_columns)
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in rows(deduped_df)] == [None, -3, 2, 3, 4, 5, 6, 7, 8, 9]
