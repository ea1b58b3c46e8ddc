"""Test that per-task memory usage and shuffle size stay bounded as tables grow."""

import re

import numpy as np
import pyarrow as pa
import pytest

from claimwright.operators import dedup, keys
from claimwright.operators.shaping import create_local_df
from claimwright.retrieval import chunking, vectors
from tests.support import (
    force_large_table_paths,
    assert_tables_equal,
    column,
    get_physical_plan,
    rows,
)

# Synthetic policy texts, about 2 million characters in total.
TEXTS = [
    None,
    *(f"Rule {number} applies to each claim.\n\n" * 600 for number in range(100)),
    "",
]


def test_large_input_is_chunked_in_bounded_batches():
    chunker = chunking.Packer()
    batches = list(chunking.iter_chunk_batches(pa.array(TEXTS), chunker))
    assert max(batch.nbytes for batch in batches) < 1.1 * chunking.MAX_BATCH_CHARS
    expected = [list(chunker.passages(text or "")) for text in TEXTS]
    assert len(batches) > 3 and pa.concat_arrays(batches).to_pylist() == expected


def test_key_uniqueness_scales_shuffle_partitions_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(keys, "KEYS_PER_TASK", 3)
    raw_keys = ["a", "a", " A", "A ", "\ta", "", " ", None, None]
    df = create_local_df(spark, ([key] for key in raw_keys), "key string")
    audit_df = keys.key_uniqueness(df, "key")
    plan = get_physical_plan(audit_df)
    assert "Expand" not in plan
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["3", "3"]
    assert rows(audit_df) == [("key", 9, 1, 2, 6, 3, 2, 3)]
    assert rows(keys.key_uniqueness(df.limit(0), "key")) == [
        ("key", 0, 1, 0, 0, 0, 0, 0)
    ]


def test_chunks_map_to_source_documents_across_batches(spark):
    assert sum(len(text or "") for text in TEXTS) > 3 * chunking.MAX_BATCH_CHARS
    documents = [(f"{doc_index}.txt", text) for doc_index, text in enumerate(TEXTS)]
    df = create_local_df(spark, documents, "source_doc string, text string").coalesce(1)
    expected = (
        (f"{name}__chunk_{index}", name, index, chunk)
        for name, text in documents
        for index, chunk in enumerate(chunking.Packer().passages(text or ""))
    )
    assert rows(chunking.chunk_documents(df)) == sorted(expected)


def test_top_k_search_does_not_copy_embeddings(monkeypatch):
    num_passages = 10_000
    dim = vectors.EMBEDDING_DIM
    memory_samples = []
    original_unit_matrix = vectors.unit_matrix
    indices = np.random.default_rng(0).permutation(num_passages)
    embeddings = pa.array(list(np.eye(dim, dtype=np.float32)[indices % dim]))
    ids = [f"{index:05}" for index in indices]
    passages = pa.table({"passage_id": ids, "source_doc": ids, "embedding": embeddings})
    queries = pa.table({"question_id": ["q"], "embedding": [np.eye(dim)[7]]})

    def unit_matrix_spy(batch):
        memory_samples.append(pa.total_allocated_bytes())
        return original_unit_matrix(batch)

    monkeypatch.setattr(vectors, "unit_matrix", unit_matrix_spy)
    baseline_bytes = pa.total_allocated_bytes()
    matches = vectors._compute_top_k_matches(queries, passages, k=3)
    assert max(memory_samples) - baseline_bytes < embeddings.nbytes / 10
    assert sorted(matches["passage_id"].to_pylist()) == ["00007", "00391", "00775"]


@pytest.mark.parametrize("words", [1, 2**20])
def test_only_duplicate_candidates_are_deduplicated(spark, monkeypatch, words):
    monkeypatch.setattr(dedup, "MARK_WORDS", words)
    duplicates = [("a", 1, 1), ("a", 2, 2), ("a", 3, 2), ("b", 1, 1), ("b", 1, 1)]
    records = [
        *duplicates,
        (None, 1, 2),
        (None, 2, 1),
        *((f"k{n}", n, 0) for n in range(200)),
    ]
    df = create_local_df(spark, records, "key string, value int, loaded int")
    with force_large_table_paths(spark):
        _, candidates_df = dedup._split_duplicate_candidates(df, ["key"])
        candidate_keys = set(column(candidates_df, "key"))
        assert (
            candidate_keys > {"a", "b", None}
            if words == 1
            else candidate_keys == {"a", "b", None}
        )
        deduplicated_df = dedup.dedup_latest(df, ["key"], "loaded", repeats_only=True)
        assert_tables_equal(deduplicated_df, dedup.dedup_latest(df, ["key"], "loaded"))
