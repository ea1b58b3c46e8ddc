import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwright.llm import documents, exact_duplicates, jobs, jobs_sql
from claimwright.llm.exact_duplicates import (
    Snapshot,
    deduplicate_batch,
    drop_exact_duplicates,
)
from claimwright.llm.fuse_filter import FuseFilter
from tests.llm import corpus
from tests.support import force_large_table_paths, assert_tables_equal, query, rows


def brute_force_exact_dedup(records, history=()):
    results = []
    for doc_id, text in records:
        group_ids = [
            other_id
            for other_id, other_text in [*records, *history]
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, digest))
    return sorted(results, key=repr)


def collect_dedup_results(df):
    return sorted(rows(df.drop("digest")), key=repr)


@pytest.mark.parametrize("size", [0, 1, 2, 7, 300, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    digests = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 100_000)
    serialized = FuseFilter.build(np.tile(digests[:size], 2)).to_bytes()
    hits = FuseFilter.from_bytes(serialized).may_contain(digests)
    assert hits[:size].all() and hits[size:].mean() < 0.006
    assert len(serialized) < 400 + 1.25 * size


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query(medium_dir, jobs_sql.EXACT_DUPLICATE_GROUPS_SQL)
    assert_tables_equal(jobs.exact_duplicate_groups(spark, medium_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = corpus.make_edge_case_corpus(spark)
    assert collect_dedup_results(
        exact_duplicates.find_exact_duplicates(docs)
    ) == brute_force_exact_dedup(corpus.EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in rows(deduped_df)] == [None, -3, 2, 3, 4, 5, 6, 7, 8, 9]
    assert drop_exact_duplicates(docs.limit(0)).collect() == []


def test_resolves_hash_collisions_by_content_without_broadcast(spark, monkeypatch):
    weak_digest = F.xxhash64(F.length("text")).alias("digest")
    monkeypatch.setattr(documents, "text_digest", lambda: weak_digest)
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(exact_duplicates, "BUCKET_DIGESTS", 2)
    records = [(n, "hot" if n % 3 == 0 else str(n * n % 101)) for n in range(150)]
    with force_large_table_paths(spark):
        results = collect_dedup_results(
            exact_duplicates.find_exact_duplicates(corpus.make_corpus(spark, records))
        )
    assert results == brute_force_exact_dedup(records)


def test_deduplicates_batch_against_saved_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "BUCKET_DIGESTS", 10)
    history = [
        [(1, "a"), (2, "b"), (3, "b")],
        [(900, "b"), (901, "c"), (902, "unmatched")],
    ]
    batch = [(10, "a"), (11, "b"), (12, "c"), (13, "d"), (14, "d")]
    batch += [(n, str(n)) for n in range(100, 400)]
    snapshots = []
    for index, records in enumerate(history):
        Snapshot.seal(corpus.make_corpus(spark, records)).save(f"{tmp_path}/{index}")
        snapshots.append(
            Snapshot.load(corpus.make_corpus(spark, records), f"{tmp_path}/{index}")
        )
    batch_df = corpus.make_corpus(spark, batch)
    assert collect_dedup_results(
        deduplicate_batch(batch_df, snapshots)
    ) == brute_force_exact_dedup(batch, sum(history, []))
    assert (
        2 <= snapshots[0].screen(batch_df.select(documents.text_digest())).count() <= 8
    )
