import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimwright.llm import jobs, near_duplicates
from claimwright.llm.bag_minhash import ShingleBags
from claimwright.llm.components import connected_components
from claimwright.operators.shaping import create_local_df
from tests.llm import corpus
from tests.support import force_large_table_paths, load, rows


def count_shingles(text, width=5):
    words = corpus.words(text)
    starts = range(max(len(words) - width + 1, 1))
    return Counter(tuple(words[i : i + width]) or text or "" for i in starts)


def jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_near_dedup(records):
    bags = {doc_id: count_shingles(text) for doc_id, text in records}
    labels = reference_components(
        bags, [p for p in combinations(bags, 2) if jaccard(*map(bags.get, p)) >= 0.8]
    )
    sizes = Counter(labels.values())
    return sorted(
        (doc_id, keep_id, sizes[keep_id], doc_id == keep_id)
        for doc_id, keep_id in labels.items()
    )


@pytest.mark.parametrize(
    "one, other",
    [
        ("a " * 1000 + "b", "a " * 700 + "b " * 3),
        ("a a a b b c", "a b b b b b d"),
        ("a " * 5, "a " * 6),
        (corpus.prose(1, 3000, vocabulary=400), corpus.prose(2, 2500, vocabulary=400)),
    ],
    ids=["heavy", "light", "within a range", "many"],
)
def test_signatures_estimate_weighted_jaccard(one, other):
    left_sig, right_sig = ShingleBags.of(
        pa.array([one, other], pa.binary()), 1
    ).signatures(8000)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        jaccard(count_shingles(one, 1), count_shingles(other, 1)), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        [corpus.prose(n, 10 ** (n % 5), 30) for n in range(20)] + [""], pa.binary()
    )
    batched = ShingleBags.of(texts, 5).signatures(64)
    unbatched = [
        ShingleBags.of(texts[n : n + 1], 5).signatures(64)[0] for n in range(len(texts))
    ]
    assert np.array_equal(batched, unbatched)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_job_matches_brute_force(spark, small_dir):
    records = [
        (doc["doc_id"], doc["text"]) for doc in load(small_dir, "documents").to_pylist()
    ]
    assert rows(
        jobs.near_duplicate_classes(spark, small_dir)
    ) == brute_force_near_dedup(records)


def test_finds_edges_between_non_pivot_documents(spark):
    base = corpus.prose("base", 200)
    chain = [corpus.prose("chain", 200)]
    for step in range(12):
        chain.append(corpus.mutate_text(chain[-1], step, 3))
    dissimilar = [corpus.mutate_text(base, f"far {n}", 6) for n in range(25)]
    texts = [
        base,
        *chain,
        *dissimilar,
        *(corpus.mutate_text(text, text, 4) for text in dissimilar),
    ]
    texts += [corpus.mutate_text(base, n, 1 + n % 5) for n in range(60)]
    texts += [
        " ".join(corpus.prose("edge", 104).split()[:size]) for size in (104, 84, 67)
    ]
    texts += ["go on " * repeats for repeats in (50, 60, 100)]
    records = list(enumerate(random.Random(1).sample(texts, len(texts))))
    # Coarse LSH buckets hold many documents that are similar to each other but not to the pivot.
    coarse_config = near_duplicates.SimilarityConfig(bands=12, band_size=1)
    with force_large_table_paths(spark):
        result_df = near_duplicates.find_near_duplicates(
            corpus.make_corpus(spark, records), coarse_config
        )
    assert rows(result_df.drop("digest")) == brute_force_near_dedup(records)


@pytest.fixture
def checked(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verified = near_duplicates._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    return pair_counts


def run_prefix_filter_join(spark, *groups):
    """Merge groups of token lists by prefix filtering and count non-root nodes per component."""
    records = [
        (1000 * g + n, 1000 * g, tokens)
        for g, group in enumerate(groups)
        for n, tokens in group
    ]
    bags_df = create_local_df(
        spark, records, "node long, component long, tokens array<long>"
    )
    components_df = bags_df.where("node != component").select("node", "component")
    prefixes_df = near_duplicates._build_prefix_tokens(bags_df, 0.8)
    tokens_df = bags_df.select("node", "tokens")
    merged_df = near_duplicates._merge_components_by_prefix(
        components_df, prefixes_df, tokens_df, 0.8
    )
    return rows(merged_df.groupBy("component").count())


def test_merges_densely_connected_groups_with_few_comparisons(spark, checked):
    left, right = (
        [(n, [*range(30), offset + n]) for n in range(900)] for offset in (1000, 2000)
    )
    assert run_prefix_filter_join(spark, left, right) == [(0, 1799)]
    assert sum(checked) < 10 * 900


def test_merges_groups_connected_by_single_edge(spark, checked):
    # Each bag omits 2 of 20 common tokens. Only bags that omit the same pair share an edge.
    omitted_pairs = list(combinations(range(20), 2))
    bags = [
        [*set(range(20)) - set(pair), 100 + n, 400 + n]
        for n, pair in enumerate(omitted_pairs + omitted_pairs[:1])
    ]
    assert run_prefix_filter_join(
        spark, enumerate(bags[:100]), enumerate(bags[100:])
    ) == [(0, 190)]
    assert len(checked) == 2


def test_large_groups_and_boilerplate_need_few_comparisons(spark, checked):
    texts = [corpus.mutate_text(corpus.prose("base", 300), n, 2) for n in range(1000)]
    texts += [
        corpus.prose("boilerplate", 150) + " " + corpus.prose(n, 30)
        for n in range(1000)
    ]
    result_df = near_duplicates.find_near_duplicates(
        corpus.make_corpus(spark, enumerate(texts))
    )
    assert rows(result_df.groupBy("group_size").count()) == [(1, 1000), (1000, 1000)]
    assert sum(checked) < 5 * len(texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    extra_rows = [
        (20, corpus.EDGE_CASE_ROWS[5][1] + " and a bit"),
        (21, "ONE!"),
        (22, corpus.prose("no id")),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.make_corpus(spark, corpus.EDGE_CASE_ROWS + extra_rows)
    )
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in rows(deduped_df)] == [-3, 1, 3, 4, 5, 6, 7, 8, 8, 22]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).collect() == []
