import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimwright.llm import fm_index, jobs, jobs_sql
from claimwright.llm.decontamination import find_contamination, remove_contamination
from tests.llm import corpus
from tests.support import assert_tables_equal, get_physical_plan, query, rows

SYMBOL_LISTS = st.lists(st.integers(1, 4), max_size=150)


def brute_force_contamination(text, items, width):
    doc_words = corpus.words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = corpus.words(item)
        size = min(len(item), width)
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(doc_words) - size + 1):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def extract_contamination(row):
    hit_positions = [
        span.first_word + offset for span in row.spans for offset in range(span.words)
    ]
    assert row.n_hit == len(hit_positions)
    return row.n_words, hit_positions, row.item_ids


@given(SYMBOL_LISTS, st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_fm_index_finds_every_occurrence(symbols, pattern):
    text = [*symbols, 1, 2, 3, 4, 0]
    expected_suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert fm_index.build_suffix_array(np.array(text)).tolist() == expected_suffix_array
    _, positions = fm_index.FmIndex(np.array(text)).find(np.array([[*pattern, 0]]))
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


def test_suffix_array_is_identical_without_bit_packing(monkeypatch):
    text = np.append(np.random.default_rng(1).integers(1, 3, 500), 0)
    packed = fm_index.build_suffix_array(text)
    monkeypatch.setattr(fm_index, "PACKED_BITS", 4)
    assert np.array_equal(fm_index.build_suffix_array(text), packed)


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(3)

    def make_random_text(word_limit):
        fragments = ["a ", "B, ", "é-", "c\n", "7."]
        return "".join(rng.choices(fragments, k=rng.randrange(word_limit)))

    items = [(n, make_random_text(14)) for n in range(20)] + [
        (None, "c c"),
        (3, "b b b"),
        (30, None),
    ]
    docs = corpus.make_corpus(spark, [(n, make_random_text(50)) for n in range(150)])
    benchmark = corpus.benchmark(spark, items * 2)
    for row in find_contamination(docs, benchmark, 4, block_bytes).collect():
        assert extract_contamination(row) == brute_force_contamination(
            row.text, items, 4
        )
        for span in row.spans:
            span_words = corpus.words(row.text)[span.first_word :][: span.words]
            assert corpus.words(row.text[span.start : span.end]) == span_words


def test_handles_edge_case_rows_and_empty_input(spark):
    items = [
        (10, corpus.EDGE_CASE_ROWS[5][1][-90:]),
        (9, "ONE"),
        (2, "one"),
        (5, "wörds 東京"),
    ]
    docs = corpus.make_edge_case_corpus(spark)
    benchmark = corpus.benchmark(spark, items)
    results = find_contamination(docs, benchmark).collect()
    assert (
        len(results) == len(corpus.EDGE_CASE_ROWS)
        and sum(row.n_hit > 0 for row in results) == 3
    )
    assert all(
        extract_contamination(row) == brute_force_contamination(row.text, items, 10)
        for row in results
    )
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert rows(remove_contamination(docs, benchmark.limit(0))) == rows(docs)


def test_removal_leaves_no_benchmark_ngrams(spark):
    benchmark = corpus.benchmark(spark, [(1, "one two three four")])
    texts = ["Où? One, two; three four! Fin.", "one two", "One two three."]
    texts += ["one one two three two three", "three and", None]
    docs = corpus.make_corpus(spark, enumerate(texts), partitions=1)
    cleaned_df = remove_contamination(
        docs.selectExpr("*", "-1 AS spans"), benchmark, 3, length="spans"
    )
    assert rows(cleaned_df) == [
        (0, "Où? ! Fin.", 10),
        *((n, texts[n], -1) for n in (1, 4, 5)),
    ]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query(medium_dir, jobs_sql.BENCHMARK_CONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(jobs.benchmark_contamination(spark, medium_dir), expected)


def test_search_plan_has_one_udf_and_no_shuffle(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    contaminated_df = find_contamination(
        docs, corpus.benchmark(spark, [(1, "a")])
    ).where("n_hit > 0")
    assert get_physical_plan(contaminated_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(contaminated_df)


@pytest.mark.parametrize("block_bytes", [60, 10_000])
def test_removal_rechecks_spliced_text_against_all_blocks_in_one_udf(
    spark, block_bytes
):
    items = [corpus.prose(seed, 10) for seed in range(3)]
    halves = [
        (" ".join(item.split()[:5]), " ".join(item.split()[5:])) for item in items
    ]
    nested = [
        f"{prefix} {item} {suffix}" for prefix, suffix in halves for item in items
    ]
    docs = corpus.make_corpus(
        spark, enumerate([None, f"Before {items[0]} after", items[1], *nested])
    )
    benchmark = corpus.benchmark(spark, enumerate(items))
    cleaned_df = remove_contamination(docs, benchmark, block_bytes=block_bytes)
    assert get_physical_plan(cleaned_df).count("ArrowEvalPython") == 1
    assert rows(cleaned_df) == [(0, None), (1, "Before  after")]
