"""Exact bag-of-words search by cosine similarity, computed per row with array functions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimwright.functions.numbers import ratio_or_zero, round_half_up
from claimwright.functions.text import is_blank, words
from claimwright.operators.execution import materialize
from claimwright.operators.joins import enrich
from claimwright.operators.ranking import top_k_per_group
from claimwright.operators.shaping import alias_columns, union_all

# Number of queries scored per scan of the passages.
QUERY_BLOCK_SIZE = 256
QUERY_BLOCK_SCHEMA = (
    "array<struct<query: string, query_counts: map<string, int>, query_norm: double>>"
)
MATCH_COLUMNS = (
    "query",
    "match_rank",
    "chunk_id",
    "source_doc",
    "chunk_text",
    "similarity",
)


def with_word_counts(df: DataFrame, column: str) -> DataFrame:
    """Add `word_counts` and their `squared_norm` by run-length encoding the sorted words."""
    sorted_words = F.col("_words")
    ends = F.col("_ends")
    run_ends = F.transform(
        sorted_words,
        lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
    )
    word_counts = F.transform(
        ends,
        lambda end, i: F.struct(
            *alias_columns(
                word=sorted_words[end],
                uses=end - F.coalesce(F.get(ends, i - 1), F.lit(-1)),
            )
        ),
    )
    squared_norm = F.aggregate(
        "word_counts.uses",
        F.lit(0.0),
        lambda acc, count: acc + count.cast("double") * count,
    )
    return (
        df.withColumn("_words", F.sort_array(words(column)))
        .withColumn("_ends", F.array_compact(run_ends))
        .withColumn("word_counts", word_counts)
        .withColumn("squared_norm", squared_norm)
        .drop("_words", "_ends")
    )


def build_lexical_index(chunks: DataFrame) -> DataFrame:
    """Build the word-count index. `search` reads it twice, so persist it first."""
    return with_word_counts(
        chunks.select("chunk_id", "source_doc", "chunk_text"), "chunk_text"
    )


def prepare_queries(queries: DataFrame) -> DataFrame:
    """Return the distinct non-blank `query` texts with their `query_counts` and `query_norm`."""
    texts = queries.select("query").where(~is_blank(F.col("query"))).distinct()
    features = alias_columns(
        query_counts=F.map_from_entries("word_counts"), query_norm=F.col("squared_norm")
    )
    return with_word_counts(texts, "query").select("query", *features)


def _score_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Score query-passage pairs and keep the top `k` per query."""

    def add_product(acc: Column, entry: Column) -> Column:
        query_count = F.coalesce(F.col("query_counts")[entry["word"]], F.lit(0))
        return acc + entry["uses"].cast("double") * query_count

    dot_product = F.aggregate("word_counts", F.lit(0.0), add_product)
    cosine = ratio_or_zero(
        dot_product, F.sqrt(F.col("squared_norm") * F.col("query_norm"))
    )
    scored = (
        pairs.withColumn("similarity", (1 + cosine) / 2)
        .withColumn("similarity", round_half_up(F.col("similarity"), 4))
        .drop("word_counts", "squared_norm", "query_counts", "query_norm")
    )
    return top_k_per_group(
        scored, ["query"], [F.desc("similarity"), "chunk_id"], k, "match_rank"
    )


def _search_block(block: Sequence[Row], index: DataFrame, k: int) -> DataFrame:
    query_array = F.from_json(
        F.lit(json.dumps([row.asDict() for row in block])), QUERY_BLOCK_SCHEMA
    )
    vocabulary = sorted({word for row in block for word in row.query_counts})
    matching_counts = F.filter(
        "word_counts", lambda entry: entry["word"].isin(vocabulary)
    )
    passages = index.select(
        "chunk_id", "squared_norm", matching_counts.alias("word_counts")
    )
    return _score_top_k(passages.select("*", F.inline(query_array)), k)


def search(queries: DataFrame, index: DataFrame, k: int = 2) -> DataFrame:
    """Return the top `k` passages for each distinct non-blank `query`.

    `similarity` is (1 + cosine) / 2 rounded to 4 decimals, with ties broken by lowest `chunk_id`.
    Queries are inlined into the passage scan in blocks, and each task emits only its top `k` per
    query.
    """
    blocks = batched(prepare_queries(queries).toLocalIterator(), QUERY_BLOCK_SIZE)
    block_results = [materialize(_search_block(block, index, k)) for block in blocks]
    top_matches = union_all(block_results or [_search_block([], index.limit(0), k)])
    return enrich(index, top_matches, "chunk_id", how="inner").select(*MATCH_COLUMNS)


def rerank(candidates: DataFrame, k: int) -> DataFrame:
    """Rescore candidate (`query`, `chunk_text`) pairs like `search` and keep the top `k` per query."""
    pairs = with_word_counts(candidates.drop("match_rank"), "chunk_text")
    queries = materialize(prepare_queries(candidates))
    return _score_top_k(enrich(pairs, queries, "query", how="inner"), k).select(
        *MATCH_COLUMNS
    )
