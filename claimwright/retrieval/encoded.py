"""Embedding-based search of policy passages with text queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.execution import materialize
from claimwright.operators.joins import enrich
from claimwright.retrieval import lexical, vectors
from claimwright.retrieval.encoders import Encoder, HashingEncoder

# Hashed vectors only approximate word-count cosine similarity, so over-fetch before reranking.
CANDIDATES_PER_MATCH = 1_000


def search(
    queries: DataFrame, index: DataFrame, encoder: Encoder, k: int = 2
) -> DataFrame:
    """Search like `lexical.search`, using the `embedding` the encoder produced for each passage.

    `HashingEncoder` candidates are reranked by exact word counts. Other encoders rank and score
    by vector similarity alone, even if the query and passage have no words in common.
    """
    query_texts = lexical.prepare_queries(queries).select(
        F.col("query").alias("question_id")
    )
    questions = encoder.embed(query_texts, "question_id")
    passages = index.withColumnRenamed("chunk_id", "passage_id")
    needs_rerank = isinstance(encoder, HashingEncoder)
    num_candidates = k * CANDIDATES_PER_MATCH if needs_rerank else k
    candidates = vectors.find_nearest_passages(
        questions, passages, num_candidates, encoder.dimensions
    ).withColumnsRenamed({"question_id": "query", "passage_id": "chunk_id"})
    chunk_texts = index.select("chunk_id", "chunk_text")
    matches = enrich(chunk_texts, materialize(candidates), "chunk_id", how="inner")
    matches = matches.select(*lexical.MATCH_COLUMNS)
    return lexical.rerank(materialize(matches), k) if needs_rerank else matches
