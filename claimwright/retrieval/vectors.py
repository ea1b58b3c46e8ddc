"""Exact nearest-neighbour search over embeddings.

Questions have the columns (`question_id`, `embedding`) and passages (`passage_id`, `source_doc`,
`embedding`). Each task multiplies a block of questions by a block of passages and emits only the
top `k` per question, so the cross join is never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from claimwright.operators.ranking import top_k_per_group
from claimwright.retrieval.encoders import EMBEDDING_DIM

PASSAGE_COLUMNS = ("passage_id", "source_doc", "embedding")

# Approximate limits on the number of questions and passages a task holds in memory at once.
QUESTION_BLOCK = 4_096
PASSAGE_BLOCK = 50_000
PRODUCT_ROWS = 2_048


def filter_valid_embeddings(
    df: DataFrame, dimensions: int = EMBEDDING_DIM
) -> DataFrame:
    """Keep rows whose embedding has the expected size, has no nulls or NaNs, and is nonzero."""
    embedding = F.col("embedding")
    # With no match, array_contains returns null if the array has a null, so that row is dropped too.
    is_complete = ~F.array_contains(embedding, F.lit(float("nan")).cast("float"))
    is_nonzero = (F.array_max(embedding) != 0) | (F.array_min(embedding) != 0)
    return df.where((F.size(embedding) == dimensions) & is_complete & is_nonzero)


def unit_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid embeddings to a matrix with L2-normalized rows."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_tiles(
    rows: DataFrame, key: str, bucket_column: str, other: str
) -> DataFrame:
    """Replace block counts with block ids: bucket rows by `key`, then replicate across `other`."""
    other_block_ids = F.sequence(F.lit(0), (F.col(other) - 1).cast("int"))
    bucketed = rows.withColumn(
        bucket_column, F.pmod(F.xxhash64(key), bucket_column).cast("int")
    )
    return bucketed.withColumn(other, F.explode(other_block_ids))


def _compute_top_k_matches(questions: pa.Table, passages: pa.Table, k: int) -> pa.Table:
    """Select the top `k` passages per question by rounded similarity, then by lowest id."""
    question_matrix = unit_matrix(questions["embedding"])
    num_passages = passages.num_rows
    # Sort only the ids, since sorting the table would copy all of its embeddings.
    id_order = pc.sort_indices(passages["passage_id"]).to_numpy()
    id_ranks = id_order.argsort()
    # Pack the similarity (in ten-thousandths) and the reversed id rank into one integer sort key.
    top_keys = np.zeros((len(question_matrix), 0), np.int64)
    for offset in range(0, num_passages, PRODUCT_ROWS):
        cosines = (
            question_matrix
            @ unit_matrix(passages["embedding"].slice(offset, PRODUCT_ROWS)).T
        )
        similarities = np.floor((1 + cosines) * 5_000 + 0.5).astype(np.int64)
        tiebreakers = num_passages - 1 - id_ranks[offset : offset + PRODUCT_ROWS]
        top_keys = np.hstack([top_keys, similarities * num_passages + tiebreakers])
        if top_keys.shape[1] > k:
            top_keys = np.partition(top_keys, -k, axis=1)[:, -k:]
    similarities, tiebreakers = np.divmod(top_keys.ravel(), num_passages)
    question_ids = questions["question_id"].take(
        np.arange(len(question_matrix)).repeat(top_keys.shape[1])
    )
    return (
        passages.select(["passage_id", "source_doc"])
        .take(id_order[num_passages - 1 - tiebreakers])
        .add_column(0, "question_id", question_ids)
        .append_column("similarity", pa.array(similarities / 10_000))
    )


def _build_match_schema(questions: DataFrame, passages: DataFrame) -> StructType:
    fields = [
        questions.schema["question_id"],
        *passages.select("passage_id", "source_doc").schema,
    ]
    return StructType([*fields, StructField("similarity", DoubleType())]).toNullable()


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    order = [F.desc("similarity"), "passage_id"]
    return top_k_per_group(matches, ["question_id"], order, k, "match_rank").select(
        "question_id", "match_rank", "passage_id", "source_doc", "similarity"
    )


def search_tiles(
    questions: DataFrame, passages: DataFrame, k: int, within: Iterable[str] = ()
) -> DataFrame:
    """Return each question's top `k` among the passages that match it on the `within` columns.

    Both inputs must carry the number of question blocks (`across`) and passage blocks (`down`).
    Each pair of blocks forms a tile, and a task holds only one tile in memory at a time.
    """

    def search_tile(tile_questions: pa.Table, tile_passages: pa.Table) -> pa.Table:
        if tile_questions.num_rows and tile_passages.num_rows:
            return _compute_top_k_matches(tile_questions, tile_passages, k)
        return pa.table({})

    questions = _assign_tiles(questions, "question_id", "across", "down")
    passages = _assign_tiles(passages, "passage_id", "down", "across")
    tile_keys = [*within, "across", "down"]
    tiles = questions.groupBy(*tile_keys).cogroup(passages.groupBy(*tile_keys))
    return _rank_matches(
        tiles.applyInArrow(search_tile, _build_match_schema(questions, passages)), k
    )


def find_nearest_passages(
    questions: DataFrame,
    passages: DataFrame,
    k: int = 2,
    dimensions: int = EMBEDDING_DIM,
    question_block: int = QUESTION_BLOCK,
    passage_block: int = PASSAGE_BLOCK,
) -> DataFrame:
    """Return the top `k` passages per question by (1 + cosine) / 2, rounded to 4 decimals.

    If the questions fit in one block, they are broadcast to avoid shuffling the passages.
    Otherwise both inputs are shuffled into tiles.
    """
    questions = filter_valid_embeddings(questions, dimensions).select(
        "question_id", "embedding"
    )
    valid_passages = filter_valid_embeddings(passages, dimensions).select(
        *PASSAGE_COLUMNS
    )
    local_questions = questions.limit(question_block + 1).toArrow()
    if local_questions.num_rows > question_block:
        num_question_blocks = math.ceil(questions.count() / question_block)
        num_passage_blocks = max(1, math.ceil(passages.count() / passage_block))
        grid = {"across": F.lit(num_question_blocks), "down": F.lit(num_passage_blocks)}
        return search_tiles(
            questions.withColumns(grid), valid_passages.withColumns(grid), k
        )

    broadcast_questions = questions.sparkSession.sparkContext.broadcast(local_questions)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if broadcast_questions.value.num_rows and batch.num_rows:
                yield from _compute_top_k_matches(
                    broadcast_questions.value, pa.table(batch), k
                ).to_batches()

    return _rank_matches(
        valid_passages.mapInArrow(
            search_partition, _build_match_schema(questions, valid_passages)
        ),
        k,
    )
