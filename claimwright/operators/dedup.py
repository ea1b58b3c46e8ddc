"""Deduplication by key.

Uses aggregation instead of a window function to handle skew: partial aggregation reduces each key
to one row per task before the shuffle, so a heavily duplicated key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.operators.execution import (
    can_broadcast,
    materialize,
    with_accurate_size_stats,
)
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import alias_columns

# Size of the duplicate-key bitmap in 64-bit words. Bounds the broadcast size for any table.
MARK_WORDS = 2**20


def dedup_by_key(
    frame: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the maximum row per key, comparing `order_by` then the other columns, nulls lowest.

    Keys may be expressions, and null keys are grouped together. Retained rows are unchanged.
    `aggregates` adds columns computed over all rows of each key.
    """
    sort_columns = [
        *order_by,
        *(name for name in frame.columns if name not in order_by),
    ]
    # This is a sort-based aggregate. Ids often share a prefix, so a leading hash sorts faster.
    grouped = frame.groupBy(F.xxhash64(*keys), *keys)
    deduplicated = grouped.agg(
        *alias_columns(_survivor=F.max(F.struct(*sort_columns)), **aggregates)
    )
    return deduplicated.select(
        *(F.col("_survivor")[c].alias(c) for c in frame.columns), *aggregates
    )


def _split_duplicate_candidates(
    frame: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definitely unique keys and possible duplicates, keeping each key together.

    Each duplicated hash sets one bit in a bitmap. A unique key that collides with a set bit is a
    false positive and is returned with the possible duplicates.
    """
    key_hash = F.col("_hash")
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(MARK_WORDS)).alias("_word")
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    hashed = frame.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = hashed.groupBy(key_hash).count().where(F.col("count") > 1)
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_marks"))
    )
    joined = hashed.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    is_unique = F.coalesce("_marks", F.lit(0)).bitwiseAND(bit_mask) == 0
    return tuple(
        joined.where(condition).select(*frame.columns)
        for condition in (is_unique, ~is_unique)
    )


def dedup_latest(
    frame: DataFrame,
    keys: Sequence[Column | str],
    time: str,
    keep_ties: bool = False,
    repeats_only: bool = False,
) -> DataFrame:
    """Keep the latest row per key. On ties, keep the maximum row, or all of them if `keep_ties`.

    With `repeats_only`, key hashes are counted first so that rows with a unique key skip the sort
    and shuffle. This scans a large input three times, so it is best suited to stored tables.
    """
    if repeats_only and not can_broadcast(frame):
        unique_rows, duplicate_candidates = _split_duplicate_candidates(frame, keys)
        return unique_rows.unionByName(
            dedup_latest(duplicate_candidates, keys, time, keep_ties)
        )
    if not keep_ties:
        return dedup_by_key(frame, keys, order_by=[time])
    keyed = frame.withColumn("_key", F.struct(*keys))
    latest_times = with_accurate_size_stats(
        keyed.groupBy("_key").agg(F.max(time).alias(time))
    )
    return enrich(
        keyed, latest_times, ["_key", time], how="inner", null_safe=True
    ).drop("_key")
