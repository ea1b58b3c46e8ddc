"""Previews, top-k queries, and running totals that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.operators.execution import (
    fits_single_task,
    materialize,
    with_accurate_size_stats,
    get_shuffle_partitions,
)
from claimwright.operators.joins import enrich


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first `num_rows` rows. The rows are arbitrary unless `order_by` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows, ranked from 1 in `place`. Each task emits at most `k` rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def add_running_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    by: Sequence[str],
    order_by: Sequence[str],
    range_id: Column | None = None,
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows. A weight of 1 gives a 0-based index.

    A plain window would sort each group in a single task. Instead, the sort order is split into
    ranges that are summed in parallel, and each range is offset by the total of those before it.
    `range_id` can define the ranges, provided it is non-decreasing along `order_by`. Otherwise the
    rows are range-partitioned and materialized so that a retry sees the same ranges.
    """
    if range_id is None:
        df = df if fits_single_task(df) else materialize(df)
        if fits_single_task(df):
            return df.withColumn(
                output_col, running_offset_over_window(weight, by, order_by)
            )
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *by, *order_by
        )
        df = materialize(partitioned.withColumn("_section", F.spark_partition_id()))
    else:
        df = df.withColumn("_section", range_id)

    range_keys = [*by, "_section"]
    range_totals = df.groupBy(*range_keys).agg(F.sum(weight).alias("_total"))
    offset = running_offset_over_window(F.col("_total"), by, ["_section"])
    range_offsets = range_totals.select(*range_keys, offset.alias("_start"))
    return (
        enrich(df, with_accurate_size_stats(range_offsets), range_keys, null_safe=True)
        .withColumn(
            output_col,
            F.col("_start") + running_offset_over_window(weight, range_keys, order_by),
        )
        .drop("_section", "_start")
    )


def running_offset_over_window(
    weight: Column, by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Compute `add_running_offset` with a plain window, for groups known to fit in one task."""
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(cumulative_window) - weight
