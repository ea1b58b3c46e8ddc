"""Per-group quantiles that avoid loading all of a large group's values into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.numbers import log_bucket, exact_fraction_of
from claimwright.operators.execution import (
    can_broadcast,
    fits_single_task,
    with_accurate_size_stats,
)
from claimwright.operators.joins import enrich
from claimwright.operators.ranking import running_offset_over_window, add_running_offset

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
BUCKET_WIDTH = 1 / 32


def approximate_quantile(
    frame: DataFrame, column: str, share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate `exact_quantile` in a single scan using a mergeable sketch."""
    estimate = F.percentile_approx(column, share, SKETCH_ACCURACY).alias(column)
    return frame.groupBy(*by).agg(estimate).where(F.col(column).isNotNull())


def exact_quantile(
    frame: DataFrame, column: str, share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the value at rank ceil(share * n) among each group's n non-null values.

    A `share` of 0.5 gives the lower median. Null keys form a group; groups with no non-null values
    are omitted.

    Spark's built-in exact percentile holds a group's values in memory, so it is only used for tiny
    inputs. Otherwise, a first pass counts rows per narrow logarithmic bucket to find the bucket
    containing the target rank, and a second counts rows per distinct value in that bucket only.
    For large tables those counts are accumulated in parallel over range partitions, since every
    value could be distinct and still fall in the same bucket.
    """
    values = frame.select(*by, column).where(F.col(column).isNotNull())
    if fits_single_task(values):
        percentile = F.expr(
            f"percentile_disc({share}) WITHIN GROUP (ORDER BY `{column}`)"
        )
        percentile = percentile.cast(values.schema[column].dataType).alias(column)
        return values.groupBy(*by).agg(percentile).where(F.col(column).isNotNull())

    group_size = F.sum("count").over(Window.partitionBy(*by))
    target_rank = F.greatest(
        F.ceil(exact_fraction_of(group_size, share)).cast("long"), F.lit(1)
    )
    values = values.withColumn("_cell", log_bucket(F.col(column), BUCKET_WIDTH))
    row_count = F.col("count")
    buckets = values.groupBy(*by, "_cell").count()
    buckets = buckets.withColumn(
        "_before", running_offset_over_window(row_count, by, ["_cell"])
    )
    buckets = with_accurate_size_stats(_find_bucket_at_position(buckets, target_rank))
    bucket_values = enrich(values, buckets, [*by, "_cell"], how="inner", null_safe=True)
    counts = bucket_values.groupBy(*by, "_position", column).count()
    if can_broadcast(values):
        counts = counts.withColumn(
            "_before", running_offset_over_window(row_count, by, [column])
        )
    else:
        counts = add_running_offset(counts, "_before", row_count, by, [column])
    return _find_bucket_at_position(counts, F.col("_position")).drop("_position")


def _find_bucket_at_position(buckets: DataFrame, position: Column) -> DataFrame:
    """Return the bucket containing each group's `position`, with the `_position` within it.

    Each input bucket holds `count` rows and is preceded by `_before` rows in its group.
    """
    return (
        buckets.withColumn("_position", position - F.col("_before"))
        .where(F.col("_position").between(1, F.col("count")))
        .drop("count", "_before")
    )
