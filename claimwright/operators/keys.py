"""Key audits: duplicates within a table and join coverage between tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.numbers import percent, sum_or_zero
from claimwright.functions.text import clean_code
from claimwright.operators.execution import with_accurate_size_stats
from claimwright.operators.joins import Lookup, enrich
from claimwright.operators.shaping import (
    aggregate_to_rows,
    alias_columns,
    union_with_label,
    with_copies,
)

# Approximate maximum number of keys per task when counting distinct keys.
KEYS_PER_TASK = 500_000


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated keys with their `duplicate_count`. Null counts as one key."""
    return with_copies(df, key, name="duplicate_count").where(
        F.col("duplicate_count") > 1
    )


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return every row with a duplicated non-null key, along with the key's `duplicate_count`."""
    return enrich(
        df, with_accurate_size_stats(find_duplicate_keys(df, key)), key, how="inner"
    )


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Measure key uniqueness on raw values, with null counted as a key, and after normalization.

    The partition count scales with the table size. Rows are pre-aggregated per input partition so
    that no single task receives every row of a hot key or of the null key.
    """
    num_partitions = max(1, math.ceil(df.count() / KEYS_PER_TASK))
    is_null = F.col("key").isNull()
    clean_key_counts = (
        df.select(F.col(key).alias("written"), F.spark_partition_id().alias("part"))
        .repartition(num_partitions, "written", "part")
        .transform(with_copies, "written", "part")
        .select("written", "copies", clean_code("written").alias("key"))
        .repartition(num_partitions, "key")
        .groupBy("key", "written")
        .agg(F.sum("copies").alias("copies"))
        .groupBy("key")
        .agg(*alias_columns(rows=F.sum("copies"), spellings=F.count("*")))
    )
    row_count = sum_or_zero("rows")
    distinct_count = sum_or_zero(F.when(~is_null, F.col("spellings")))
    return clean_key_counts.agg(
        *alias_columns(
            key_column=F.lit(key),
            row_count=row_count,
            column_count=F.lit(len(df.columns)),
            null_keys=sum_or_zero(F.when(is_null, F.col("rows"))),
            distinct_keys=distinct_count,
            surplus_rows=row_count - distinct_count,
            surplus_rows_null_as_key=row_count - sum_or_zero("spellings"),
            distinct_clean_keys=F.count("key"),
        )
    )


def count_key_usage(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the `row_count` per fact key, including null. `listed` flags keys in the lookup."""
    all_keys = union_with_label(
        {False: facts.select(key), True: lookup.select(key)}, "listed"
    )
    aggregates = alias_columns(
        row_count=F.count_if(~F.col("listed")), listed=F.max("listed")
    )
    return all_keys.groupBy(key).agg(*aggregates).where(F.col("row_count") > 0)


def join_coverage(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Measure how many distinct fact keys have a match in the lookup."""
    return count_key_usage(facts, lookup, key).agg(
        *alias_columns(
            key_column=F.lit(key),
            distinct_keys=F.count("*"),
            unmatched_keys=F.count_if(~F.col("listed")),
            match_pct=percent(F.count_if("listed"), F.count("*"), 2),
        )
    )


def summarize_key_overlap(
    facts: DataFrame, lookup: DataFrame, key: str, sentinel: str
) -> DataFrame:
    """Count rows with and without a code, and the distinct codes that match the lookup.

    Null and `sentinel` both count as a missing code.
    """
    has_code = F.coalesce(key, F.lit(sentinel)) != sentinel
    return count_key_usage(facts, lookup, key).agg(
        *alias_columns(
            unknown_rows=sum_or_zero(F.when(~has_code, F.col("row_count"))),
            coded_rows=sum_or_zero(F.when(has_code, F.col("row_count"))),
            distinct_codes=F.count_if(has_code),
            matched_codes=F.count_if(has_code & F.col("listed")),
        )
    )


def compute_join_row_counts(
    facts: DataFrame, lookups: Sequence[Lookup], **extra_aggs: Column
) -> DataFrame:
    """Return one row whose `rows` array holds the initial row count and the count after each join.

    `facts` should already be materialized. Only duplicate lookup keys change the count, so only
    those are joined. Even a large lookup usually has few enough to broadcast, which avoids
    shuffling the facts. `extra_aggs` are computed in the same scan.
    """
    joined = facts
    multipliers = [F.lit(1).cast("long")]
    for step, (_, table, key, _) in enumerate(lookups):
        duplicate_keys = with_accurate_size_stats(find_duplicate_keys(table, key)).toDF(
            key, f"_matches_{step}"
        )
        joined = enrich(joined, duplicate_keys, key, counts=facts.select(key))
        multipliers.append(multipliers[-1] * F.coalesce(f"_matches_{step}", F.lit(1)))
    return joined.agg(
        *alias_columns(rows=F.array(*map(sum_or_zero, multipliers)), **extra_aggs)
    )


def audit_joins(facts: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Report how each join in `enrich_with_defaults` changes the row count.

    `rows_at_default` counts a join's output rows that have the default value in the lookup's first
    column. Fan-out is computed by multiplying match counts, without generating the extra rows.
    """
    facts = facts.select(*(lookup.key for lookup in lookups))
    step_metrics = []
    multiplier = F.lit(1).cast("long")
    for step, lookup in enumerate(lookups, start=1):
        audited_col, default = next(iter(lookup.defaults.items()))
        matches_col = f"_matches_{step}"
        defaulted_col = f"_defaulted_{step}"
        key_counts = lookup.table.groupBy(lookup.key).agg(
            F.count("*").alias(matches_col),
            F.count_if(F.coalesce(audited_col, F.lit(default)) == default).alias(
                defaulted_col
            ),
        )
        facts = enrich(facts, key_counts, lookup.key).fillna(
            1, [matches_col, defaulted_col]
        )
        rows_before = sum_or_zero(multiplier)
        rows_after = sum_or_zero(multiplier * F.col(matches_col))
        step_metrics.append(
            alias_columns(
                step=F.lit(step),
                lookup_table=F.lit(lookup.name),
                rows_before=rows_before,
                rows_after=rows_after,
                fanned_out=rows_before != rows_after,
                rows_at_default=sum_or_zero(multiplier * F.col(defaulted_col)),
            )
        )
        multiplier = multiplier * F.col(matches_col)
    return aggregate_to_rows(facts, step_metrics)
