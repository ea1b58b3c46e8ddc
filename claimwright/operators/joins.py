"""Lookup joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.functions.rules import first_match
from claimwright.operators.execution import (
    can_broadcast,
    materialize_if_shuffled,
    get_shuffle_partitions,
)

# A hot key is salted until no salt bucket exceeds this fraction of an average task's rows.
MAX_TASK_SHARE = 0.25


class Lookup(NamedTuple):
    """A lookup table, its join key, and the default values for its other columns."""

    name: str
    table: DataFrame
    key: str
    defaults: Mapping[str, object]


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
    null_safe: bool = False,
    counts: DataFrame | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Join the lookup's non-key columns onto the facts, producing one row per match.

    `on` names the shared join keys, or maps fact key columns to lookup key columns. Null keys
    match only with `null_safe`. A lookup within the session's broadcast threshold is broadcast.
    A larger one uses a shuffle join, with hot keys salted to spread them across tasks.

    Detecting hot keys scans the facts, and materializes them if they are expensive to recompute.
    To avoid this, pass a cheaper DataFrame with the same keys as `counts`: either one row per fact
    or a `count` per key. The salt comes from the input partition ID, which also spreads exact
    duplicate rows, or from the fact column `salt_by`. Both are deterministic on task retry.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    keys = {fact_key: f"_lookup_{lookup_key}" for fact_key, lookup_key in on.items()}
    lookup = lookup.withColumnsRenamed(
        {lookup_key: keys[fact_key] for fact_key, lookup_key in on.items()}
    )
    if can_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif counts is not None or not facts.isStreaming:
        if counts is None:
            facts = materialize_if_shuffled(facts)
            counts = facts.select(*keys)
        if "count" not in counts.columns:
            counts = counts.withColumn("count", F.lit(1))
        salt_source = F.xxhash64(salt_by) if salt_by else F.spark_partition_id()
        facts, lookup = _salt_hot_keys(facts, lookup, keys, counts, salt_source)
        keys["_salt"] = "_lookup_salt"
    join_conditions = [
        (
            F.col(fact_key).eqNullSafe(F.col(lookup_key))
            if null_safe
            else F.col(fact_key) == F.col(lookup_key)
        )
        for fact_key, lookup_key in keys.items()
    ]
    return facts.join(lookup, join_conditions, how).drop("_salt", *keys.values())


def _find_hot_keys(counts: DataFrame, key_hash: Column) -> dict[int, list[int]]:
    """Return the hashes of hot keys, grouped by the number of salts needed (a power of two).

    Only a limited number of keys can exceed the threshold, which bounds the collect to the driver.
    """
    max_key_fraction = MAX_TASK_SHARE / get_shuffle_partitions(counts.sparkSession)
    max_rows_per_salt = F.greatest(
        counts.agg(F.sum("count")).scalar() * max_key_fraction, F.lit(1)
    )
    key_loads = counts.groupBy(key_hash.alias("key")).agg(F.sum("count").alias("rows"))
    key_loads = key_loads.select(
        "key", (F.col("rows") / max_rows_per_salt).alias("load")
    )
    hashes_by_salt_count = defaultdict(list)
    for key, load in key_loads.where(F.col("load") > 1).collect():
        hashes_by_salt_count[2 ** math.ceil(math.log2(load))].append(key)
    return hashes_by_salt_count


def _salt_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, str],
    counts: DataFrame,
    salt_source: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of each hot key and replicate its lookup rows for every salt value."""
    fact_hash = F.xxhash64(*keys)
    # Cast to the fact key types, since equal values only hash the same if their types match.
    cast_keys = (
        F.col(lookup_key).try_cast(facts.schema[fact_key].dataType)
        for fact_key, lookup_key in keys.items()
    )
    lookup_hash = F.xxhash64(*cast_keys)
    # Build the IN list as SQL text so that it reaches the JVM in a single call.
    cases = [
        (F.expr(f"_hash IN ({', '.join(f'{key}L' for key in hashes)})"), salt_count)
        for salt_count, hashes in _find_hot_keys(counts, fact_hash).items()
    ]
    num_salts = first_match(cases, 1) if cases else F.lit(1)
    fact_salt = F.pmod(salt_source, num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    return (
        facts.withColumn("_hash", fact_hash)
        .withColumn("_salt", fact_salt.cast("int"))
        .drop("_hash"),
        lookup.withColumn("_hash", lookup_hash)
        .withColumn("_lookup_salt", F.explode(all_salts))
        .drop("_hash"),
    )


def enrich_with_defaults(facts: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join the lookups in order, filling unmatched and null values with their defaults.

    Hot keys are detected on the input facts, so no intermediate join result is materialized.
    """
    tables = [lookup.table.select(lookup.key, *lookup.defaults) for lookup in lookups]
    enriched = facts = (
        facts if all(map(can_broadcast, tables)) else materialize_if_shuffled(facts)
    )
    for lookup, table in zip(lookups, tables):
        enriched = enrich(enriched, table, lookup.key, counts=facts.select(lookup.key))
        enriched = enriched.fillna(dict(lookup.defaults))
    return enriched
