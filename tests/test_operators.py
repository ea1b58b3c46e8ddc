import math
import re
from collections import defaultdict
from contextlib import nullcontext
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError, MissingInputError
from claimwright.operators import checks, lineage, profiling
from claimwright.operators.cleaning import impute_group_median
from claimwright.operators.dedup import dedup_by_key, dedup_latest
from claimwright.operators.encoding import code_book, ordinal_encode
from claimwright.operators.joins import Lookup, enrich
from claimwright.operators.keys import compute_join_row_counts
from claimwright.operators.quantiles import exact_quantile
from claimwright.operators.ranking import preview, top_k, add_running_offset
from claimwright.operators.shaping import create_local_df
from tests.support import (
    force_large_table_paths,
    column,
    hour,
    get_physical_plan,
    rows,
    settings,
)


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    with force_large_table_paths(spark) if request.param == "large" else nullcontext():
        yield


def test_enrich_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark, any_size):
    facts_df = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "code string, n int"
    )
    lookup_df = create_local_df(
        spark, [("a", "x"), ("a", "y"), (None, "z")], "id string, name string"
    )
    matches = [("a", 1, "x")] * 2 + [("a", 1, "y")] * 2
    enriched_df = enrich(facts_df, lookup_df, {"code": "id"})
    assert rows(enriched_df) == [(None, 3, None), *matches, ("b", 2, None)]
    null_safe_df = enrich(
        facts_df, lookup_df, {"code": "id"}, how="inner", null_safe=True
    )
    assert rows(null_safe_df) == [(None, 3, "z"), *matches]


def test_large_lookup_join_spreads_duplicate_hot_key_rows_across_partitions(spark):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(200_000, numPartitions=32).select(skewed_key)
    lookup_df = spark.range(200_000).selectExpr("int(id) AS key", "'x' AS name")
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with force_large_table_paths(spark), settings(spark, shuffle_conf):
        joined_df = enrich(facts_df, lookup_df, "key", how="inner")
        assert "Broadcast" not in get_physical_plan(joined_df)
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 20_000


def test_dedup_keeps_latest_row_and_breaks_ties_by_max_value(spark, any_size):
    versions = [("a", 9, 1), ("a", None, 2), ("a", 1, 2), (None, 5, 1), (None, 4, 3)]
    df = create_local_df(spark, versions, "key string, value int, loaded int")
    assert rows(dedup_latest(df, ["key"], "loaded")) == [(None, 4, 3), ("a", 1, 2)]
    with_ties_df = dedup_latest(df, ["key"], "loaded", keep_ties=True)
    assert rows(with_ties_df) == [(None, 4, 3), ("a", None, 2), ("a", 1, 2)]
    with_counts_df = dedup_by_key(df, ["key"], versions=F.count("*"))
    assert rows(with_counts_df) == [(None, 5, 1, 2), ("a", 9, 1, 3)]


@pytest.mark.parametrize("share", [0.07, 0.5, 0.9, 1.0])
def test_exact_quantile_matches_nearest_rank(spark, any_size, share):
    rng = np.random.default_rng(1)
    groups = {
        "wide": np.round(rng.lognormal(5, 3, 1000) * rng.choice([-1, 1], 1000), 2),
        "narrow": np.round(1000 + rng.random(100), 2),
        "same": np.zeros(10),
        None: np.array([1.0, 2.0, 3.0, 4.0]),
    }
    values = [(name, float(value)) for name, group in groups.items() for value in group]
    df = create_local_df(spark, [*values, ("empty", None)], "name string, value double")
    expected = {
        name: sorted(group)[math.ceil(Fraction(str(share)) * len(group)) - 1]
        for name, group in groups.items()
    }
    assert dict(exact_quantile(df, "value", share, ["name"]).collect()) == expected


def test_exact_quantile_uses_partitioned_window_within_single_bucket(spark):
    df = spark.range(50_000).select((1000 + F.col("id") / 2**20).alias("value"))
    with force_large_table_paths(spark):
        median_df = exact_quantile(df, "value", 0.5)
        assert re.search(
            r"Window .*\[_section#\d+\], \[value#", get_physical_plan(median_df)
        )
        assert rows(median_df) == [(1000 + 24_999 / 2**20,)]


def test_join_row_counts_include_lookup_fan_out(spark, any_size):
    codes = [("a", "x"), ("a", "y"), ("b", "x"), (None, "x"), ("c", None)]
    facts_df = create_local_df(spark, codes, "first string, second string")
    lookup_keys = {"first": ["a", "a", "b", None, None], "second": ["x", "x", "x", "y"]}
    lookups = [
        Lookup(key, create_local_df(spark, zip(values), f"{key} string"), key, {})
        for key, values in lookup_keys.items()
    ]
    assert rows(compute_join_row_counts(facts_df, lookups, coded=F.count("first"))) == [
        ([5, 7, 15], 4)
    ]
    assert rows(compute_join_row_counts(facts_df.limit(0), lookups)) == [([0, 0, 0],)]


@pytest.mark.parametrize("exact", [True, False])
def test_imputation_falls_back_from_group_to_global_median(spark, exact):
    values = [
        ("A", 10.0),
        ("A", 20.0),
        ("A", None),
        (None, 100.0),
        (None, None),
        ("B", None),
    ]
    df = create_local_df(spark, values, "name string, value double")
    imputed = rows(impute_group_median(df, ["value"], "name", exact))
    assert imputed == [
        (None, 100),
        (None, 100),
        ("A", 10),
        ("A", 10),
        ("A", 20),
        ("B", 20),
    ]


def test_running_offset_accumulates_across_partitions(spark, any_size):
    df = spark.range(500).select("id", (F.col("id") % 3).alias("group"))
    totals, expected = defaultdict(int), []
    for i in range(500):
        expected.append((i, i % 3, totals[i % 3]))
        totals[i % 3] += i
    assert (
        rows(add_running_offset(df, "before", F.col("id"), ["group"], ["id"]))
        == expected
    )


def test_ordinal_encode_uses_code_point_order_and_reuses_mapping(spark, any_size):
    train_df = create_local_df(
        spark, [["b"], ["É"], ["Z"], [""], ["b"], [None]], "name string"
    )
    encoded = dict(ordinal_encode(train_df, "name", -1).collect())
    assert encoded == {"": 0, "Z": 1, "b": 2, "É": 3, None: -1}
    new_df = create_local_df(spark, [["b"], ["new"]], "name string")
    mapping = code_book(train_df, ["name"])
    assert rows(ordinal_encode(new_df, "name", 0, mapping)) == [("b", 2), ("new", 0)]


def test_top_k_and_preview_return_top_rows(spark):
    df = spark.range(100)
    assert rows(top_k(df, [F.desc("id")], 2)) == [(1, 99), (2, 98)]
    assert column(preview(df, 3, [F.desc("id")]), "id") == [99, 98, 97]


def test_null_strategy_changes_at_five_and_fifteen_percent(spark):
    null_counts = {"a": 499, "b": 500, "c": 1500, "d": 1501}
    df = spark.range(10_000).select(
        *(
            F.when(F.col("id") >= count, 1).alias(name)
            for name, count in null_counts.items()
        )
    )
    assert rows(profiling.null_profile(df, list(null_counts))) == [
        ("a", 499, 4.99, "OK", "DROP"),
        ("b", 500, 5.0, "OK", "IMPUTE"),
        ("c", 1500, 15.0, "HIGH", "IMPUTE"),
        ("d", 1501, 15.01, "HIGH", "ESCALATE"),
    ]
    assert "15.01%" in profiling.recommend_null_strategy(df, "d").first().rationale


def test_histogram_bin_edges(spark):
    def compute_bins(values, num_bins):
        df = create_local_df(spark, ([value] for value in values), "value double")
        return rows(profiling.compute_histogram(df, "value", num_bins))

    assert compute_bins([0.0, 1.0, 3.0, None], 3) == [
        (1, 0, 1, 1),
        (2, 1, 2, 1),
        (3, 2, 3, 1),
    ]
    assert compute_bins([7.0, 7.0], 3) == [(1, 7, 7, 2)]
    assert compute_bins([None], 3) == []
    tenths = [i / 10 for i in range(1, 102)]
    for bin_number, lower, upper, count in compute_bins(tenths, 100):
        assert count == sum(
            lower <= v and (v < upper or bin_number == 100) for v in tenths
        )


@pytest.mark.parametrize("exact", [True, False])
def test_numeric_distribution(spark, exact):
    df = create_local_df(
        spark, [[-1.0], [2.0], [3.0], [200_000.0], [None]], "value double"
    )
    summary = profiling.summarize_distribution(df, "value", exact=exact).first()
    assert summary == (4, 1, 1, 1, -1, 50_001, 200_000, -1, 2, 3, 200_000)


def test_table_profile_counts_distinct_ids_when_column_exists(spark):
    tables = {
        "ids": spark.range(3).union(spark.range(2)),
        "other": spark.range(1).toDF("x"),
    }
    assert rows(profiling.profile_table_shapes(tables, ["id"])) == [
        ("ids", 5, 1, 3),
        ("other", 1, 1, None),
    ]


def test_data_quality_checks_raise_or_warn(spark, caplog):
    df = create_local_df(spark, [(1, None)], "a int, b int")
    with pytest.raises(MissingInputError, match="c, d"):
        checks.require_columns(df, ["a", "c", "d"], "table")
    with pytest.raises(DataQualityError, match="empty"):
        checks.require_non_empty(df.limit(0), "table")
    with pytest.raises(DataQualityError, match=r"b \(1\)"):
        checks.check_no_nulls(df, ["a", "b"], "table")
    with pytest.raises(DataQualityError, match="expected 2"):
        checks.verify_row_count(df, 2, "table")
    checks.check_no_nulls(df, ["a", "b"], "table", warn_only=True)
    assert "b (1)" in caplog.text


def test_clean_lineage_columns_replace_raw_lineage(spark):
    raw_df = lineage.add_raw_folder_lineage(
        spark.range(1), F.lit("a.csv"), is_phi=True, at=hour(1)
    )
    assert raw_df.toArrow().to_pylist()[0]["_ingestion_timestamp"] == hour(1)
    clean_rows = (
        lineage.add_clean_table_lineage(raw_df, at=hour(2)).toArrow().to_pylist()
    )
    assert clean_rows == [{"id": 0, "cleaned_at": hour(2), "silver_version": "1.0"}]
    assert lineage.add_clean_folder_lineage(raw_df).columns == [
        "id",
        "_silver_timestamp",
        "_silver_layer",
    ]
