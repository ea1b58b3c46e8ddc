from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from claimwright.functions import numbers, parsing, text
from claimwright.functions.rules import Rule, first_matching_rule, sum_rule_points
from claimwright.operators.shaping import create_local_df
from tests.support import column, settings


def evaluate(spark, column_fn, values, dtype="string"):
    df = create_local_df(spark, ([value] for value in values), f"value {dtype}")
    return column(df.select(column_fn(F.col("value")).alias("result")), "result")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_iso_date_parses_only_valid_dates(spark, ansi):
    invalid = [
        "2025-02-29",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05\n",
        "2025",
        "0000-01-01",
        None,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, parsing.iso_date, ["2024-02-29", *invalid])
    assert parsed == [date(2024, 2, 29), *[None] * len(invalid)]


def test_numbers_parse_strictly(spark):
    texts = [
        "1",
        "-2.50",
        ".5",
        "1e3",
        "1,200",
        "1.2.3",
        "NaN",
        "Infinity",
        "1d",
        "1e999",
        "0x10",
    ]
    assert evaluate(spark, parsing.decimal_number, texts) == [
        1,
        -2.5,
        0.5,
        1000,
        *[None] * 7,
    ]
    ints = evaluate(
        spark, lambda c: parsing.parse(c, IntegerType()), ["-1", "1.0", "3000000000"]
    )
    assert ints == [-1, None, None]


def test_clean_code_trims_spaces_but_not_tabs(spark):
    cleaned = evaluate(spark, text.clean_code, [" dxé1 ", "a\t", "", None])
    assert cleaned == ["DXÉ1", "A\t", "", None]


def test_clean_name_capitalises_space_delimited_words(spark):
    assert evaluate(spark, text.clean_name, [" éVA  o'NEIL-łO "]) == ["Éva  O'neil-ło"]


def test_words_extracts_alphanumeric_tokens(spark):
    tokens = evaluate(spark, text.words, ["Rule 1.2: Régie’s a_b", "İx", "§ –", ""])
    assert tokens == [
        ["rule", "1", "2", "régie", "s", "a", "b"],
        ["İx".lower()],
        [],
        [],
    ]


def test_round_half_up_matches_decimal_rounding(spark):
    cents = range(-3000, 3000)
    precision = Decimal("0.0001")
    expected = [
        float((Decimal(c) / 4000).quantize(precision, ROUND_HALF_UP)) for c in cents
    ]
    amounts = [c / 100 for c in cents]
    actual = evaluate(
        spark, lambda amount: numbers.round_half_up(amount / 40, 4), amounts, "double"
    )
    assert actual == expected


def test_round_half_up_handles_large_values_and_near_ties(spark):
    values = [1e300, -1e15, 1.00499999, 1.005, None]
    actual = evaluate(
        spark, lambda value: numbers.round_half_up(value, 2), values, "double"
    )
    assert actual == [1e300, -1e15, 1.0, 1.01, None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    df = spark.range(100_000, numPartitions=partitions).select(
        (F.col("id") / 100).alias("a")
    )
    assert df.agg(numbers.money_sum(F.col("a"))).first()[0] == 49_999_500.0


def test_log_bucket_is_monotonic(spark):
    values = [-1e300, -5.0, -1e-9, 0.0, 1e-9, 0.01, 5.0, 5.1, 1e300]
    buckets = evaluate(
        spark, lambda value: numbers.log_bucket(value, 0.01), values, "double"
    )
    assert buckets == sorted(buckets) and buckets[-2] > buckets[-3]


def test_deterministic_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    keys = [f"C{i}" for i in range(4000)]
    noise_samples, split_samples = (
        np.array(
            evaluate(
                spark,
                lambda key, s=salt: numbers.deterministic_uniform(key, s, 42),
                keys,
            )
        )
        for salt in ("noise", "split")
    )
    assert np.abs(np.sort(noise_samples) - np.linspace(0, 1, len(keys))).max() < 0.03
    assert abs(np.corrcoef(noise_samples, split_samples)[0, 1]) < 0.05


def test_rules_sum_points_and_return_first_match(spark):
    def build_rules(value):
        return [Rule("big", 3, value > 10), Rule("even", 2, value % 2 == 0)]

    values = [12, 11, 2, 1, None]
    assert evaluate(
        spark, lambda v: sum_rule_points(build_rules(v)), values, "int"
    ) == [5, 3, 2, 0, 0]
    names = evaluate(
        spark, lambda v: first_matching_rule(build_rules(v), "none"), values, "int"
    )
    assert names == ["big", "big", "even", "none", "none"]
