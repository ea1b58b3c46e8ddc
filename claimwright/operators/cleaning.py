"""Column cleaning: casts, text normalization, missing-value flags, sentinels and imputation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from claimwright.functions.numbers import round_half_up
from claimwright.functions.parsing import parse
from claimwright.functions.rules import first_match
from claimwright.functions.text import clean_code, clean_name
from claimwright.operators.execution import (
    run_concurrently,
    materialize,
    materialize_if_shuffled,
)
from claimwright.operators.joins import enrich
from claimwright.operators.quantiles import approximate_quantile, exact_quantile


def cast_columns(frame: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to the given types. Unparseable values become null."""
    parsed = {
        name: parse(F.col(f"`{name}`"), data_type) for name, data_type in types.items()
    }
    return frame.withColumns(parsed)


def normalize_codes(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and upper-case the columns, skipping any that are not in the DataFrame."""
    return frame.withColumns(
        {name: clean_code(name) for name in columns if name in frame.columns}
    )


def normalize_names(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim and title-case the columns."""
    return frame.withColumns({name: clean_name(name) for name in columns})


def map_vocabulary(
    frame: DataFrame, column: str, spellings: Mapping[str, Sequence[str]], default: str
) -> DataFrame:
    """Map each value to its canonical term by upper-case spelling, or to `default` if unmatched."""
    cases = (
        (clean_code(column).isin(*variants), term)
        for term, variants in spellings.items()
    )
    return frame.withColumn(column, first_match(cases, default))


def null_negative(frame: DataFrame, column: str) -> DataFrame:
    """Replace negative values with null. Zeros are kept."""
    return frame.withColumn(column, F.when(F.col(column) >= 0, F.col(column)))


def zero_fill(frame: DataFrame, column: str) -> DataFrame:
    """Replace null and negative values with zero."""
    return frame.withColumn(
        column, F.when(F.col(column) > 0, F.col(column)).otherwise(0.0)
    )


def flag_missing(frame: DataFrame, flags: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add one boolean column per flag, true where all of its source columns are null."""
    return frame.withColumns(
        {
            flag: first_match(
                ((F.col(name).isNotNull(), False) for name in columns), True
            )
            for flag, columns in flags.items()
        }
    )


def fill_sentinel(frame: DataFrame, columns: Iterable[str], sentinel: str) -> DataFrame:
    """Replace nulls in string columns with `sentinel`. Empty strings are left unchanged."""
    return frame.fillna(sentinel, list(columns))


def flag_sentinel(
    frame: DataFrame, flags: Mapping[str, str], sentinel: str
) -> DataFrame:
    """Add one 0/1 column per flag: 1 where the code is null or upper-cases to `sentinel`."""
    return frame.withColumns(
        {
            flag: F.when(F.upper(code) != sentinel, 0).otherwise(1)
            for flag, code in flags.items()
        }
    )


def group_medians(
    frame: DataFrame, column: str, by: str, exact: bool = True
) -> DataFrame:
    """Compute the lower `median` per group and overall (`is_overall`) in the same scans.

    Null keys form their own group. If `exact` is false, medians are approximated with sketches.
    """
    expanded = frame.select(
        by, column, F.explode(F.lit([False, True])).alias("is_overall")
    )
    expanded = expanded.withColumn(by, F.when(~F.col("is_overall"), F.col(by)))
    quantile_fn = exact_quantile if exact else approximate_quantile
    medians = quantile_fn(expanded, column, 0.5, ["is_overall", by])
    return materialize(medians.withColumnRenamed(column, "median"))


def fill_with_medians(
    frame: DataFrame, column: str, by: str, medians: DataFrame, decimals: int = 2
) -> DataFrame:
    """Fill nulls from `group_medians`, falling back to the overall median, and round all values."""
    overall_median = [
        F.lit(row.median) for row in medians.where("is_overall").collect()
    ]
    medians_by_group = medians.where(~F.col("is_overall")).select(
        by, F.col("median").alias("_median")
    )
    return (
        enrich(frame, medians_by_group, by, null_safe=True)
        .withColumn(
            column,
            round_half_up(F.coalesce(column, "_median", *overall_median), decimals),
        )
        .drop("_median")
    )


def impute_group_median(
    frame: DataFrame,
    columns: Sequence[str],
    by: str,
    exact: bool = True,
    decimals: int = 2,
) -> DataFrame:
    """Fill nulls with the group's lower median, or else the overall one, and round all values."""
    frame = materialize_if_shuffled(frame)
    actions = (partial(group_medians, frame, name, by, exact) for name in columns)
    for name, medians in zip(columns, run_concurrently(frame.sparkSession, actions)):
        frame = fill_with_medians(frame, name, by, medians, decimals)
    return frame
