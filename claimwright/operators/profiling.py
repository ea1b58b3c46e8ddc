"""Column and value profiling. Each profile measures all of its columns in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from claimwright.functions.numbers import money_mean, percent, round_half_up
from claimwright.functions.rules import first_match
from claimwright.functions.text import has_lowercase, is_padded
from claimwright.operators.quantiles import SKETCH_ACCURACY, exact_quantile
from claimwright.operators.shaping import (
    aggregate_to_rows,
    alias_columns,
    union_with_label,
    with_copies,
)

# Nulls can be dropped when their rate is below the first threshold, and imputed up to the second.
DROP_THRESHOLD_PCT = 5
IMPUTE_THRESHOLD_PCT = 15
NULL_STRATEGY_RATIONALES = {
    "DROP": "so few that leaving them out will not bias the results",
    "IMPUTE": "too many to leave out, but few enough to estimate from similar rows",
    "ESCALATE": "too many to leave out or to estimate unchecked, so the sender should be asked",
}
EXTREME_AMOUNT_THRESHOLD = 100_000
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def null_count(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def count_distinct_with_null(column: str) -> Column:
    """Count distinct values, treating null as one value."""
    return F.count_distinct(column) + F.least(null_count(column), F.lit(1))


def profile_table_shapes(
    tables: Mapping[str, DataFrame], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return row and column counts per table, plus distinct counts for any `id_columns` it has."""

    def profile_shape(table: DataFrame) -> DataFrame:
        distinct_counts = {
            f"distinct_{c}": F.count_distinct(c)
            for c in id_columns
            if c in table.columns
        }
        column_count = F.lit(len(table.columns))
        return table.agg(
            *alias_columns(
                row_count=F.count("*"), column_count=column_count, **distinct_counts
            )
        )

    return union_with_label(
        {name: profile_shape(table) for name, table in tables.items()}, "table_name"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, text or numeric min and max, and mean if numeric."""

    def build_metrics(field: StructField) -> list[Column]:
        value, null_value = F.col(field.name), F.lit(None)
        is_numeric = isinstance(field.dataType, NumericType)
        text_value = (null_value if is_numeric else value).cast("string")
        numeric_value = (value if is_numeric else null_value).cast("double")
        return alias_columns(
            column_name=F.lit(field.name),
            row_count=F.count("*"),
            missing_count=null_count(field.name),
            min_text=F.min(text_value),
            max_text=F.max(text_value),
            min_number=F.min(numeric_value),
            max_number=F.max(numeric_value),
            mean_number=F.avg(numeric_value),
        )

    return aggregate_to_rows(df, map(build_metrics, df.schema.fields))


def null_profile(
    df: DataFrame, columns: Sequence[str], high_pct: float = 5, decimals: int = 2
) -> DataFrame:
    """Return each column's null count and percentage, HIGH/OK status and null handling strategy."""
    null_stats = aggregate_to_rows(
        df,
        (
            alias_columns(
                column_name=F.lit(name),
                null_count=null_count(name),
                null_pct=percent(null_count(name), F.count("*"), decimals),
            )
            for name in columns
        ),
    )
    null_pct = F.col("null_pct")
    strategies = [
        (null_pct < DROP_THRESHOLD_PCT, "DROP"),
        (null_pct <= IMPUTE_THRESHOLD_PCT, "IMPUTE"),
        (null_pct > IMPUTE_THRESHOLD_PCT, "ESCALATE"),
    ]
    status = F.when(null_pct > high_pct, "HIGH").otherwise("OK")
    return null_stats.withColumns(
        {"status": status, "strategy": first_match(strategies)}
    )


def recommend_null_strategy(df: DataFrame, column: str) -> DataFrame:
    """Return a column's `null_profile` row with a `rationale` explaining its strategy."""
    reason = first_match(
        (F.col("strategy") == name, text)
        for name, text in NULL_STRATEGY_RATIONALES.items()
    )
    message = F.format_string(
        "%.2f%% of the rows have no %s: %s.", "null_pct", "column_name", reason
    )
    rationale = F.when(F.col("null_pct").isNull(), "There are no rows.").otherwise(
        message
    )
    return null_profile(df, [column]).withColumn("rationale", rationale)


def summarize_distribution(
    df: DataFrame,
    column: str,
    extreme_threshold: float = EXTREME_AMOUNT_THRESHOLD,
    exact: bool = False,
) -> DataFrame:
    """Return an amount's counts, range, mean, quartiles and 90th percentile, to 2 decimals."""
    value = F.col(column)
    probabilities = list(PERCENTILES.values())
    if exact:
        quantiles = F.array(
            *(
                exact_quantile(df, column, probability).scalar()
                for probability in probabilities
            )
        )
    else:
        quantiles = F.percentile_approx(value, probabilities, SKETCH_ACCURACY)
    return df.agg(
        *alias_columns(
            present=F.count(value),
            missing=null_count(column),
            negative=F.count_if(value < 0),
            extreme=F.count_if(value > extreme_threshold),
            min=round_half_up(F.min(value), 2),
            mean=round_half_up(money_mean(value), 2),
            max=round_half_up(F.max(value), 2),
            **{
                name: round_half_up(quantiles[index], 2)
                for index, name in enumerate(PERCENTILES)
            },
        )
    )


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Return the unrounded count, mean, sample standard deviation and range of non-null values."""
    return df.agg(
        *alias_columns(
            count=F.count(column),
            mean=F.avg(column),
            stddev=F.stddev_samp(column),
            min=F.min(column),
            max=F.max(column),
        )
    )


def count_amount_anomalies(df: DataFrame, column: str, factor: float = 3) -> DataFrame:
    """Count amounts that are null or not positive, and amounts above `factor` times the mean."""
    amount = F.col(column)
    flags = df.select(
        (amount.isNull() | (amount <= 0)).alias("invalid"),
        (amount > factor * df.agg(money_mean(amount)).scalar()).alias("outlier"),
    )
    return flags.agg(
        *alias_columns(
            invalid_amounts=F.count_if("invalid"), outliers=F.count_if("outlier")
        )
    )


def compute_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count rows in equal-width bins between the column's min and max, including empty bins.

    Each bin includes its lower edge. The last bin also includes its upper edge.
    """
    value = F.col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        schema = "bin int, lower_edge double, upper_edge double, row_count bigint"
        return df.sparkSession.createDataFrame([], schema)
    if min_value == max_value:
        bins = 1

    def bin_edge(index: Column) -> Column:
        return F.when(
            index < bins, min_value + float(max_value - min_value) * index / bins
        ).otherwise(max_value)

    # Floating-point error can misplace values near an edge, so correct against the reported edges.
    initial_bin = F.coalesce(
        F.width_bucket(value, F.lit(min_value), F.lit(max_value), F.lit(bins)), F.lit(1)
    )
    correction = first_match(
        [(value < bin_edge(initial_bin - 1), -1), (value >= bin_edge(initial_bin), 1)],
        0,
    )
    binned = df.where(value.isNotNull()).select(
        F.least(initial_bin + correction, F.lit(bins)).alias("id")
    )
    bin_number = F.col("id")
    return (
        df.sparkSession.range(1, bins + 1, numPartitions=1)
        .join(with_copies(binned, "id"), "id", "left")
        .select(
            *alias_columns(
                bin=bin_number.cast("int"),
                lower_edge=bin_edge(bin_number - 1),
                upper_edge=bin_edge(bin_number),
                row_count=F.coalesce("copies", F.lit(0)),
            )
        )
    )


def code_format_audit(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the lowercase, space-padded and null values in each code column."""

    def build_metrics(name: str) -> list[Column]:
        lowercase = has_lowercase(F.col(name))
        padded = is_padded(F.col(name))
        return alias_columns(
            column_name=F.lit(name),
            lowercase_count=F.count_if(lowercase),
            padded_count=F.count_if(padded),
            null_count=null_count(name),
            total_issues=F.count_if(lowercase) + F.count_if(padded),
            offending_rows=F.count_if(lowercase | padded),
        )

    return aggregate_to_rows(df, map(build_metrics, columns))


def find_code_format_violations(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per code that fails `code_format_audit`, with the key of its source row."""
    code = F.col("code")
    codes = df.unpivot(key, list(columns), "column_name", "code")
    return codes.where(has_lowercase(code) | is_padded(code))


def summarize_class_balance(
    df: DataFrame,
    label_col: str,
    denied_value: int,
    expected_range: tuple[float, float],
    **others: Column,
) -> DataFrame:
    """Count the classes of a binary label and flag a denial percentage outside `expected_range`.

    `others` are additional aggregates computed in the same scan.
    """
    denied_count = F.count_if(F.col(label_col) == denied_value)
    approved_count = F.count_if(F.col(label_col) == 1 - denied_value)
    denial_rate = percent(denied_count, F.count("*"), 2)
    imbalance_ratio = F.try_divide(
        F.greatest(denied_count, approved_count), F.least(denied_count, approved_count)
    )
    return df.agg(
        *alias_columns(
            denied_claims=denied_count,
            approved_claims=approved_count,
            invalid_flags=F.count("*") - denied_count - approved_count,
            denial_rate=denial_rate,
            rate_warning=~denial_rate.between(*expected_range),
            imbalance=round_half_up(imbalance_ratio, 2),
            **others,
        )
    )


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    name: str = "row_count",
    share: str | None = None,
) -> DataFrame:
    """Count rows per combination of values. `share` names an optional percent-of-total column."""
    counts = with_copies(df, *columns, name=name)
    if share is None:
        return counts
    return counts.withColumn(
        share, percent(F.col(name), counts.agg(F.sum(name)).scalar(), 1)
    )
