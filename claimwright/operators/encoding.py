"""Ordinal encoding of categorical columns, using a lookup table that can be reused on new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.operators.execution import with_accurate_size_stats
from claimwright.operators.joins import enrich
from claimwright.operators.ranking import add_running_offset


def code_book(
    frame: DataFrame, columns: Sequence[str], count_column: str | None = None
) -> DataFrame:
    """Assign zero-based codes to each column's distinct non-null values, in code point order.

    Returns `attribute` (the column name), `category_value`, `code` and `row_count`. For
    pre-aggregated input, `count_column` names the column that holds the row counts.
    """
    weighted = frame.withColumn(
        "_copies", F.col(count_column) if count_column else F.lit(1)
    )
    category_counts = (
        weighted.unpivot("_copies", list(columns), "attribute", "category_value")
        .dropna()
        .groupBy("attribute", "category_value")
        .agg(F.sum("_copies").alias("row_count"))
    )
    indexed = add_running_offset(
        category_counts, "code", F.lit(1), by=["attribute"], order_by=["category_value"]
    )
    return with_accurate_size_stats(
        indexed.select(
            "attribute", "category_value", F.col("code").cast("int"), "row_count"
        )
    )


def ordinal_encode(
    frame: DataFrame, column: str, default: int, book: DataFrame | None = None
) -> DataFrame:
    """Add `<column>_enc`, using `default` for nulls and for categories missing from `book`."""
    book = code_book(frame, [column]) if book is None else book
    encoded_column = f"{column}_enc"
    codes = book.where(F.col("attribute") == column).select(
        "category_value", F.col("code").alias(encoded_column)
    )
    return enrich(frame, codes, {column: "category_value"}).fillna(
        {encoded_column: default}
    )
