"""Helpers for building and combining summary DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's key in `dfs`."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def join_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of DataFrames that each have a single row, or one row per group."""
    combined = union_all(summaries)
    return combined.groupBy(*by).agg(
        *(F.max(c).alias(c) for c in combined.columns if c not in by)
    )


def aggregate_to_rows(frame: DataFrame, rows: Iterable[list[Column]]) -> DataFrame:
    """Compute several rows of aggregates in a single scan. All rows must have the same schema."""
    return frame.agg(F.array(*map(F.struct, rows)).alias("rows")).select(
        F.inline("rows")
    )


def with_copies(frame: DataFrame, *columns: str, name: str = "copies") -> DataFrame:
    """Return each distinct combination of `columns` with its row count."""
    return frame.groupBy(*columns).agg(F.count("*").alias(name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)
