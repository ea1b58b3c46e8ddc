"""Audit columns that record each row's source and when it was written to a layer.

Catalog tables and folders follow different conventions: in folders, audit columns start with an
underscore. `at` overrides the audit timestamp, which defaults to the start of the write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.schemas import INGESTION_TIME_COLUMN

RAW_TABLE_LINEAGE_COLUMNS = (INGESTION_TIME_COLUMN, "source_file")
RAW_FOLDER_LINEAGE_COLUMNS = (
    "_ingestion_timestamp",
    "_source_file",
    "_source_layer",
    "_is_phi",
)
CLEAN_TABLE_LINEAGE_COLUMNS = ("cleaned_at", "silver_version")
CLEAN_FOLDER_LINEAGE_COLUMNS = ("_silver_timestamp", "_silver_layer")
PROCESSED_AT_COLUMN = "processed_at"


def _timestamp_or_now(at: datetime | None) -> Column:
    return F.current_timestamp() if at is None else F.lit(at)


def _replace_lineage(
    df: DataFrame, names: tuple[str, ...], *values: Column
) -> DataFrame:
    lineage_columns = {*RAW_TABLE_LINEAGE_COLUMNS, *RAW_FOLDER_LINEAGE_COLUMNS, *names}
    data_columns = (f"`{name}`" for name in df.columns if name not in lineage_columns)
    return df.select(
        *data_columns, *(value.alias(name) for name, value in zip(names, values))
    )


def add_raw_table_lineage(
    df: DataFrame, source_file: Column, at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and each row's source file."""
    return _replace_lineage(
        df, RAW_TABLE_LINEAGE_COLUMNS, _timestamp_or_now(at), source_file
    )


def add_raw_folder_lineage(
    df: DataFrame, source_file: Column, is_phi: bool, at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp, source file, layer and PHI (protected health information) flag."""
    return _replace_lineage(
        df,
        RAW_FOLDER_LINEAGE_COLUMNS,
        _timestamp_or_now(at),
        source_file,
        F.lit("bronze"),
        F.lit(is_phi),
    )


def add_clean_table_lineage(
    df: DataFrame, version: str = "1.0", at: datetime | None = None
) -> DataFrame:
    """Replace any raw lineage columns with the cleaning timestamp and cleaning rules version."""
    return _replace_lineage(
        df, CLEAN_TABLE_LINEAGE_COLUMNS, _timestamp_or_now(at), F.lit(version)
    )


def add_clean_folder_lineage(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Replace any raw lineage columns with the run timestamp and layer."""
    return _replace_lineage(
        df, CLEAN_FOLDER_LINEAGE_COLUMNS, _timestamp_or_now(at), F.lit("silver")
    )


def add_processed_at(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the timestamp at which a decision was computed."""
    return df.withColumn(PROCESSED_AT_COLUMN, _timestamp_or_now(at))
