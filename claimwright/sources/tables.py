"""Readers for input tables, each stored as a `<name>.parquet` file or directory in `data_dir`."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimwright.errors import MissingInputError
from claimwright.operators.execution import run_concurrently
from claimwright.sources import filesystem
from claimwright.sources.workspace import Workspace


class ClaimTables(NamedTuple):
    """The claims table and its three lookup tables, raw or cleaned, in `schemas.DATASETS` order."""

    claims: DataFrame
    providers: DataFrame
    diagnoses: DataFrame
    procedure_costs: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, raising a `MissingInputError` that lists any missing ones."""
    paths = {name: table_path(data_dir, name) for name in names}
    missing = [
        name for name, path in paths.items() if not filesystem.exists(spark, path)
    ]
    if missing:
        raise MissingInputError(f"{data_dir} has no table {', '.join(missing)}")
    return run_concurrently(
        spark, (partial(spark.read.parquet, paths[name]) for name in names)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_tables(spark, data_dir, name)[0]


def find_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None, name: str
) -> DataFrame:
    """Read a table from the workspace if an earlier job wrote it, else from `data_dir`."""
    if workspace and workspace.has_table(name):
        return workspace.table(name)
    return read_table(spark, data_dir, name)


def read_raw_tables(spark: SparkSession, data_dir: str) -> ClaimTables:
    return ClaimTables(*read_tables(spark, data_dir, *ClaimTables._fields))


def register_views(tables: ClaimTables) -> None:
    """Register the tables as temporary views named `raw_claims`, `raw_providers` and so on."""
    for name, df in tables._asdict().items():
        df.createOrReplaceTempView(f"raw_{name}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, treating each new file as appended rows."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
