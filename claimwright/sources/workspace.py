"""Job output storage: catalog tables, plain directories, reports and CSV exports."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError, MissingInputError
from claimwright.operators.execution import run_concurrently
from claimwright.session import new_scratch_dir
from claimwright.sources import filesystem

log = logging.getLogger(__name__)

SchemaMode = Literal["replace", "merge", "keep"]


class Workspace:
    """A root output directory and the catalog database in which its tables are registered.

    Jobs that share a root can read and overwrite each other's output, even across sessions. If no
    root is given, a new directory under `spark.checkpoint.dir` is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(
            spark, str(root or new_scratch_dir(spark, "workspace"))
        )
        self.database = (
            database or f"claims_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.file_format = file_format

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def catalog_name(self, name: str) -> str:
        """Return the qualified name of a table or view, creating the database on first use."""
        location = _quote_sql_string(self.path("tables"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )
        return f"`{self.database}`.`{name}`"

    def has_table(self, name: str) -> bool:
        return filesystem.is_committed(self.spark, self.path("tables", name))

    def table(self, name: str) -> DataFrame:
        """Read a committed table by path, even if it is no longer registered in the catalog."""
        return self.folder(f"tables/{name}")

    def folder(self, name: str) -> DataFrame:
        """Read a committed output directory. An incomplete write is treated as missing."""
        if not filesystem.is_committed(self.spark, self.path(name)):
            raise MissingInputError(f"{name} has not been written to {self.root}")
        return self.spark.read.load(self.path(name), self.file_format)

    def save_table(
        self, name: str, df: DataFrame, schema_mode: SchemaMode = "replace"
    ) -> DataFrame:
        """Overwrite a catalog table and read it back.

        `schema_mode` controls schema evolution: 'replace' discards the existing schema, 'merge'
        retains existing columns missing from `df` as nulls, and 'keep' does the same but rejects
        new columns and type changes.
        """
        if schema_mode != "replace" and self.has_table(name):
            df = _add_missing_columns(df, self.table(name), name, schema_mode)
        qualified_name = self.catalog_name(name)
        df.write.saveAsTable(
            qualified_name,
            self.file_format,
            mode="overwrite",
            path=self.path("tables", name),
        )
        return self.spark.table(qualified_name)

    def attach_table(self, name: str, path: str) -> str:
        """Register existing Parquet files as an external table and return its qualified name."""
        qualified_name = self.catalog_name(name)
        path = filesystem.qualify_path(self.spark, path)
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_sql_string(path)}"
            )
        else:
            self.spark.catalog.createTable(qualified_name, path, "parquet")
        return qualified_name

    def save_folder(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a directory, including its schema and all partitions, and read it back."""
        output_dir = self.path(name)
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.save(output_dir, self.file_format, mode="overwrite")
        return self.spark.read.load(output_dir, self.file_format, df.schema).select(
            *df.columns
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report under `reports/` and read it back."""
        saved_df = self.save_folder(f"reports/{name}", df)
        log.info("Report written to %s", self.path("reports", name))
        return saved_df

    def reports(self, job: str, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write a job's reports concurrently under `reports/<job>/`."""
        write_tasks = (
            partial(self.report, f"{job}/{name}", df) for name, df in dfs.items()
        )
        return dict(zip(dfs, run_concurrently(self.spark, write_tasks)))

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write a DataFrame as CSV with a header under `exports/` and return the directory."""
        output_dir = self.path("exports", name)
        df.write.csv(
            output_dir,
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return output_dir


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _add_missing_columns(
    df: DataFrame, existing_df: DataFrame, table_name: str, schema_mode: SchemaMode
) -> DataFrame:
    changed_columns = sorted(
        name for name, _ in set(df.dtypes) - set(existing_df.dtypes)
    )
    if changed_columns and schema_mode == "keep":
        raise DataQualityError(
            f"{table_name} may not gain or retype the columns {', '.join(changed_columns)}"
        )
    missing_fields = [
        field for field in existing_df.schema if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
