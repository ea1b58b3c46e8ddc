"""Jobs that ingest CSV files from the landing zone into the raw layer."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators.checks import verify_row_count
from claimwright.operators.execution import run_concurrently
from claimwright.operators.lineage import add_raw_folder_lineage, add_raw_table_lineage
from claimwright.operators.profiling import null_count
from claimwright.operators.shaping import aggregate_to_rows, alias_columns, union_all
from claimwright.schemas import CLAIMS, COSTS, DATASETS, DIAGNOSES, PROVIDERS, Dataset
from claimwright.sources import filesystem
from claimwright.sources.deliveries import LandingZone, read_inferred
from claimwright.sources.workspace import Workspace

__all__ = [
    "ingest_inferred_tables",
    "ingest_claims_typed",
    "ingest_providers_typed",
    "ingest_diagnoses_typed",
    "ingest_costs_typed",
]

log = logging.getLogger(__name__)

INFERRED_LAYOUT = (
    "dataset string, column_name string, ordinal int, inferred_type string, "
    "row_count bigint, null_count bigint, source_files bigint"
)
WHOLE_NUMBER_TYPES = ("long", "decimal")


def ingest_inferred_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load each landed dataset into a catalog table with schema inference and profile its columns.

    Use this to inspect files from a new source before declaring a schema. Schemas are merged, so
    columns found only in earlier loads remain in the table as nulls.
    """
    workspace = workspace or Workspace(spark)
    landing = LandingZone.open(spark, data_dir)
    ingest_tasks = [
        partial(_ingest_inferred, landing, dataset, workspace)
        for dataset in DATASETS
        if filesystem.find_first_file(spark, landing.folder(dataset), ".csv")
    ]
    return union_all(
        run_concurrently(spark, ingest_tasks)
        or [spark.createDataFrame([], INFERRED_LAYOUT)]
    )


def _ingest_inferred(
    landing: LandingZone, dataset: Dataset, workspace: Workspace
) -> DataFrame:
    table_name = f"inferred_{dataset.table}"
    source_df = read_inferred(workspace.spark, landing.folder(dataset))
    saved_df = workspace.save_table(
        table_name, add_raw_table_lineage(source_df, F.col("source_file")), "merge"
    )
    log.info("%s: %d rows", table_name, saved_df.count())
    column_types = {
        c: saved_df.schema[c].dataType.typeName()
        for c in source_df.drop("source_file").columns
    }
    return aggregate_to_rows(
        saved_df,
        (
            alias_columns(
                dataset=F.lit(dataset.folder),
                column_name=F.lit(column),
                ordinal=F.lit(ordinal),
                inferred_type=F.lit(
                    "integer" if type_name in WHOLE_NUMBER_TYPES else type_name
                ),
                row_count=F.count("*"),
                null_count=null_count(f"`{column}`"),
                source_files=F.count_distinct("source_file"),
            )
            for ordinal, (column, type_name) in enumerate(column_types.items(), start=1)
        ),
    )


def _ingest_typed(
    spark: SparkSession, data_dir: str, dataset: Dataset, workspace: Workspace | None
) -> DataFrame:
    workspace = workspace or Workspace(spark)
    folder = f"raw/{dataset.folder}"
    source_df = LandingZone.open(spark, data_dir, [dataset]).lines(dataset)
    with_lineage_df = add_raw_folder_lineage(
        source_df, F.col("source_file"), dataset.is_phi
    )
    saved_df, source_count = run_concurrently(
        spark,
        [partial(workspace.save_folder, folder, with_lineage_df), source_df.count],
    )
    verify_row_count(saved_df, source_count, folder)
    return saved_df.drop("_ingestion_timestamp")


def ingest_claims_typed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest claim files with their declared schema, flagged as protected health information."""
    return _ingest_typed(spark, data_dir, CLAIMS, workspace)


def ingest_providers_typed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the provider rosters with their declared schema and verify the row count."""
    return _ingest_typed(spark, data_dir, PROVIDERS, workspace)


def ingest_diagnoses_typed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the diagnosis code list with its declared schema and verify the row count."""
    return _ingest_typed(spark, data_dir, DIAGNOSES, workspace)


def ingest_costs_typed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Ingest the procedure price list with its declared schema and verify the row count."""
    return _ingest_typed(spark, data_dir, COSTS, workspace)
