"""Readers for landing-zone CSV files, using a declared or inferred schema.

Every file starts with a header. Blank lines are skipped and fields are mapped by position: missing
or empty fields become null and extra fields are dropped. A value that cannot be cast to its type
becomes null, and the rest of the row is kept.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from claimwright.errors import MissingInputError
from claimwright.functions.parsing import parse
from claimwright.functions.rules import first_match
from claimwright.operators.cleaning import cast_columns
from claimwright.operators.execution import with_accurate_size_stats
from claimwright.operators.joins import enrich
from claimwright.schemas import DATASETS, INGESTION_TIME_COLUMN, Dataset
from claimwright.sources import filesystem
from claimwright.sources.archives import source_file_name, unpack_files
from claimwright.sources.tables import read_table, stream_table

LANDING_TABLE = "landing_files"

# Quotes inside a quoted field are escaped by doubling them.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A column is inferred as the first type that fits all of its values. Numbers never parse as dates.
INFERRED_TYPES = (
    LongType(),
    DecimalType(38, 0),
    DoubleType(),
    DateType(),
    StringType(),
)


def _build_string_schema(dataset: Dataset) -> StructType:
    return StructType([StructField(name, StringType()) for name in dataset.columns])


def _cast_to_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    return cast_columns(df, {field.name: field.dataType for field in dataset.schema})


def read_typed(spark: SparkSession, directory: str, dataset: Dataset) -> DataFrame:
    """Read a CSV directory with the declared schema, adding `source_file` and `modified_at`."""
    raw_df = spark.read.csv(
        directory, _build_string_schema(dataset), header=True, **CSV_OPTIONS
    )
    return _cast_with_file_metadata(raw_df, dataset)


def _cast_with_file_metadata(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    df = raw_df.select(
        "*",
        source_file_name().alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    return _cast_to_schema(df, dataset)


def read_inferred(
    spark: SparkSession, directory: str, file_format: str = "csv"
) -> DataFrame:
    """Read a directory of files with an inferred schema, adding `source_file`.

    CSV types are inferred from all values. This is stricter than Spark's built-in inference, which
    reads mixed-format dates as timestamps and so hides that they need cleaning.
    """
    if file_format != "csv":
        return spark.read.load(directory, file_format).withColumn(
            "source_file", source_file_name()
        )
    # All files have the same header, so read it from one to avoid listing every file again.
    sample_path = filesystem.find_first_file(spark, directory, ".csv")
    if sample_path is None:
        raise MissingInputError(f"{directory} has no .csv file")
    escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", sample_path)
    string_schema = spark.read.csv(escaped_path, header=True, **CSV_OPTIONS).schema
    raw_df = spark.read.csv(directory, string_schema, header=True, **CSV_OPTIONS)
    return cast_columns(
        raw_df.withColumn("source_file", source_file_name()), _infer_types(raw_df)
    )


def _infer_types(raw_df: DataFrame) -> dict[str, DataType]:
    def narrowest_type_rank(name: str) -> Column:
        value = F.col(f"`{name}`")
        type_checks = (
            (parse(value, dtype).isNotNull(), rank)
            for rank, dtype in enumerate(INFERRED_TYPES)
        )
        starts_with_letter = value >= "A"
        return first_match(
            [(starts_with_letter, INFERRED_TYPES.index(StringType())), *type_checks]
        )

    ranks_df = raw_df.select(
        *(
            narrowest_type_rank(c).alias(f"rank_{i}")
            for i, c in enumerate(raw_df.columns)
        )
    )
    rank_ranges = ranks_df.agg(
        *(F.array(F.min(rank), F.max(rank)) for rank in ranks_df.columns)
    ).first()
    return {
        name: INFERRED_TYPES[max_rank]
        for name, (min_rank, max_rank) in zip(raw_df.columns, rank_ranges)
        if max_rank is not None
        and (min_rank == max_rank or INFERRED_TYPES[max_rank] != DateType())
    }


def parse_file_rows(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse the dataset's rows from a table or stream that stores one CSV file per row.

    Each row gets its file's arrival time as `ingestion_time` and the file name as `source_file`.
    """
    lines_df = files_df.where(F.col("dataset") == dataset.folder).select(
        F.col("received_at").alias(INGESTION_TIME_COLUMN),
        F.col("file_name").alias("source_file"),
        F.posexplode(F.split("csv_text", r"\r\n|\r|\n")).alias("number", "line"),
    )
    fields = F.from_csv(
        "line", _build_string_schema(dataset).simpleString(), CSV_OPTIONS
    )
    parsed_df = (
        lines_df.where((F.col("number") > 0) & F.col("line").rlike(r"[^\x00-\x20]"))
        .withColumn("fields", fields)
        .select("fields.*", INGESTION_TIME_COLUMN, "source_file")
    )
    return _cast_to_schema(parsed_df, dataset)


class LandingZone(NamedTuple):
    """A directory with one CSV subdirectory per dataset, plus optional file arrival times."""

    spark: SparkSession
    root: str
    arrivals: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
    ) -> LandingZone:
        """Open `landing_files/` in `data_dir` if it exists, else unpack the table of that name."""
        if filesystem.exists(spark, f"{data_dir}/{LANDING_TABLE}"):
            return cls(spark, f"{data_dir}/{LANDING_TABLE}")
        files_df = read_table(spark, data_dir, LANDING_TABLE)
        contents_df = files_df.withColumnsRenamed(
            {"dataset": "folder", "csv_text": "text"}
        )
        root = unpack_files(contents_df, (dataset.folder for dataset in datasets))
        return cls(
            spark,
            root,
            files_df.select(
                "file_name", F.col("received_at").alias(INGESTION_TIME_COLUMN)
            ),
        )

    def folder(self, dataset: Dataset) -> str:
        return f"{self.root}/{dataset.folder}"

    def lines(self, dataset: Dataset) -> DataFrame:
        """Read the dataset's declared columns plus `source_file`."""
        return read_typed(self.spark, self.folder(dataset), dataset).drop("modified_at")

    def timed_lines(self, dataset: Dataset) -> DataFrame:
        """Return `lines` plus `ingestion_time`: the file's arrival or else modification time."""
        if self.arrivals is not None:
            arrivals_df = with_accurate_size_stats(self.arrivals)
            return enrich(
                self.lines(dataset), arrivals_df, {"source_file": "file_name"}
            )
        df = read_typed(self.spark, self.folder(dataset), dataset)
        return df.withColumnRenamed("modified_at", INGESTION_TIME_COLUMN)


def read_landing_rows(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    """Read rows like `LandingZone.timed_lines`, but parse a table of files without unpacking it."""
    if filesystem.exists(spark, f"{data_dir}/{LANDING_TABLE}"):
        return LandingZone.open(spark, data_dir).timed_lines(dataset)
    return parse_file_rows(read_table(spark, data_dir, LANDING_TABLE), dataset)


def stream_landing_rows(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of `read_landing_rows`, processing each file once regardless of its age."""
    if not filesystem.exists(spark, f"{data_dir}/{LANDING_TABLE}"):
        return parse_file_rows(
            stream_table(spark, data_dir, LANDING_TABLE, files_per_batch), dataset
        )
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    directory = LandingZone.open(spark, data_dir).folder(dataset)
    raw_df = reader.csv(
        directory, _build_string_schema(dataset), header=True, **CSV_OPTIONS
    )
    ingestion_time = F.col("modified_at").alias(INGESTION_TIME_COLUMN)
    return _cast_with_file_metadata(raw_df, dataset).select(
        *dataset.columns, ingestion_time, "source_file"
    )
