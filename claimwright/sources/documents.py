"""Readers that load policy documents as (`source_doc`, `text`) rows. Only .txt files are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.errors import MissingInputError
from claimwright.operators.execution import repartition_if_small
from claimwright.sources import filesystem
from claimwright.sources.archives import source_file_name, unpack_files
from claimwright.sources.tables import read_table

POLICY_TABLE = "policy_documents"
DOCUMENT_SUFFIX = ".txt"


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read each UTF-8 text file in a directory as one row. Empty files are skipped."""
    if not filesystem.find_first_file(spark, directory, DOCUMENT_SUFFIX):
        raise MissingInputError(f"{directory} has no {DOCUMENT_SUFFIX} file")
    files_df = spark.read.text(
        directory, wholetext=True, pathGlobFilter=f"*{DOCUMENT_SUFFIX}"
    )
    documents_df = files_df.select(
        source_file_name().alias("source_doc"), F.col("value").alias("text")
    )
    return repartition_if_small(documents_df, "source_doc")


def _read_policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, POLICY_TABLE).where(
        F.col("file_name").endswith(DOCUMENT_SUFFIX)
    )
    return files_df.select("file_name", F.col("policy_text").alias("text"))


def resolve_policy_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the `policy_documents/` path, unpacking the table of that name if it is missing."""
    if not filesystem.exists(spark, f"{data_dir}/{POLICY_TABLE}"):
        files_df = _read_policy_table(spark, data_dir).withColumn(
            "folder", F.lit(POLICY_TABLE)
        )
        data_dir = unpack_files(files_df, [POLICY_TABLE])
    return f"{data_dir}/{POLICY_TABLE}"


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read policies from `policy_documents/` if it exists, else directly from the table."""
    if filesystem.exists(spark, f"{data_dir}/{POLICY_TABLE}"):
        return read_documents(spark, f"{data_dir}/{POLICY_TABLE}")
    documents_df = _read_policy_table(spark, data_dir).withColumnRenamed(
        "file_name", "source_doc"
    )
    if documents_df.isEmpty():
        raise MissingInputError(
            f"The table {POLICY_TABLE} has no {DOCUMENT_SUFFIX} file"
        )
    return repartition_if_small(documents_df, "source_doc")
