"""File and directory helpers backed by the Hadoop FileSystem that Spark uses for each path."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an Arrow filesystem URI, for tasks that open files directly."""
    return quote(re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path)), safe=":/@")


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by the current run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to the directory completed successfully."""
    return exists(spark, f"{directory}/{COMMIT_MARKER}")


def list_committed_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the subdirectories that contain a commit marker."""
    fs, pattern = _locate(spark, f"{directory}/*/{COMMIT_MARKER}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    ]


def find_first_file(spark: SparkSession, directory: str, suffix: str) -> str | None:
    """Return the path of the first non-hidden file with the suffix, without listing the rest."""
    fs, hadoop_path = _locate(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while statuses and statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if (
            status.isFile()
            and name.endswith(suffix)
            and not name.startswith((".", "_"))
        ):
            return status.getPath().toString()
    return None
