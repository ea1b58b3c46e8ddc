"""Unpack tables that store one file per row into directories for Spark's file readers.

Executors write the files through Arrow, so the shared directory must be on a file system that
Arrow supports: a shared mount, HDFS, or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.session import new_scratch_dir
from claimwright.sources import filesystem

# Spark ignores files that start with a dot or an underscore, and cannot open some other names.
# Names that don't match this pattern are percent-encoded and prefixed, then decoded on read.
SAFE_FILE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*"
ESCAPE_PREFIX = "escaped~"


def unpack_files(files: DataFrame, folders: Iterable[str]) -> str:
    """Write (`folder`, `file_name`, `text`) rows as UTF-8 files and return their new root path.

    Only rows in `folders` are written. A listed folder with no rows is created empty.
    """
    spark, folders = files.sparkSession, list(folders)
    root = filesystem.qualify_path(spark, new_scratch_dir(spark, "files"))
    for folder in folders:
        filesystem.make_dir(spark, f"{root}/{folder}")
    uri = filesystem.to_arrow_uri(spark, root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for folder, name, text in zip(*batch.columns):
                # Write atomically via a temporary file so that task retries are safe.
                temp_path = f"{base_path}/{folder.as_py()}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(text.as_buffer())
                fs.move(
                    temp_path,
                    f"{base_path}/{folder.as_py()}/{_escape_file_name(name.as_py())}",
                )
            yield batch.select(["file_name"])

    selected = files.where(F.col("folder").isin(folders)).select(
        "folder", "file_name", "text"
    )
    selected.mapInArrow(write_files, "file_name string").write.save(
        format="noop", mode="append"
    )
    return root


def _escape_file_name(name: str) -> str:
    return (
        name
        if re.fullmatch(SAFE_FILE_NAME_PATTERN, name)
        else ESCAPE_PREFIX + quote(name, safe="")
    )


def source_file_name() -> Column:
    """Return the original, unescaped base name of each row's source file. Requires a file scan."""
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    unescaped = F.try_url_decode(F.substr(name, F.lit(len(ESCAPE_PREFIX) + 1)))
    return F.coalesce(F.when(name.startswith(ESCAPE_PREFIX), unescaped), name)
