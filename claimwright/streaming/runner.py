"""Helpers for running streaming queries with the `availableNow` trigger.

Progress is checkpointed in the workspace, so the next run processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from claimwright.sources.workspace import Workspace


def run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    """Process all currently available input, then stop."""
    writer = writer.option("checkpointLocation", workspace.path("checkpoints", name))
    writer.trigger(availableNow=True).start().awaitTermination()


def append_to_folder(df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append a stream to a directory with exactly-once semantics and return its full contents."""
    output_dir = workspace.path(name)
    run_available_now(
        df.writeStream.format(workspace.file_format).option("path", output_dir),
        workspace,
        name,
    )
    return workspace.spark.read.load(output_dir, workspace.file_format, df.schema)
