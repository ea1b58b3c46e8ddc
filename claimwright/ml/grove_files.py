"""File-backed storage in the shared directory for forests too large to fit in one process."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from claimwright.session import new_scratch_dir
from claimwright.sources.filesystem import to_arrow_uri, make_dir


@dataclass(frozen=True)
class GroveFiles(Sequence):
    """A lazily loaded sequence of node arrays. Only its location and size are sent to executors."""

    folder: str
    uri: str
    size: int

    @classmethod
    def create(cls, spark: SparkSession, num_groves: int) -> GroveFiles:
        """Create an empty scratch directory for `num_groves` groves."""
        folder = new_scratch_dir(spark, "groves")
        make_dir(spark, folder)
        return cls(folder, to_arrow_uri(spark, folder), num_groves)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, grove_id: int) -> np.ndarray:
        fs, base_path = FileSystem.from_uri(self.uri)
        with fs.open_input_file(
            f"{base_path}/{range(self.size)[grove_id]}.npy"
        ) as stream:
            return np.load(stream)

    def write(self, grove_id: int, nodes: np.ndarray) -> None:
        """Write a grove's nodes atomically, so that task retries are safe."""
        fs, base_path = FileSystem.from_uri(self.uri)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            np.save(stream, nodes)
        fs.move(temp_path, f"{base_path}/{grove_id}.npy")
