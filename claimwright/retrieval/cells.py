"""Approximate nearest-neighbour search over a persisted inverted file (IVF) index of passages.

A query probes only the cells whose centroids are closest to it (Sivic and Zisserman, 2003). The
number of cells is about the square root of the passage count. As the corpus grows, each topic
spans more cells, so a query probes every cell within a margin of its best one, with no upper limit.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError
from claimwright.operators.execution import materialize
from claimwright.operators.joins import enrich
from claimwright.operators.shaping import with_copies
from claimwright.retrieval import vectors
from claimwright.retrieval.encoders import EMBEDDING_DIM
from claimwright.sources import filesystem
from claimwright.sources.workspace import Workspace

# Centroids are sent to every task. At 384 dimensions this limit allows for 400 billion passages.
MAX_CENTROID_BYTES = 1024**3
KMEANS_ITERATIONS = 2
MIN_PROBES = 8
# Probe cells whose cosine trails the best by at most this fraction of the best-to-median gap.
PROBE_MARGIN = 0.3
# Probe enough cells to cover this many passages per query, or the whole index if it is smaller.
MIN_CANDIDATES = 128


def _assign_nearest_cell(centroids: pa.Table) -> Column:
    cell_ids = centroids["cell"].to_numpy()
    centroid_embeddings = centroids["embedding"]

    @F.arrow_udf("int")
    def find_nearest_cell(embeddings: pa.Array) -> pa.Array:
        centroid_matrix = vectors.unit_matrix(centroid_embeddings).T
        offsets = range(0, len(embeddings), vectors.PRODUCT_ROWS)
        blocks = (
            vectors.unit_matrix(embeddings.slice(i, vectors.PRODUCT_ROWS))
            for i in offsets
        )
        nearest = np.concatenate(
            [(block @ centroid_matrix).argmax(axis=1) for block in blocks]
        )
        return pa.array(cell_ids[nearest])

    return find_nearest_cell("embedding")


def _fit_centroids(passages: DataFrame, num_cells: int) -> pa.Table:
    """Fit spherical k-means on all passages, starting from pseudo-random seed centroids."""
    seeds = (
        passages.orderBy(F.xxhash64("passage_id"))
        .limit(num_cells)
        .select("embedding")
        .toArrow()
    )
    centroids = seeds.append_column(
        "cell", pa.array(np.arange(seeds.num_rows, dtype=np.int32))
    )
    normalized = Normalizer(inputCol="vector", outputCol="direction").transform(
        passages.withColumn("vector", array_to_vector("embedding"))
    )
    mean = vector_to_array(Summarizer.mean(F.col("direction")), "float32")
    for _ in range(KMEANS_ITERATIONS):
        assigned = normalized.withColumn("cell", _assign_nearest_cell(centroids))
        means = assigned.groupBy("cell").agg(mean.alias("embedding"))
        updated = means.where(F.exists("embedding", lambda x: x != 0)).toArrow()
        centroids = updated if updated.num_rows else centroids
    return centroids


class CellIndex(NamedTuple):
    """IVF index: `passages` with their `cell`, and `cells` with centroid `embedding` and `size`."""

    passages: DataFrame
    cells: DataFrame

    @classmethod
    def build(
        cls,
        workspace: Workspace,
        name: str,
        passages: DataFrame,
        dimensions: int = EMBEDDING_DIM,
    ) -> CellIndex:
        """Index the passages with valid embeddings and save to the workspace folder `name`."""
        valid_passages = vectors.filter_valid_embeddings(passages, dimensions).select(
            *vectors.PASSAGE_COLUMNS
        )
        num_cells = math.isqrt(passages.count()) + 1
        if 4 * dimensions * num_cells > MAX_CENTROID_BYTES:
            raise DataQualityError(f"{num_cells} centroids are too many to broadcast")
        centroids = _fit_centroids(valid_passages, num_cells)
        assigned = valid_passages.withColumn("cell", _assign_nearest_cell(centroids))
        # Cluster files by cell to enable data skipping. Rebalancing splits skewed cells.
        clustered = assigned.hint("rebalance", "cell").sortWithinPartitions("cell")
        assigned = workspace.save_folder(f"{name}/passages", clustered)
        cell_sizes = with_copies(assigned, "cell", name="size")
        cells = cell_sizes.join(workspace.spark.createDataFrame(centroids), "cell")
        return cls(assigned, workspace.save_folder(f"{name}/cells", cells))

    @classmethod
    def open(cls, workspace: Workspace, name: str) -> CellIndex:
        return cls(
            workspace.folder(f"{name}/passages"), workspace.folder(f"{name}/cells")
        )

    @classmethod
    def open_or_build(
        cls, workspace: Workspace, name: str, passages: DataFrame
    ) -> CellIndex:
        """Reuse the saved index if the table's source files are unchanged, otherwise build one."""
        files = passages.select(
            *(
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            )
        )
        fingerprint = (
            files.distinct()
            .agg(F.hex(F.bit_xor(F.xxhash64(*files.columns))))
            .first()[0]
        )
        folder = f"{name}/{fingerprint or 'empty'}"
        if filesystem.is_committed(workspace.spark, workspace.path(folder, "cells")):
            return cls.open(workspace, folder)
        return cls.build(workspace, folder, passages)

    def search(
        self,
        questions: DataFrame,
        k: int = 2,
        margin: float = PROBE_MARGIN,
        dimensions: int = EMBEDDING_DIM,
        question_block: int = vectors.QUESTION_BLOCK,
        passage_block: int = vectors.PASSAGE_BLOCK,
    ) -> DataFrame:
        """Search like `vectors.find_nearest_passages`, but only in each question's probed cells.

        Large or frequently probed cells are split into tiles to bound the memory used per task.
        """
        probed_cell = F.explode(self._cells_to_visit(margin, max(k, MIN_CANDIDATES)))
        valid_questions = vectors.filter_valid_embeddings(questions, dimensions).select(
            "question_id", "embedding"
        )
        probes = materialize(valid_questions.withColumn("cell", probed_cell))
        block_counts = materialize(
            with_copies(probes, "cell")
            .join(self.cells, "cell")
            .select(
                "cell",
                F.ceil(F.col("copies") / question_block).alias("across"),
                F.ceil(F.col("size") / passage_block).alias("down"),
            )
        )
        cell_ids = [row.cell for row in block_counts.select("cell").collect()]
        passages = self.passages.where(F.col("cell").isin(cell_ids))
        tile_inputs = (
            enrich(df, block_counts, "cell", how="inner") for df in (probes, passages)
        )
        return vectors.search_tiles(*tile_inputs, k, within=["cell"])

    def _cells_to_visit(self, margin: float, min_candidates: int) -> Column:
        centroids = self.cells.toArrow()

        @F.arrow_udf("array<int>")
        def select_probe_cells(embeddings: pa.Array) -> pa.Array:
            if not centroids.num_rows:
                return pa.nulls(len(embeddings), pa.list_(pa.int32()))
            cell_ids = centroids["cell"].to_numpy()
            sizes = centroids["size"].to_numpy()
            centroid_matrix = vectors.unit_matrix(centroids["embedding"]).T
            probes = []
            for offset in range(0, len(embeddings), vectors.PRODUCT_ROWS):
                block = vectors.unit_matrix(
                    embeddings.slice(offset, vectors.PRODUCT_ROWS)
                )
                for cosines in block @ centroid_matrix:
                    order, best = np.argsort(-cosines), cosines.max()
                    num_in_margin = np.count_nonzero(
                        cosines >= best - margin * (best - np.median(cosines))
                    )
                    num_required = (
                        np.searchsorted(sizes[order].cumsum(), min_candidates) + 1
                    )
                    probes.append(
                        cell_ids[order[: max(MIN_PROBES, num_in_margin, num_required)]]
                    )
            return pa.array(probes, pa.list_(pa.int32()))

        return select_probe_cells("embedding")
