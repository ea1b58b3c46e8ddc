"""Join rows that are too wide to shuffle against a key set that is too large to broadcast.

Only each row's join key and Parquet row position are shuffled. Matches are stored per file block,
much like a deletion vector, and each task of a second scan looks up the blocks it reads. Row
positions do not depend on how files are split into tasks, so a retried task finds the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright.operators.execution import (
    materialize,
    new_staging_dir,
    temporary_stages,
)
from claimwright.operators.joins import enrich
from claimwright.sources import filesystem

# A task holds matches for at most this many rows in memory, regardless of file size.
BLOCK_ROWS = 250_000

JoinType = Literal["inner", "left_anti"]


def join_without_shuffle(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: JoinType
) -> DataFrame:
    """Null-safe join `rows` to distinct `keys` without shuffling the full rows.

    `rows` is materialized first unless it is a direct Parquet scan. Tasks read the matches
    through Arrow, so the shared staging directory must be accessible to Arrow.
    """
    spark = rows.sparkSession
    rows = rows if _is_parquet_scan(rows) else materialize(rows)
    metadata = rows.metadataColumn("_metadata")
    block_id = F.xxhash64(
        metadata["file_path"], F.floor(metadata["row_index"] / BLOCK_ROWS)
    )
    position_cols = [block_id.alias("block"), metadata["row_index"].alias("place")]

    staging_dir = new_staging_dir(spark)
    with temporary_stages(spark):
        key_positions = materialize(rows.select(*position_cols, *on))
        matches = enrich(key_positions, keys, on, "inner", null_safe=True).drop(*on)
        matches.repartition("block").write.partitionBy("block").parquet(staging_dir)

    uri = filesystem.to_arrow_uri(spark, staging_dir)
    match_schema = matches.drop("block").schema.toNullable()
    joined = rows.withColumn(
        "_match", _lookup_stored_match(uri, match_schema, F.struct(*position_cols))
    )
    is_match = F.col("_match.place").isNotNull()
    if how == "left_anti":
        return joined.where(~is_match).drop("_match")
    lookup_cols = (f"_match.{name}" for name in keys.columns if name not in on)
    return joined.where(is_match).select(*rows.columns, *lookup_cols)


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the plan only projects and filters a Parquet scan, so row positions are unique."""
    plan = rows._jdf.queryExecution().analyzed().toString()
    *operators, source = (line.lstrip("+- ") for line in plan.splitlines())
    is_parquet = source.startswith("Relation") and source.endswith("parquet")
    return is_parquet and all(op.startswith(("Project", "Filter")) for op in operators)


def _lookup_stored_match(
    uri: str, match_schema: StructType, position: Column
) -> Column:
    """Look up the stored match for a (`block`, `place`) position. All fields are null if there is none."""
    arrow_schema = to_arrow_schema(match_schema)
    commit_marker = filesystem.COMMIT_MARKER

    def lookup_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = FileSystem.from_uri(uri)
        if not fs.get_file_info(f"{base_path}/{commit_marker}").is_file:
            raise FileNotFoundError(
                f"The matches in {uri} are gone, or out of this task's reach"
            )

        @lru_cache(1)
        def read_block_matches(block_id: int) -> pa.Table:
            path = f"{base_path}/block={block_id}"
            if fs.get_file_info(path).type == FileType.NotFound:
                return arrow_schema.empty_table()
            return pq.read_table(
                path, filesystem=fs, schema=arrow_schema, use_threads=False
            )

        for block_ids, row_indices in (batch.flatten() for batch in batches):
            runs = pc.run_end_encode(block_ids)
            run_ends = runs.run_ends.to_pylist()
            for block_id, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                matches = read_block_matches(block_id)
                aligned_matches = matches.take(
                    pc.index_in(row_indices[start:end], matches["place"])
                )
                yield from aligned_matches.to_struct_array().chunks

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once per reference.
    return F.arrow_udf(lookup_matches, match_schema).asNondeterministic()(position)
