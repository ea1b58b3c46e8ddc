"""Shared Spark helpers for the corpus operators: batched text UDFs, row keys and labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimwright.llm.arrays import SLICE_BYTES, iter_row_slices
from claimwright.llm.row_lookup import JoinType, join_without_shuffle
from claimwright.operators.execution import materialize, repartition_if_small

# Each key is a few numeric columns, so this limit caps the broadcast at about 150 MB.
MAX_BROADCAST_KEYS = 2_000_000
# Ids can be null or duplicated, so rows are identified by id plus a hash of the text.
ROW_KEY = ("doc_id", "digest")
FOLDS = 5


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def text_digest() -> Column:
    return F.xxhash64(text_bytes()).alias("digest")


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout set. Rows with a null id are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def map_text_batches(
    batch_fn: Callable[..., Sequence],
    return_schema: str,
    text: Column | str = "text",
    *others: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF and return a struct column matching `return_schema`.

    `batch_fn` returns one array per field. It receives whole texts as a non-null binary array,
    about `slice_bytes` at a time, so its memory use is independent of partition size. Its closure
    is serialized with it, so Spark broadcasts a function that captures a model.
    """
    schema = StructType.fromDDL(return_schema)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_row_slices(columns[0], slice_bytes):
                results = batch_fn(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused, so release Arrow's unused memory for the next operator.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each field access.
    return F.arrow_udf(process_batches, schema).asNondeterministic()(
        F.struct(text_bytes(text), *others)
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    field_names = docs.select(struct).schema[0].dataType.names
    struct_col = F.col(field_names[0])
    return docs.withColumn(field_names[0], struct).withColumns(
        {name: struct_col[name] for name in field_names}
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a corpus read from a single small file, which would otherwise run as one task."""
    return repartition_if_small(docs, "doc_id") if len(docs.inputFiles()) == 1 else docs


def join_on_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str] = ROW_KEY,
    how: JoinType = "inner",
) -> DataFrame:
    """Join text rows to a narrow table of distinct keys using null-safe equality.

    The texts are never shuffled. Up to `MAX_BROADCAST_KEYS` keys are broadcast. Above that limit,
    each task reads only the keys that match its own rows.
    """
    keys = materialize(keys)
    if keys.count() > MAX_BROADCAST_KEYS:
        return join_without_shuffle(rows, keys, on, how)
    key_aliases = {name: f"_key_{name}" for name in on}
    join_conditions = [
        F.col(left).eqNullSafe(F.col(right)) for left, right in key_aliases.items()
    ]
    keys = F.broadcast(keys.withColumnsRenamed(key_aliases))
    return rows.join(keys, join_conditions, how).drop(*key_aliases.values())


def select_texts_with_digest(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest(), "text")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents retained by deduplication.

    `decisions` holds each row's key, `group_size` and `kept`. Retained rows with a unique key
    pass through without a shuffle. Those that share both id and text are reduced to one row.
    """
    keyed_df = docs.select("doc_id", text_digest(), F.struct("*").alias("row"))
    duplicate_keys = materialize(
        decisions.where(F.col("group_size") > 1)
        .groupBy(*ROW_KEY, "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    deduped_df = join_on_keys(
        keyed_df, duplicate_keys.select(*ROW_KEY), how="left_anti"
    )
    tied_keys = duplicate_keys.where("kept").select(*ROW_KEY)
    if not tied_keys.isEmpty():
        deduped_df = deduped_df.union(
            join_on_keys(keyed_df, tied_keys).dropDuplicates(ROW_KEY)
        )
    return deduped_df.select("row.*")


def get_training_labels(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Return `doc_id` and `label` for the labelled documents outside the holdout set.

    Labels other than 0 and 1 are ignored. An id with both labels resolves to 1.
    """
    valid_labels = labels.where(F.col(name).isin(0, 1) & ~is_held_out())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(name).cast("int").alias("label")
    )
    return doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")


def hash_sample(rows: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows uniformly, independent of partitioning and row order."""
    return rows.orderBy(F.xxhash64(*rows.columns)).limit(size)


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `label` for the documents listed in `labels`."""
    return join_on_keys(docs.select("doc_id", "text"), labels, ["doc_id"])
