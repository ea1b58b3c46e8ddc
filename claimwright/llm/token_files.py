"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

A dataset directory contains shards and a Parquet `manifest` that lists them in order. Each shard is
an Arrow IPC file: an uncompressed stream of record batches with a footer of batch offsets. Documents
are packed contiguously into sequences, one sequence per row:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- `attention_mask`: a fixed-size list of booleans, false for the padding at the end of a shard;
- `documents`: the `doc_id` and `end` offset of each document that ends in the sequence.

Tasks open the files through Arrow, so the directory must be on a file system that Arrow can access.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimwright.llm import arrays
from claimwright.llm.documents import text_bytes, text_digest
from claimwright.llm.word_encoder import WordEncoder
from claimwright.operators.execution import materialize_if_shuffled
from claimwright.sources import filesystem

SEQUENCES_PER_BATCH = 256
# Target bytes of text per shard. Large shards amortize the encoder's per-word cost over more repeats.
SHARD_BYTES = 64 * 1024 * 1024
SLICE_BYTES = 6 * 1024 * 1024
DOCUMENT_END_TYPE = pa.struct([("doc_id", pa.int64()), ("end", pa.int32())])
MANIFEST_SCHEMA = "shard long, file string, sequences long, tokens long"


class TokenFile:
    """Random-access reader for the sequences of one shard. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str) -> None:
        fs, path = FileSystem.from_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        self._source = pa.memory_map(path) if is_local else fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._source)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return (
            last_batch_idx * SEQUENCES_PER_BATCH
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        if not 0 <= index < len(self):
            raise IndexError(f"The shard has no sequence {index}")
        batch_idx, row_idx = divmod(index, SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _pack_sequences(
    chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    sequence_length: int,
    token_dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Pack (document ids, tokens, end offsets) chunks into batches of fixed-length sequences."""
    doc_ids = pa.array([], pa.int64())
    tokens = np.zeros(0, token_dtype)
    ends = np.zeros(0, np.int64)
    batch_size = sequence_length * SEQUENCES_PER_BATCH
    for chunk_doc_ids, chunk_tokens, chunk_ends in chunks:
        doc_ids = pa.concat_arrays([doc_ids, chunk_doc_ids])
        ends = np.concatenate([ends, chunk_ends + len(tokens)])
        tokens = np.concatenate([tokens, chunk_tokens])
        while len(tokens) >= batch_size:
            num_docs = np.searchsorted(ends, batch_size, "right")
            yield _build_sequence_batch(
                doc_ids[:num_docs],
                tokens[:batch_size],
                ends[:num_docs],
                sequence_length,
            )
            doc_ids = doc_ids[num_docs:]
            tokens = tokens[batch_size:]
            ends = ends[num_docs:] - batch_size
    if len(tokens):
        yield _build_sequence_batch(doc_ids, tokens, ends, sequence_length)


def _build_sequence_batch(
    doc_ids: pa.Array, tokens: np.ndarray, ends: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padding = (0, -len(tokens) % sequence_length)
    input_ids = np.pad(tokens, padding)
    mask = np.pad(np.ones(len(tokens), bool), padding)
    sequence_idx, positions = np.divmod(ends - 1, sequence_length)
    doc_ends = pa.StructArray.from_arrays(
        [doc_ids, (positions + 1).astype(np.int32)], fields=DOCUMENT_END_TYPE
    )
    list_offsets = np.searchsorted(
        sequence_idx, np.arange(len(input_ids) // sequence_length + 1)
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(input_ids, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "documents": arrays.build_list_array(doc_ends, list_offsets),
        }
    )


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: WordEncoder,
    eos_id: int,
    sequence_length: int = 2048,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and write the tokens to a new directory in `doc_id` order.

    Returns the manifest: each shard's number, `file`, `sequences`, `tokens`, and global `start`
    token offset. Every task attempt writes to a unique file name and the manifest is written last,
    so orphaned files from a lost executor are never read.

    A null text is encoded as just `eos_id`. Null ids sort first, rows with the same id are ordered
    by text hash, and duplicate rows are all written. Empty input produces an empty manifest.
    Columns other than `doc_id` and `text` are ignored.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} already holds token files")
    filesystem.make_dir(spark, output_dir)
    uri = filesystem.to_arrow_uri(spark, output_dir)
    token_dtype = np.uint16 if max(encoder.highest_id, eos_id) < 2**16 else np.uint32

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for row_slice in arrays.iter_row_slices(texts, SLICE_BYTES):
                token_ids = encoder.encode(texts[row_slice])
                pa.default_memory_pool().release_unused()
                lengths = token_ids.value_lengths().to_numpy()
                tokens = token_ids.flatten().to_numpy().astype(token_dtype)
                tokens = np.insert(tokens, np.cumsum(lengths), eos_id)
                yield doc_ids[row_slice], tokens, np.cumsum(lengths + 1)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_batches = _pack_sequences(
            encode_batches(batches), sequence_length, token_dtype
        )
        if (first_batch := next(packed_batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        num_sequences = 0
        num_tokens = 0
        file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        fs, base_path = FileSystem.from_uri(uri)
        with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
            with pa.ipc.new_file(stream, first_batch.schema) as writer:
                for batch in chain([first_batch], packed_batches):
                    writer.write_batch(batch)
                    num_sequences += batch.num_rows
                    num_tokens += batch["attention_mask"].values.true_count
        manifest_entry = {
            "shard": shard_id,
            "file": file_name,
            "sequences": num_sequences,
            "tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])

    input_df = materialize_if_shuffled(
        docs.select(F.col("doc_id").cast("long"), "text")
    )
    if shards is None:
        total_bytes = input_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shards = max(
            math.ceil(total_bytes / SHARD_BYTES), spark.sparkContext.defaultParallelism
        )
    manifest = (
        input_df.repartitionByRange(shards, "doc_id", text_digest())
        .sortWithinPartitions("doc_id", text_digest())
        .select("doc_id", text_bytes())
        .mapInArrow(write_shard, MANIFEST_SCHEMA)
    )
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/manifest")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: `doc_id`, global `start` token offset, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, including the EOS token.
    """
    uri = filesystem.to_arrow_uri(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{uri}/{shard['file']}") as token_file:
                yield from _unpack_sequences(token_file.batches(), shard["start"])

    manifest = read_manifest(spark, input_dir).select("file", "start")
    manifest = manifest.repartition(max(manifest.count(), 1))
    return manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _unpack_sequences(
    batches: Iterable[pa.RecordBatch], start_offset: int
) -> Iterator[pa.RecordBatch]:
    """Split sequence batches into documents, carrying an incomplete document over to the next batch."""
    tokens = np.zeros(0, "<u4")
    for batch in batches:
        sequences = batch["input_ids"]
        doc_ends = batch["documents"]
        sequence_idx = pc.list_parent_indices(doc_ends).to_numpy()
        doc_ids, positions = doc_ends.flatten().flatten()
        ends = (
            len(tokens) + sequence_idx * sequences.type.list_size + positions.to_numpy()
        )
        offsets = np.concatenate([[0], ends])
        tokens = np.concatenate([tokens, sequences.flatten().to_numpy()])
        token_ids = arrays.build_binary_array(tokens, 4 * offsets).cast(pa.binary())
        columns = [doc_ids, start_offset + offsets[:-1], np.diff(offsets), token_ids]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
        tokens = tokens[offsets[-1] :]
        start_offset = start_offset + offsets[-1]
