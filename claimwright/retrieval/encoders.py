"""Text encoders that add an L2-normalized `embedding`. Use the same one for passages and queries."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.errors import DataQualityError, MissingInputError
from claimwright.functions.text import words
from claimwright.sources import filesystem

EMBEDDING_DIM = 384
MODEL_FILES = ("model.onnx", "tokenizer.json")
# Per-file size limit, because the sentence model is broadcast to the executors.
MAX_MODEL_BYTES = 1024**3


class Encoder(Protocol):
    dimensions: int

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        """Add a unit-length `embedding` column, or a zero vector for text with no tokens."""


@dataclass(frozen=True)
class HashingEncoder:
    """Encodes word counts with feature hashing. Requires no model weights or Python UDFs.

    Each word also gets a random sign, so collisions cancel on average and cosines stay unbiased
    (Weinberger et al., 2009).
    """

    dimensions: int = EMBEDDING_DIM

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        dim = self.dimensions
        hashing_tf = HashingTF(
            inputCol="_words", outputCol="_hashed", numFeatures=2 * dim
        )
        pos = F.slice("_hashed", 1, dim)
        neg = F.slice("_hashed", dim + 1, dim)
        # Fall back to the positive counts if the signed counts all cancel out.
        signed = F.when(pos == neg, pos).otherwise(
            F.zip_with(pos, neg, lambda a, b: a - b)
        )
        l2_norm = F.sqrt(F.aggregate("_signed", F.lit(0.0), lambda acc, x: acc + x * x))
        # Keep the norm outside the lambda, where it would be recomputed for every element.
        norms = F.array_repeat(F.greatest(l2_norm, F.lit(1.0)), dim)
        normalized = F.zip_with(
            "_signed", norms, lambda x, norm: (x / norm).cast("float")
        )
        return (
            hashing_tf.transform(
                df.withColumn("_words", words(F.coalesce(column, F.lit(""))))
            )
            .withColumn("_hashed", vector_to_array(F.col("_hashed")))
            .withColumn("_signed", signed)
            .select(*df.columns, normalized.alias("embedding"))
        )


@dataclass(frozen=True)
class SentenceEncoder:
    """A pretrained transformer, from a folder that holds `model.onnx` and `tokenizer.json`.

    A text is the mean of its token vectors. Longer texts are read in windows of `max_tokens`, so
    that all of a passage counts. Executors need the `onnxruntime` and `tokenizers` packages.
    """

    model_dir: str
    dimensions: int = EMBEDDING_DIM
    max_tokens: int = 256
    batch_windows: int = 32

    def embed(self, df: DataFrame, column: str) -> DataFrame:
        spark = df.sparkSession
        paths = [f"{self.model_dir}/{name}" for name in MODEL_FILES]
        for path in paths:
            if not filesystem.exists(spark, path):
                raise MissingInputError(f"The sentence model lacks {path}")
        files = [spark.read.format("binaryFile").load(path) for path in paths]
        if any(
            file.select("length").first().length > MAX_MODEL_BYTES for file in files
        ):
            raise DataQualityError(
                f"The model in {self.model_dir} is too large to broadcast"
            )
        broadcast_files = spark.sparkContext.broadcast(
            [bytes(file.first().content) for file in files]
        )

        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model, tokenizer = self._open(*broadcast_files.value)
            for texts in batches:
                embeddings = self._encode(
                    model, tokenizer, texts.fill_null("").to_pylist()
                )
                yield pa.array(list(embeddings), pa.list_(pa.float32()))

        return df.withColumn("embedding", encode(column))

    def _open(self, model_bytes: bytes, tokenizer_bytes: bytes):
        import onnxruntime
        import tokenizers

        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return onnxruntime.InferenceSession(model_bytes, options), tokenizer

    def _windows(self, tokenizer, text: str) -> list[list[int]]:
        tokens = tokenizer.encode(text, add_special_tokens=False)
        if not tokens.ids:
            return []
        tokens.truncate(self.max_tokens - tokenizer.num_special_tokens_to_add(False))
        return [
            tokenizer.post_process(window).ids
            for window in [tokens, *tokens.overflowing]
        ]

    def _encode(self, model, tokenizer, texts: list[str]) -> np.ndarray:
        windows = [
            (row, ids)
            for row, text in enumerate(texts)
            for ids in self._windows(tokenizer, text)
        ]
        # Sort windows by length to minimize padding within each batch.
        windows.sort(key=lambda window: len(window[1]))
        sums = np.zeros((len(texts), self.dimensions))
        for offset in range(0, len(windows), self.batch_windows):
            row_indices, ids = zip(*windows[offset : offset + self.batch_windows])
            np.add.at(sums, list(row_indices), _sum_token_embeddings(model, ids))
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return (sums / np.where(norms > 0, norms, 1)).astype(np.float32)


def _sum_token_embeddings(model, windows) -> np.ndarray:
    """Run inference and sum each window's token embeddings, excluding padding."""
    lengths = np.array([len(ids) for ids in windows])
    mask = np.arange(lengths.max()) < lengths[:, None]
    input_ids = np.zeros(mask.shape, np.int64)
    input_ids[mask] = np.concatenate(windows)
    inputs = {
        "input_ids": input_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(input_ids),
    }
    embeddings = model.run(
        None, {arg.name: inputs[arg.name] for arg in model.get_inputs()}
    )[0]
    return (embeddings * mask[:, :, None]).sum(axis=1, dtype=np.float64)
