"""Recursive chunking of documents into overlapping passages at natural text boundaries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Paragraph, line, sentence and word boundaries, from the most to the least preferred.
SEPARATORS = ("\n\n", "\n", ". ", " ")
# Flush buffered chunks once they reach this many characters, regardless of the input batch size.
MAX_BATCH_CHARS = 500_000


@dataclass(frozen=True)
class Packer:
    """Splits text on separators and merges the segments into chunks of up to `max_words` words.

    A chunk starts with the last `overlap` words of the previous one. Leading oversized segments
    are split on a finer separator; later ones stay whole unless `strict` is set.
    """

    max_words: int = 180
    overlap: int = 25
    strict: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.max_words:
            raise ValueError("The overlap must be shorter than a passage")

    def passages(
        self, text: str, separators: Sequence[str] = SEPARATORS
    ) -> Iterator[str]:
        if not separators:
            words = text.split()
            for start in range(0, len(words), self.max_words - self.overlap):
                yield " ".join(words[start : start + self.max_words])
            return

        segments = [
            segment for segment in map(str.strip, text.split(separators[0])) if segment
        ]
        sizes = [len(segment.split()) for segment in segments]
        first_fit = next(
            (i for i, size in enumerate(sizes) if size <= self.max_words), len(segments)
        )
        for segment in segments[:first_fit]:
            yield from self.passages(segment, separators[1:])
        for chunk, size in self._runs(segments[first_fit:], sizes[first_fit:]):
            if self.strict and size > self.max_words:
                yield from self.passages(chunk, separators[1:])
            else:
                yield chunk

    def _runs(self, segments: list[str], sizes: list[int]) -> Iterator[tuple[str, int]]:
        """Greedily merge one or more segments per chunk and yield (chunk, word count) pairs."""
        overlap_words: list[str] = []
        start = 0
        while start < len(segments):
            end = start + 1
            size = len(overlap_words) + sizes[start]
            while end < len(segments) and size + sizes[end] <= self.max_words:
                end, size = end + 1, size + sizes[end]
            chunk = " ".join(overlap_words + segments[start:end])
            yield chunk, size
            start = end
            overlap_words = chunk.split()[max(size - self.overlap, 0) :]


def iter_chunk_batches(texts: pa.Array, chunker: Packer) -> Iterator[pa.Array]:
    """Yield one list of chunks per text, in batches flushed at `MAX_BATCH_CHARS`."""
    buffer, buffered_chars = [], 0
    for position, text in enumerate(texts, start=1):
        buffer.append(list(chunker.passages(text.as_py() or "")))
        buffered_chars += sum(map(len, buffer[-1]))
        if buffered_chars >= MAX_BATCH_CHARS or position == len(texts):
            yield pa.array(buffer, pa.list_(pa.string()))
            buffer, buffered_chars = [], 0


def chunk_documents(documents: DataFrame, chunker: Packer = Packer()) -> DataFrame:
    """Explode (`source_doc`, `text`) rows into one row per chunk, indexed from 0 per document.

    Each chunk boundary depends on the previous one, which no built-in function can express,
    so the splitting step runs in a Python UDF over Arrow batches of documents.
    """

    @F.arrow_udf("array<string>")
    def split_into_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from iter_chunk_batches(texts, chunker)

    text = F.regexp_replace(F.regexp_replace("text", r"\r\n?", "\n"), " {2,}", " ")
    chunks = documents.select(
        "source_doc",
        F.posexplode(split_into_chunks(text)).alias("chunk_index", "chunk_text"),
    )
    chunk_id = F.concat("source_doc", F.lit("__chunk_"), "chunk_index")
    return chunks.select(chunk_id.alias("chunk_id"), "*")
