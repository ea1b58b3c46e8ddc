"""Detect and remove benchmark contamination in a text corpus.

Each task builds an FM-index per shard of its documents and searches it for the benchmark's word
n-grams. Documents are never shuffled, and words are compared exactly, not by hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm.arrays import expand_runs, build_list_array, lengths_to_offsets
from claimwright.llm.documents import map_text_batches, text_bytes, with_struct_fields
from claimwright.llm.fm_index import FmIndex
from claimwright.llm.words import TokenizedTexts
from claimwright.operators.execution import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 * 1024 * 1024
BLOCK_BYTES = 4 * 1024 * 1024
# In an encoded shard, 0 is the end sentinel, 1 follows each document, and word ids start at 2.
SEPARATOR, FIRST_WORD = 1, 2

SPANS_SCHEMA = "array<struct<first_word: long, words: long, start: long, end: long>>"
CONTAMINATION_SCHEMA = (
    f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>, clean_text string"
)
CLEAN_TEXT_SCHEMA = "clean_text string, is_usable boolean"


@dataclass(frozen=True)
class BenchmarkIndex:
    """An inverted index from distinct word n-grams to the benchmark items that contain them.

    `windows` holds one n-gram per row, as 1-based indices into `vocabulary`, padded with zeros.
    """

    vocabulary: pa.Array
    windows: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> BenchmarkIndex:
        words = TokenizedTexts.of(items["text"].combine_chunks())
        encoded = words.to_arrow().dictionary_encode()
        item_indices, offsets = expand_runs(
            np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        )
        positions = (words.bounds[item_indices] + offsets)[:, None] + np.arange(
            ngram_size
        )
        ngrams = encoded.indices.to_numpy().take(positions, mode="clip") + 1
        ngrams[positions >= words.bounds[item_indices + 1, None]] = 0
        ngrams, inverse, counts = np.unique(ngrams, False, True, True, axis=0)
        item_ids = (
            items["item_id"].combine_chunks().take(item_indices[inverse.argsort()])
        )
        return cls(
            encoded.dictionary,
            ngrams,
            build_list_array(item_ids, lengths_to_offsets(counts)),
        )

    def search(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> list:
        """Return a shard's `CONTAMINATION_SCHEMA` columns, merged with earlier blocks' matches."""
        words = TokenizedTexts.of(texts)
        ngram_ids, match_starts = self._occurrences(words)
        doc_indices = np.searchsorted(words.bounds, match_starts, "right") - 1
        prior_spans = spans.flatten()
        prior_offsets = words.bounds[pc.list_parent_indices(spans).to_numpy()]
        ranges_by_doc = _merge_spans(
            words,
            np.concatenate(
                [
                    match_starts,
                    prior_offsets + prior_spans.field("first_word").to_numpy(),
                ]
            ),
            np.concatenate(
                [(self.windows[ngram_ids] > 0).sum(axis=1), prior_spans.field("words")]
            ),
        )
        spans = [[]] * len(texts)
        clean_texts = [None] * len(texts)
        for doc_index, ranges in ranges_by_doc.items():
            spans[doc_index], clean_texts[doc_index] = _remove_spans(
                words, doc_index, ranges
            )
        return [
            words.counts,
            spans,
            self._add_items(item_ids, doc_indices, ngram_ids),
            clean_texts,
        ]

    def remove(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> list:
        """Return a shard's `CLEAN_TEXT_SCHEMA` columns: cleaned text and its `is_clean` flag."""
        *_, clean_texts = self.search(texts, spans, item_ids)
        return [
            clean_texts,
            *self.is_clean(pa.array(clean_texts, pa.binary()).fill_null(b"")),
        ]

    def is_clean(self, texts: pa.Array) -> list[np.ndarray]:
        """Return whether each text has at least one word and contains no benchmark n-gram."""
        words = TokenizedTexts.of(texts)
        is_clean = words.counts > 0
        is_clean[words.owners[self._occurrences(words)[1]]] = False
        return [is_clean]

    def _occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram match as its row in `windows` and the index of its first word."""
        encoded = words.to_arrow().dictionary_encode()
        text = np.insert(
            encoded.indices.to_numpy() + FIRST_WORD, words.bounds[1:], SEPARATOR
        )
        index = FmIndex(np.append(text, np.int32(0)))
        vocab_ids = (
            pc.index_in(encoded.dictionary, self.vocabulary).fill_null(-1).to_numpy()
        )
        symbols = np.concatenate([[0], np.full(len(self.vocabulary), -1)]).astype(
            np.int32
        )
        symbols[vocab_ids[vocab_ids >= 0] + 1] = (
            np.flatnonzero(vocab_ids >= 0) + FIRST_WORD
        )
        patterns = symbols[self.windows]
        candidate_ids = np.flatnonzero((patterns >= 0).all(axis=1))
        match_indices, positions = index.find(patterns[candidate_ids])
        separators_before = np.searchsorted(
            np.flatnonzero(text == SEPARATOR), positions
        )
        return candidate_ids[match_indices], positions - separators_before

    def _add_items(
        self, item_ids: pa.Array, doc_indices: np.ndarray, ngram_ids: np.ndarray
    ) -> list:
        doc_indices, ngram_ids = np.divmod(
            np.unique(doc_indices << 32 | ngram_ids), 1 << 32
        )
        matched_items = self.item_ids.take(ngram_ids)
        rows = doc_indices[pc.list_parent_indices(matched_items).to_numpy()]
        pairs = pa.table({"row": rows, "item_id": matched_items.flatten()}).drop_null()
        items_by_row = pairs.group_by("row", use_threads=False).aggregate(
            [("item_id", "distinct")]
        )
        item_ids = item_ids.to_pylist()
        for hit in items_by_row.to_pylist():
            item_ids[hit["row"]] = sorted(
                {*item_ids[hit["row"]], *hit["item_id_distinct"]}
            )
        return item_ids


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> dict[int, list[tuple[int, int]]]:
    """Merge overlapping or adjacent word ranges within each document, keyed by document index."""
    order = starts.argsort()
    starts, max_ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    merged = {}
    for doc_index, start, end in zip(
        doc_indices[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    ):
        merged.setdefault(doc_index, []).append((start, end))
    return merged


def _remove_spans(
    words: TokenizedTexts, doc_index: int, ranges: list[tuple[int, int]]
) -> tuple[list[tuple], str]:
    """Return a document's spans with character offsets, and its text with those spans removed."""
    byte_offsets = [
        offset
        for start, end in ranges
        for offset in (words.starts[start], words.ends[end - 1])
    ]
    byte_offsets = [
        words.offsets[doc_index],
        *byte_offsets,
        words.offsets[doc_index + 1] - 1,
    ]
    parts = [
        words.raw[a:b].tobytes().decode(errors="replace")
        for a, b in zip(byte_offsets, byte_offsets[1:])
    ]
    char_offsets = np.cumsum([len(part) for part in parts])
    spans = [
        (start - words.bounds[doc_index], end - start, char_start, char_end)
        for (start, end), char_start, char_end in zip(
            ranges, char_offsets[::2], char_offsets[1::2]
        )
    ]
    return spans, "".join(parts[::2])


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate benchmark items and hash-partition them into blocks of about `block_bytes`."""
    item_id = F.col("item_id").cast("string")
    items = benchmark.select(item_id, text_bytes().alias("text")).distinct()
    total_bytes = items.agg(
        F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(0)))
    ).first()[0]
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.where(block_id == i) for i in range(num_blocks)]


def _apply_text_udf(
    docs: DataFrame, batch_fn: Callable, return_schema: str, *inputs: Column | str
) -> DataFrame:
    return with_struct_fields(
        docs,
        map_text_batches(batch_fn, return_schema, *inputs, slice_bytes=SHARD_BYTES),
    )


def _search_benchmark_blocks(
    docs: DataFrame, blocks: list[DataFrame], ngram_size: int
) -> tuple[DataFrame, list[Column]]:
    """Run one materialized search per block; return the result and its span and item id columns."""
    match_cols = [F.array().cast(SPANS_SCHEMA), F.array().cast("array<string>")]
    for block in blocks:
        search = BenchmarkIndex.of(block.toArrow(), ngram_size).search
        docs = materialize(
            _apply_text_udf(docs, search, CONTAMINATION_SCHEMA, "text", *match_cols)
        )
        match_cols = [F.col("spans"), F.col("item_ids")]
    return docs, match_cols


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every word covered by a match of `ngram_size` consecutive words from a benchmark item.

    `benchmark` has `item_id` and `text`. A shorter item counts as a single n-gram, and an item
    with null text or no words is ignored. Adds these columns, replacing any of the same name:

    - `n_words` and `n_hit`: the total and flagged word counts;
    - `spans`: the runs of flagged words, as a word range (`first_word`, `words`) and a half-open
      character range (`start`, `end`), with 0-based offsets;
    - `item_ids`: the distinct ids of the matched items, sorted as strings. An item with a null id
      flags words but is not listed;
    - `clean_text`: the text with its spans removed, or null if it has no spans.

    Each row is searched in full and independently, regardless of its id. Null text has no words.
    Only about `block_bytes` of the benchmark are broadcast at a time; a larger benchmark needs
    one pass over the corpus per block and gives the same result.
    """
    *prior_blocks, last_block = _blocks(benchmark, block_bytes)
    docs, match_cols = _search_benchmark_blocks(docs, prior_blocks, ngram_size)
    docs = _apply_text_udf(
        docs,
        BenchmarkIndex.of(last_block.toArrow(), ngram_size).search,
        CONTAMINATION_SCHEMA,
        "text",
        *match_cols,
    )
    return docs.withColumn(
        "n_hit", F.aggregate("spans.words", F.lit(0).cast("long"), _add_word_count)
    )


def _add_word_count(total: Column, words: Column) -> Column:
    return total + words


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    length: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove spans that match the benchmark from each text, preserving other rows and columns.

    A modified document is dropped if it has no words left, or if the removal creates a new n-gram
    match. If `length` names an existing column, it is updated to each modified text's new length.
    """
    *prior_blocks, last_block = _blocks(benchmark, block_bytes)
    searched_df, match_cols = _search_benchmark_blocks(
        docs.select("text", F.struct("*").alias("row")), prior_blocks, ngram_size
    )
    should_keep = F.col("clean_text").isNull() | F.col("is_usable")
    # Remove and validate in one UDF, since two chained UDFs would hold two Python workers per task.
    remove = BenchmarkIndex.of(last_block.toArrow(), ngram_size).remove
    clean_df = _apply_text_udf(
        searched_df, remove, CLEAN_TEXT_SCHEMA, "text", *match_cols
    ).where(should_keep)
    for block in prior_blocks:
        is_clean = BenchmarkIndex.of(block.toArrow(), ngram_size).is_clean
        clean_df = materialize(clean_df.select("row", "clean_text"))
        clean_df = _apply_text_udf(
            clean_df, is_clean, "is_usable boolean", "clean_text"
        ).where(should_keep)
    row = F.col("row").withField("text", F.coalesce("clean_text", "row.text"))
    if length in docs.columns:
        new_length = F.length("clean_text").cast(docs.schema[length].dataType)
        row = row.withField(length, F.coalesce(new_length, F.col("row")[length]))
    return clean_df.select(row.alias("row")).select("row.*")
