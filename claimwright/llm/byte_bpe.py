"""Byte-level BPE tokenizer that loads a token rank file and produces the same ids as tiktoken.

The distinct pieces in a batch are bucketed by length into padded matrices. In each iteration, every
row merges its leftmost lowest-rank pair, looked up in a hash table. The matrix is then compacted
by dropping one column and all finished rows.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright.llm import arrays
from claimwright.llm.documents import map_text_batches, with_struct_fields

# Pre-tokenize into separately encoded pieces: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
SLICE_BYTES = 2 * 1024 * 1024
# Sentinel for row padding and for the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max


class MergeTable:
    """Linear-probing hash table that maps a token pair to the rank of its merged token."""

    def __init__(self, merges: Mapping[tuple[int, int], int]) -> None:
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._ranks = np.full(2**self._bits, NO_TOKEN, np.int32)
        keys, slots = self._hash(*np.array(list(merges), np.int32).reshape(-1, 2).T)
        ranks = np.array(list(merges.values()), np.int32)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = self._next(slots[~inserted])

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (
            keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> (64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hash(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)


class ByteBpe:
    """BPE tokenizer that uses ranks as token ids. The vocabulary must cover all 256 bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._ranks, self._pattern = dict(ranks), pattern
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(
            {
                (ranks[token[:split]], ranks[token[split:]]): rank
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            }
        )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a binary array of UTF-8 texts to token ids. Invalid bytes become U+FFFD."""
        pretokenize = regex.compile(self._pattern).findall
        pieces = [
            pretokenize(text.decode(errors="replace"), concurrent=False)
            for text in texts.tolist()
        ]
        pieces = pa.array(pieces, pa.list_(pa.binary()))
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return arrays.concat_lists(ids, pieces.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists to bytes. Null lists are treated as empty; unknown ids raise ValueError."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        data, offsets = arrays.unpack_binary_array(tokens)
        bounds = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return arrays.build_binary_array(data, offsets[bounds]).cast(pa.binary())

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece into a buffer with one slot per byte, then drop the unused slots."""
        data, offsets = arrays.unpack_binary_array(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[data]
        ids = np.full(len(data), NO_TOKEN, np.int32)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids < 0, np.searchsorted(BUCKET_WIDTHS, lengths), -1)
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            is_used = np.arange(width) < lengths[piece_indices, None]
            positions = (starts[piece_indices, None] + np.arange(width))[is_used]
            matrix = np.full(is_used.shape, NO_TOKEN, np.int32)
            matrix[is_used] = byte_ids[positions]
            ids[positions] = self._merge_rows(matrix)[is_used]
        for piece_idx in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_idx].as_py())
            ids[starts[piece_idx] : starts[piece_idx] + len(merged)] = merged
        is_token = ids != NO_TOKEN
        return arrays.build_list_array(
            ids[is_token], arrays.lengths_to_offsets(is_token)[offsets]
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. A padding column on each side avoids bounds checks."""
        result = np.full_like(matrix, NO_TOKEN)
        source_rows = np.arange(len(matrix))
        ids = np.pad(matrix, [(0, 0), (1, 1)], constant_values=NO_TOKEN)
        ranks = np.full_like(ids, NO_TOKEN)
        ranks[:, 1:-2] = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            is_active = merged != NO_TOKEN
            result[source_rows[~is_active], : ids.shape[1] - 2] = ids[~is_active, 1:-1]
            keep_mask = is_active[:, None] & (
                np.arange(ids.shape[1]) != merge_pos[:, None] + 1
            )
            source_rows = source_rows[is_active]
            merge_pos = merge_pos[is_active]
            merged = merged[is_active]
            rows = np.arange(len(merge_pos))
            shape = (len(merge_pos), ids.shape[1] - 1)
            ids = ids[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._pairs.ranks(merged, ids[rows, merge_pos + 1])
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece using a min-heap, avoiding the quadratic cost of `_merge_rows`."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {start + 1: start for start in range(len(piece))}
        heap = []

        def push_candidate(start: int | None, middle: int, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(
                    heap, (self._ranks[piece[start:end]], start, middle, end)
                )

        for start in range(len(piece) - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), start, end)
                push_candidate(start, end, end_by_start.get(end))
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Add each full text's token `ids` and, optionally, the round-tripped bytes as `decoded`.

    Special tokens are treated as plain text. Rows are encoded independently, regardless of id, and
    null text is treated as empty. Other columns pass through unless a new column overwrites them.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded binary" if with_decoded else "ids array<int>"
    return with_struct_fields(
        docs, map_text_batches(encode_batch, schema, slice_bytes=SLICE_BYTES)
    )


def decode_ids(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode a column of token id arrays to bytes using `ByteBpe.decode`."""

    def decode(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    return F.arrow_udf(decode, "binary")(ids)
