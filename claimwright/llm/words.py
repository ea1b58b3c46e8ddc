"""Vectorized word tokenization for batches of texts, without creating a Python object per word.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
Each byte can be classified independently, so texts are never decoded.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimwright.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    unpack_binary_array,
    expand_runs,
    mix64,
    lengths_to_offsets,
)

SPACE = ord(" ")
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
CASE_FOLD_TABLE = bytes(
    byte if byte in WORD_BYTES else SPACE for byte in range(256)
).lower()
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A batch of texts with its word boundaries stored as offset arrays.

    Word i is `folded[starts[i]:ends[i]]`, and text t contains words `bounds[t]:bounds[t + 1]`.
    `raw` holds the concatenated texts, each starting at its entry in `offsets` and followed by a
    space. `folded` is a lowercased copy with every non-word byte replaced by a space.
    """

    raw: np.ndarray
    folded: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        raw, offsets = unpack_with_separators(texts)
        folded = np.frombuffer(raw.tobytes().translate(CASE_FOLD_TABLE), np.uint8)
        boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(raw, folded, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_byte_ranges(self.folded, self.starts, self.ends)

    def to_arrow(self) -> pa.Array:
        word_bytes = self.folded.tobytes().translate(None, b" ")
        return build_binary_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        )


def unpack_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `unpack_binary_array`, but append a space to each text so words never span texts."""
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    return unpack_binary_array(pc.binary_join_element_wise(texts, empty, space))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte range, in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return uint64_windows[start] & LOW_BYTE_MASKS[np.minimum(end - start, 8)]

    hashes = mix64(read_chunks(starts, ends) + GOLDEN_GAMMA)
    long_ranges = np.flatnonzero(ends - starts > 8)
    range_ids, chunk_ids = expand_runs(
        (ends[long_ranges] - starts[long_ranges] - 1) // 8
    )
    range_ids = long_ranges[range_ids]
    tail_chunks = read_chunks(starts[range_ids] + 8 * (chunk_ids + 1), ends[range_ids])
    np.add.at(
        hashes,
        range_ids,
        mix64(tail_chunks + GOLDEN_GAMMA * (chunk_ids + 2).astype(np.uint64)),
    )
    return hashes
