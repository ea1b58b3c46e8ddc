"""A word-level FM-index of one shard (Ferragina and Manzini, 2000) with batched pattern search."""

from __future__ import annotations

import numpy as np

from claimwright.llm.arrays import expand_runs

SAMPLE_INTERVAL = 16
# With at most this many bits per position, two ranks and a position fit in one int64 sort key.
PACKED_BITS = 21


class BitVector:
    """A packed bit vector with constant-time rank queries (the count of ones before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._blocks = packed.view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        prefix_masks = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & prefix_masks
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix of Claude and Navarro, 2012).

    Each level stably partitions the symbols by one bit, zeros first, starting from the least
    significant bit, so the leaves are sorted. Traversing from a position to its leaf therefore gives
    the number of smaller symbols plus the symbol's own rank, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping of each position for `symbols`, defaulting to the stored symbols."""
        for bit, level in enumerate(self._levels):
            is_one = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ones_before = level.rank(positions)
            positions = np.where(
                is_one, level.zeros + ones_before, positions - ones_before
            )
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Every symbol must be less than `len(text)`, and the text must end with a unique 0 sentinel.
    """
    suffix_array = np.empty(len(text), np.int64)
    ranks = text.astype(np.int64)
    slots = suffixes = np.arange(len(text))
    prefix_length = 1
    while len(slots):
        keys = ranks[suffixes] * len(text) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        keys, suffixes = _sort_by_key(
            keys, suffixes, can_pack=len(text) <= 1 << PACKED_BITS
        )
        suffix_array[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots[tied]
        suffixes = suffixes[tied]
        prefix_length = 2 * prefix_length
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, can_pack: bool
) -> tuple[np.ndarray, np.ndarray]:
    if not can_pack:
        order = keys.argsort()
        return keys[order], values[order]
    # Sorting packed integers is three times as fast as argsort.
    packed = np.sort(keys << PACKED_BITS | values)
    return packed >> PACKED_BITS, packed & ((1 << PACKED_BITS) - 1)


class FmIndex:
    """A text's Burrows-Wheeler transform and its suffix array, sampled every `SAMPLE_INTERVAL`.

    The text must meet the preconditions of `build_suffix_array`.
    """

    def __init__(self, text: np.ndarray) -> None:
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match, using backward search.

        Each row of `patterns` holds symbols from the text, right-padded with zeros.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), self._size)
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((symbols > 0) & (low < high))
            low[active] = self._transform.descend(low[active], symbols[active])
            high[active] = self._transform.descend(high[active], symbols[active])
        pattern_indices, offsets = expand_runs(high - low)
        return pattern_indices, self._locate(low[pattern_indices] + offsets)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_INTERVAL):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
        return positions
