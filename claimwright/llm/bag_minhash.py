"""Word shingle bags (multisets) and their BagMinHash signatures (Ertl, 2018).

The probability that two signatures match in a given component equals the weighted Jaccard
similarity: the sum of the per-shingle minimum counts divided by the sum of the maximum counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimwright.llm.arrays import GOLDEN_GAMMA, expand_runs, mix64, lengths_to_offsets
from claimwright.llm.words import TokenizedTexts, hash_byte_ranges

LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# When few processes remain active, each samples several points per step, up to these limits.
POINTS_PER_STEP, POINTS_PER_PROCESS = 32_768, 128


class ShingleBags(NamedTuple):
    """Sorted shingle hashes, including duplicates. Bag b is `shingles[bounds[b]:bounds[b + 1]]`."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Shingle each text. A short text yields one shingle; one with no words is hashed as bytes."""
        words = TokenizedTexts.of(texts)
        pad_offsets = shingle_size * np.arange(len(texts))
        padded = np.zeros(len(words.starts) + shingle_size * len(texts), np.uint64)
        padded[np.arange(len(words.starts)) + np.repeat(pad_offsets, words.counts)] = (
            words.hashes()
        )
        text_starts = words.bounds[:-1] + pad_offsets
        wordless_idx = np.flatnonzero(words.counts == 0)
        spans = words.offsets[wordless_idx], words.offsets[wordless_idx + 1]
        padded[text_starts[wordless_idx]] = hash_byte_ranges(words.raw, *spans)

        rolling_hash = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            rolling_hash *= GOLDEN_GAMMA
            rolling_hash += padded[shift : shift + len(rolling_hash)]
        sizes = np.maximum(words.counts - shingle_size + 1, 1)
        bag_ids, positions = expand_runs(sizes)
        shingles = mix64(rolling_hash[text_starts[bag_ids] + positions])
        bounds = lengths_to_offsets(sizes)
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            shingles[start:end].sort()
        return cls(shingles, bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each distinct shingle in each bag."""
        is_run_start = np.concatenate(
            [[True], self.shingles[1:] != self.shingles[:-1], [True]]
        )
        is_run_start[self.bounds] = True
        run_bounds = np.flatnonzero(is_run_start)
        return run_bounds[:-1], np.diff(run_bounds)

    def tokens(self) -> np.ndarray:
        """Return a distinct token per shingle occurrence, so bags can be intersected as sets."""
        occurrence_idx = expand_runs(self._runs()[1])[1]
        return (self.shingles + occurrence_idx.astype(np.uint64) * GOLDEN_GAMMA).view(
            np.int64
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per bag. Identical bags have identical fingerprints."""
        hashes = (self.shingles, mix64(self.shingles))
        return np.column_stack(
            [np.add.reduceat(part, self.bounds[:-1]) for part in hashes]
        )

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute a signature of `num_hashes` 32-bit components for each bag.

        The weight levels 1, 2, 3, ... are split into the ranges (0, 1], (1, 2], (2, 4], (4, 8] and
        so on. A shingle has one Poisson process for each range its count reaches, with a rate equal
        to the range's width. Random bits route each point down the range's binary tree to a level,
        and the point is accepted if the shingle's count is at least that level. Each component keeps
        its earliest point, and a process stops once its time exceeds that of all its bag's components.
        """
        run_starts, counts = self._runs()
        run_ids, depths = expand_runs(np.frexp(counts - 1)[1] + 1)
        lower_bounds = (1 << depths) >> 1
        processes = _PoissonProcesses(
            owners=np.repeat(np.arange(len(self.sizes)), self.sizes)[
                run_starts[run_ids]
            ],
            states=mix64(self.shingles[run_starts[run_ids]] + depths.astype(np.uint64)),
            widths=np.maximum(lower_bounds, 1).astype(np.uint64),
            levels=(counts[run_ids] - lower_bounds).astype(np.uint64),
            times=np.zeros(len(run_ids)),
        )
        min_points = np.full(
            (len(self.sizes), num_hashes), np.iinfo(np.uint64).max, np.uint64
        )
        while len(processes.owners):
            processes = processes.advance(min_points)
        return min_points & LOW_32_BITS_MASK


class _PoissonProcesses(NamedTuple):
    """Active Poisson processes. Each spans `widths` weight levels and accepts the first `levels`."""

    owners: np.ndarray
    states: np.ndarray
    widths: np.ndarray
    levels: np.ndarray
    times: np.ndarray

    def advance(self, min_points: np.ndarray) -> _PoissonProcesses:
        """Sample the next points, update `min_points` in place and return the processes still active.

        A point packs its time into the high 32 bits and an id into the low 32 bits. Only ids are
        compared between bags, so signatures match across machines that round logarithms differently.
        """
        num_hashes = min_points.shape[1]
        num_steps = min(max(POINTS_PER_STEP // len(self.owners), 1), POINTS_PER_PROCESS)
        states = (
            self.states
            + GOLDEN_GAMMA * np.arange(1, num_steps + 1, dtype=np.uint64)[:, None]
        )
        time_hash = mix64(states)
        slot_hash = mix64(time_hash)
        times = -np.log(((time_hash >> 32) + 0.5) / 2**32) / self.widths
        times[0] += self.times
        for step in range(1, num_steps):
            times[step] += times[step - 1]
        packed_times = times.astype(np.float32).view(np.uint32).astype(np.uint64) << 32
        points = packed_times | (slot_hash & LOW_32_BITS_MASK)
        points[(time_hash & (self.widths - 1)) >= self.levels] = np.iinfo(np.uint64).max
        slots = self.owners * num_hashes + ((slot_hash >> 32) * num_hashes >> 32).view(
            np.int64
        )
        np.minimum.at(min_points.ravel(), slots.ravel(), points.ravel())
        active_idx = np.flatnonzero(
            packed_times[-1] <= min_points.max(axis=1)[self.owners]
        )
        advanced = self._replace(states=states[-1], times=times[-1])
        return _PoissonProcesses(*(field[active_idx] for field in advanced))


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit LSH bucket key."""
    keys = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA,
        (len(signatures), 1),
    )
    for components in np.hsplit(signatures, signatures.shape[1] // num_bands):
        keys = mix64(keys + components)
    return keys.view(np.int64)
