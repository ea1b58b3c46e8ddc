"""Binary fuse filters (Graf and Lemire, 2022) for approximate membership in static digest sets.

A filter uses about nine bits per digest, with no false negatives and a 1/256 false positive rate.
"""

from __future__ import annotations

import itertools
import math
import struct
from typing import NamedTuple

import numpy as np

from claimwright.llm.arrays import mix64

HEADER_FORMAT = "<QQ"


class FuseFilter(NamedTuple):
    """A filter mapping each digest to slots in three adjacent segments that XOR to its fingerprint."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, digests: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit digests. The result is independent of input order."""
        digests = np.unique(digests)
        log_size = math.log(max(len(digests), 2))
        # Segment length and capacity follow the paper's formulas for three slots per key.
        segment_length = min(2 ** int(log_size / math.log(3.33) + 2.25), 2**18)
        capacity = len(digests) * max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        num_segments = max(math.ceil(capacity / segment_length), 3)
        for seed in itertools.count():
            candidate = cls(
                seed, segment_length, np.zeros(num_segments * segment_length, np.uint8)
            )
            if candidate._fill(digests):
                return candidate
            num_segments += 1

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        slots = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
        return cls(*struct.unpack_from(HEADER_FORMAT, data), slots)

    def to_bytes(self) -> bytes:
        return (
            struct.pack(HEADER_FORMAT, self.seed, self.segment_length)
            + self.slots.tobytes()
        )

    def may_contain(self, digests: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = self._hash(digests)
        return np.bitwise_xor.reduce(self.slots[slot_indices]) == fingerprints

    def _hash(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the digests' slot indices, with shape (3, n), and their fingerprints."""
        first_hash = mix64(digests.view(np.uint64) + np.uint64(self.seed))
        second_hash = mix64(first_hash)
        segment = (first_hash >> 32) * (
            len(self.slots) // self.segment_length - 2
        ) >> 32
        slot_indices = [
            (segment + i) * self.segment_length
            + (second_hash >> 20 * i) % self.segment_length
            for i in range(3)
        ]
        return np.array(slot_indices, np.int64), first_hash.astype(np.uint8)

    def _fill(self, digests: np.ndarray) -> bool:
        """Peel singleton slots in rounds, assign them in reverse, and return True on success."""
        slot_indices, fingerprints = self._hash(digests)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        # For a singleton slot, the sum of key indices is the index of its only key.
        key_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(key_sums, slot_indices.ravel(), np.tile(np.arange(len(digests)), 3))
        peel_rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            keys, first_indices = np.unique(
                key_sums[singleton_slots], return_index=True
            )
            peel_rounds.append((keys, singleton_slots[first_indices]))
            affected_slots = slot_indices[:, keys].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_sums, affected_slots, np.tile(keys, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        for keys, assigned_slots in reversed(peel_rounds):
            other_slots_xor = np.bitwise_xor.reduce(self.slots[slot_indices[:, keys]])
            self.slots[assigned_slots] = fingerprints[keys] ^ other_slots_xor
        return not key_counts.any()
