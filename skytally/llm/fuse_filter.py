"""Binary fuse filters (Graf and Lemire, 2022): static sets using just over one byte per key.

Each key hashes to three slots in adjacent segments of an array. The slots are assigned so that
their XOR equals the key's 8-bit fingerprint, giving a false positive rate of 1 in 256.
"""

from __future__ import annotations

import itertools
import math
import struct
from dataclasses import dataclass

import numpy as np

from skytally.llm.words import murmur_fmix64

_HEADER = struct.Struct("<II")


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter for 64-bit integers, with no false negatives."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter for `keys`, retrying with successive seeds until peeling succeeds."""
        keys = np.unique(keys)
        # Sizing parameters from the paper for 3-wise filters.
        log_size = math.log(max(len(keys), 2))
        segment_length = min(1 << int(log_size / math.log(3.33) + 2.25), 1 << 18)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        n_segments = max(3, math.ceil(len(keys) * slots_per_key / segment_length))
        for seed in itertools.count():
            # Each retry adds a segment, so the loop ends even at sizes where peeling often fails.
            fuse = cls(
                seed,
                segment_length,
                np.zeros((n_segments + seed) * segment_length, np.uint8),
            )
            slot_indices, fingerprints = fuse._locate(keys)
            layers = _peel(slot_indices, len(fuse.slots))
            if sum(len(key_indices) for key_indices, _ in layers) == len(keys):
                for key_indices, free_slots in reversed(layers):
                    fuse.slots[free_slots] = fingerprints[key_indices] ^ fuse._read(
                        slot_indices[:, key_indices]
                    )
                return fuse

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        return cls(
            *_HEADER.unpack_from(data), np.frombuffer(data, np.uint8)[_HEADER.size :]
        )

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.seed, self.segment_length) + self.slots.tobytes()

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_indices, fingerprints = self._locate(keys)
        return self._read(slot_indices) == fingerprints

    def _read(self, slot_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.slots[slot_indices])

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' slot indices, with shape (3, len(keys)), and their fingerprints."""
        length = self.segment_length
        hashes = murmur_fmix64(keys.view(np.uint64) + self.seed)
        first = hashes % (len(self.slots) - 2 * length)
        hashes = murmur_fmix64(hashes)
        second = (first + length) ^ (hashes & length - 1)
        third = (first + 2 * length) ^ (hashes >> 18 & length - 1)
        return np.stack([first, second, third]).astype(np.int64), (hashes >> 56).astype(
            np.uint8
        )


def _peel(
    slot_indices: np.ndarray, n_slots: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton slots, returning (key indices, slots) for each layer."""
    key_counts = np.bincount(slot_indices.ravel(), minlength=n_slots)
    key_index_sums = np.zeros(n_slots, np.int64)
    np.add.at(
        key_index_sums,
        slot_indices.ravel(),
        np.tile(np.arange(slot_indices.shape[1]), 3),
    )
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        affected_slots = slot_indices[:, key_indices].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(key_indices, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
