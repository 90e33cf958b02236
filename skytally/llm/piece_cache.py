"""A fixed-size cache mapping short text pieces to token ids, with batched reads and writes."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skytally.llm.ragged import RaggedArray, lengths_to_offsets
from skytally.llm.words import murmur_fmix64

# Each slot is one CPU cache line: the piece's padded bytes and byte length, then its token ids.
_KEY_BYTES, _MAX_IDS = 24, 9
_SLOT_DTYPE = np.dtype(
    [("key", "u8", _KEY_BYTES // 8), ("count", "i4"), ("ids", "<u4", _MAX_IDS)]
)


class PieceCache:
    """A direct-mapped cache: each piece hashes to one slot and evicts any entry already there."""

    def __init__(self, n_slots: int) -> None:
        self._slots = np.zeros(n_slots, _SLOT_DTYPE)

    def get(self, pieces: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each piece's token ids (empty on a cache miss) and the indices of the misses."""
        keys, slot_indices, fits_key = self._locate(pieces)
        slots = self._slots.take(slot_indices)
        is_hit = fits_key & (slots["key"] == keys).all(axis=1)
        counts = slots["count"] * is_hit
        return RaggedArray(
            slots["ids"][_used_ids_mask(counts)], lengths_to_offsets(counts)
        ), np.flatnonzero(~is_hit)

    def put(self, pieces: pa.Array, ids: RaggedArray) -> None:
        """Cache the pieces whose bytes and token ids fit in a slot."""
        keys, slot_indices, fits_key = self._locate(pieces)
        is_cacheable = fits_key & (ids.lengths <= _MAX_IDS)
        slots = np.zeros(is_cacheable.sum(), _SLOT_DTYPE)
        slots["key"], slots["count"] = keys[is_cacheable], ids.lengths[is_cacheable]
        slots["ids"][_used_ids_mask(slots["count"])] = ids.take(is_cacheable).values
        self._slots.put(slot_indices[is_cacheable], slots)

    def _locate(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's key, slot index, and whether it is short enough for a unique key."""
        piece_bytes = RaggedArray.from_bytes(pieces)
        padded = np.pad(piece_bytes.values, (0, _KEY_BYTES))
        lengths = piece_bytes.lengths
        keys = sliding_window_view(padded, _KEY_BYTES)[piece_bytes.offsets[:-1]]
        keys *= np.arange(_KEY_BYTES) < lengths[:, None]
        keys[:, -1] = lengths.astype(np.uint8)
        keys = keys.view(np.uint64)
        slot_indices = murmur_fmix64(
            murmur_fmix64(murmur_fmix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]
        ) % len(self._slots)
        return keys, slot_indices.astype(np.int64), lengths < _KEY_BYTES


def _used_ids_mask(counts: np.ndarray) -> np.ndarray:
    return np.arange(_MAX_IDS) < counts[:, None]
