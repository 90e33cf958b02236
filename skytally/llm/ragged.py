"""Ragged arrays: variable-length lists stored in one flat array for vectorized batch processing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class RaggedArray(NamedTuple):
    """Variable-length lists, where list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @classmethod
    def from_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Build one byte list per element of a string or binary array, which must have no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def lists(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:stop] for start, stop in zip(bounds, bounds[1:])]

    def where(self, value_mask: np.ndarray) -> RaggedArray:
        """Filter the values within each list by a boolean mask."""
        return RaggedArray(
            self.values[value_mask], lengths_to_offsets(value_mask)[self.offsets]
        )

    def take(self, list_mask: np.ndarray) -> RaggedArray:
        """Select whole lists by a boolean mask."""
        values = self.values[np.repeat(list_mask, self.lengths)]
        return RaggedArray(values, lengths_to_offsets(self.lengths[list_mask]))

    def distinct(self) -> RaggedArray:
        """Return a copy with each list sorted in ascending order and deduplicated."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_array.lists():
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_array.values[1:] != sorted_array.values[:-1]
        is_first[self.offsets] = True
        return sorted_array.where(is_first[:-1])

    def substitute(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value `v` with all values of list `v` in `lookup`."""
        lengths = lookup.lengths[self.values]
        values = lookup.values[ranges(lookup.offsets[self.values], lengths)]
        return RaggedArray(values, lengths_to_offsets(lengths)[self.offsets])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.append(self.offsets, other.offsets[1:] + len(self.values))
        return RaggedArray(np.append(self.values, other.values), offsets)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Return an Arrow binary array holding the raw bytes of each list."""
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each list's start offset, then the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
