"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum:

    minimum   4 bytes, little-endian
    width     1 byte: bit width of the delta at the configured percentile
    count     1 byte: number of exceptions (deltas that do not fit in `width` bits)
    extra     1 byte: bytes needed for the high bits of the largest exception
    planes    `width` * 16 bytes: bit planes; plane b holds bit b of every delta
    places    `count` bytes: positions of the exceptions within the block
    patches   `extra` * `count` bytes: exception bits above `width`, least significant byte first

Encoding and decoding are vectorized across blocks. Each block occupies one row of a padded matrix,
and a mask derived from its header selects the bytes in use.
"""

import math

import numpy as np

from skytally.llm.ragged import lengths_to_offsets

BLOCK_VALUES = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("extra", "u1")]
)
_PLANE_BYTES = BLOCK_VALUES // 8


def encode(
    values: np.ndarray, percentile: float = 0.9
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets (each block's start, then the last block's end).

    The last block is padded by repeating its final value. `values` must not be empty.
    """
    padded = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge")
    blocks = padded.reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]

    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_widths(
        sorted_blocks[:, math.ceil(percentile * BLOCK_VALUES) - 1] - sorted_blocks[:, 0]
    )
    overflow = deltas >> headers["width"][:, None]
    block_idx, value_idx = np.divmod(np.flatnonzero(overflow != 0), BLOCK_VALUES)
    headers["count"] = np.bincount(block_idx, minlength=len(blocks))
    headers["extra"] = (
        _bit_widths((sorted_blocks[:, -1] - sorted_blocks[:, 0]) >> headers["width"])
        + 7
    ) // 8

    layout = _BlockLayout(headers)
    layout.header[:] = headers.view(np.uint8).reshape(len(blocks), -1)
    for bit, plane in enumerate(layout.planes):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        plane[:] = np.packbits(delta_bytes & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
    exception_idx = (
        np.arange(len(block_idx)) - lengths_to_offsets(headers["count"])[block_idx]
    )
    layout.places[block_idx, exception_idx] = value_idx
    for byte, patch in enumerate(layout.patches):
        patch[block_idx, exception_idx] = (
            overflow[block_idx, value_idx] >> 8 * byte
        ).astype(np.uint8)
    return layout.matrix[layout.used], lengths_to_offsets(layout.sizes)


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks delimited by `block_offsets`, a contiguous slice of two or more offsets."""
    header_bytes = data[block_offsets[:-1, None] + np.arange(_HEADER.itemsize)]
    headers = header_bytes.view(_HEADER).ravel()
    layout = _BlockLayout(headers)
    layout.matrix[layout.used] = data[block_offsets[0] : block_offsets[-1]]

    values = np.zeros((len(headers), BLOCK_VALUES), "<u4")
    for bit_offset in range(0, len(layout.planes), 8):
        delta_bytes = np.zeros(values.size, np.uint8)
        for bit, plane in enumerate(layout.planes[bit_offset : bit_offset + 8]):
            delta_bytes |= np.unpackbits(plane) * np.uint8(1 << bit)
        values |= delta_bytes.reshape(values.shape).astype("<u4") << bit_offset
    block_idx, exception_idx = np.nonzero(
        np.arange(layout.places.shape[1]) < headers["count"][:, None]
    )
    for byte, patch in enumerate(layout.patches):
        high_bits = patch[block_idx, exception_idx].astype("<u4") << (
            headers["width"][block_idx] + 8 * byte
        )
        values[block_idx, layout.places[block_idx, exception_idx]] |= high_bits
    values += headers["minimum"][:, None]
    return values.ravel()


class _BlockLayout:
    """A zero-initialized matrix with one row per block, its field views and a used-byte mask."""

    def __init__(self, headers: np.ndarray) -> None:
        width, count, extra = (
            headers[name].astype(int) for name in ("width", "count", "extra")
        )
        exception_mask = np.arange(count.max()) < count[:, None]
        plane_mask = np.ones(_PLANE_BYTES, bool)
        masks = [
            np.ones((len(headers), _HEADER.itemsize), bool),
            *(plane_mask & (bit < width[:, None]) for bit in range(width.max())),
            exception_mask,
            *(exception_mask & (byte < extra[:, None]) for byte in range(extra.max())),
        ]
        self.used = np.hstack(masks)
        self.sizes = _HEADER.itemsize + width * _PLANE_BYTES + count * (1 + extra)
        self.matrix = np.zeros(self.used.shape, np.uint8)
        field_ends = np.cumsum([mask.shape[1] for mask in masks])
        self.header, *fields = np.hsplit(self.matrix, field_ends[:-1])
        self.planes = fields[: width.max()]
        self.places, *self.patches = fields[width.max() :]


def _bit_widths(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each value (0 for zero)."""
    return np.frexp(values)[1]
