"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al., ICDE 2006).

A block stores 128 values as deltas from the block minimum, the *base*. It has four sections:

| Section | Bytes | Content |
|---|---|---|
| header | 7 | The base, bit ``width``, exception count and patch size |
| packed bits | 16 x ``width`` | The low ``width`` bits of each delta, least significant first |
| positions | 1 per exception | The indices of the deltas that overflow ``width`` bits |
| patches | 1, 2 or 4 per exception | The remaining high bits of those deltas |

The width is sized to a percentile of the deltas, so a few outliers don't widen the whole block.
"""

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from forgone.llm.words import sizes_to_offsets

BLOCK_SIZE = 128
HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("patch_size", "u1")]
)

_VALUE_BITS = 32


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the byte size of each block.

    The last block is padded with the last value.
    """
    padded = np.pad(
        values.astype("<u4", copy=False), (0, -len(values) % BLOCK_SIZE), "edge"
    )
    blocks = padded.reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), HEADER)
    headers["base"] = blocks.min(axis=1)
    deltas = blocks - headers["base"][:, None]
    percentile_idx = math.ceil(percentile * BLOCK_SIZE / 100) - 1
    headers["width"] = _bit_length(
        np.partition(deltas, percentile_idx)[:, percentile_idx]
    )

    overflow = deltas >> headers["width"][:, None]
    block_indices, positions = np.nonzero(overflow)
    headers["n_exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    patch_bits = _bit_length(overflow.max(axis=1))
    headers["patch_size"] = np.select([patch_bits <= 8, patch_bits <= 16], [1, 2], 4)

    sizes = _BlockLayout.sizes(headers)
    data = np.zeros(sizes.sum(), np.uint8)
    layout = _BlockLayout(headers, sizes_to_offsets(sizes)[:-1])
    _scatter_bytes(data, layout.starts, headers)
    for width, mask, starts in layout.packed_parts():
        _scatter_bytes(data, starts, _pack_bits(deltas[mask], width))
    data[layout.position_bytes] = positions
    patches = overflow[block_indices, positions]
    for dtype, mask, starts in layout.patch_parts():
        _scatter_bytes(data, starts, patches[mask].astype(dtype))
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` into a flat array of values."""
    headers = _gather_bytes(data, starts, HEADER.itemsize).view(HEADER).ravel()
    layout = _BlockLayout(headers, starts)
    deltas = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width, mask, part_starts in layout.packed_parts():
        deltas[mask] = _unpack_bits(
            _gather_bytes(data, part_starts, width * BLOCK_SIZE // 8), width
        )
    positions = data[layout.position_bytes]
    for dtype, mask, part_starts in layout.patch_parts():
        patches = (
            _gather_bytes(data, part_starts, dtype.itemsize)
            .view(dtype)
            .ravel()
            .astype("<u4")
        )
        block_indices = layout.owners[mask]
        deltas[block_indices, positions[mask]] |= (
            patches << headers["width"][block_indices]
        )
    return (deltas + headers["base"][:, None]).ravel()


class _BlockLayout:
    """Byte offsets of block sections, grouped by size for vectorised reads and writes."""

    def __init__(self, headers: np.ndarray, starts: np.ndarray):
        self.starts = starts
        self._widths, counts, patch_sizes = self._numbers(headers)
        self.owners = np.repeat(np.arange(len(starts)), counts)
        ordinals = np.arange(len(self.owners)) - sizes_to_offsets(counts)[self.owners]
        position_starts = starts + HEADER.itemsize + self._widths * BLOCK_SIZE // 8
        self.position_bytes = position_starts[self.owners] + ordinals
        self._patch_sizes = patch_sizes[self.owners]
        self._patch_starts = (position_starts + counts)[
            self.owners
        ] + ordinals * self._patch_sizes

    @staticmethod
    def _numbers(headers: np.ndarray) -> list[np.ndarray]:
        return [
            headers[name].astype(np.int64)
            for name in ("width", "n_exceptions", "patch_size")
        ]

    @classmethod
    def sizes(cls, headers: np.ndarray) -> np.ndarray:
        widths, counts, patch_sizes = cls._numbers(headers)
        return HEADER.itemsize + widths * BLOCK_SIZE // 8 + counts * (1 + patch_sizes)

    def packed_parts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each non-zero bit width, its block mask and the byte offsets of the packed bits."""
        for width in np.unique(self._widths[self._widths > 0]).tolist():
            mask = self._widths == width
            yield width, mask, self.starts[mask] + HEADER.itemsize

    def patch_parts(self) -> Iterator[tuple[np.dtype, np.ndarray, np.ndarray]]:
        """Yield each patch dtype in use, its exception mask and the byte offsets of the patches."""
        for size in np.flatnonzero(np.bincount(self._patch_sizes)).tolist():
            mask = self._patch_sizes == size
            yield np.dtype(f"<u{size}"), mask, self._patch_starts[mask]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    bits = np.unpackbits(blocks.view(np.uint8), bitorder="little").reshape(
        -1, _VALUE_BITS
    )
    return np.packbits(bits[:, :width].ravel(), bitorder="little")


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros((len(packed) * BLOCK_SIZE, _VALUE_BITS), np.uint8)
    bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
    return np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)


def _scatter_bytes(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> None:
    """Split ``values`` into equal-sized chunks and write one at each byte offset in ``starts``."""
    chunks = values.view(np.uint8).reshape(len(starts), -1)
    sliding_window_view(data, chunks.shape[1], writeable=True)[starts] = chunks


def _gather_bytes(data: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    return sliding_window_view(data, n_bytes)[starts]
