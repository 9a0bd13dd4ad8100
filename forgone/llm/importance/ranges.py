"""Hash and compare many overlapping byte ranges of one buffer without copying them."""

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
# For ranges at least this long, one library call per range adds little overhead per byte.
_LONG_RANGE_BYTES = 32


@dataclass(frozen=True)
class ByteRanges:
    """The byte strings ``data[start : start + length]``. Operations on short ones are vectorised."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, rows: np.ndarray) -> Self:
        return ByteRanges(self.data, self.starts[rows], self.lengths[rows])

    def xxhash64(self) -> np.ndarray:
        """Return the XXH64 hash of each range, with seed 0."""
        hashes = self.lengths.astype(np.uint64) + _P5
        for rows, lanes in self._lanes():
            if lanes.itemsize == 8:
                mixed = _rotate_left(lanes * _P2, 31) * _P1
                hashes[rows] = _rotate_left(hashes[rows] ^ mixed, 27) * _P1 + _P4
            elif lanes.itemsize == 4:
                hashes[rows] = _rotate_left(hashes[rows] ^ lanes * _P1, 23) * _P2 + _P3
            else:
                hashes[rows] = _rotate_left(hashes[rows] ^ lanes * _P5, 11) * _P1
        for shift, prime in ((33, _P2), (29, _P3), (32, 1)):
            hashes ^= hashes >> shift
            hashes *= prime
        for row, content in self._long_ones():
            hashes[row] = xxhash.xxh64_intdigest(content)
        return hashes

    def crc32(self) -> np.ndarray:
        """Return the CRC-32 of each range, using one table lookup per byte."""
        tables = _build_crc_tables()
        state = np.full(len(self), 0xFFFFFFFF, np.uint32)
        for rows, lanes in self._lanes():
            width, prev_state = lanes.itemsize, state[rows]
            next_state = prev_state >> 8 * width
            mixed = lanes ^ prev_state.astype(lanes.dtype)
            for byte_index, column in enumerate(
                mixed.view(np.uint8).reshape(-1, width).T
            ):
                next_state ^= tables[width - 1 - byte_index].take(column)
            state[rows] = next_state
        checksums = ~state
        for row, content in self._long_ones():
            checksums[row] = zlib.crc32(content)
        return checksums

    def equal(self, other: Self) -> np.ndarray:
        """Return whether each range has the same bytes as the corresponding range in ``other``."""
        is_equal = self.lengths == other.lengths
        same_length_rows = np.flatnonzero(is_equal)
        lhs = self[same_length_rows]
        rhs = other[same_length_rows]
        for (rows, left), (_, right) in zip(lhs._lanes(), rhs._lanes(), strict=True):
            is_equal[same_length_rows[rows[left != right]]] = False
        for (row, left), (_, right) in zip(
            lhs._long_ones(), rhs._long_ones(), strict=True
        ):
            is_equal[same_length_rows[row]] = left == right
        return is_equal

    def _lanes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Read the short ranges in lanes of 8, then 4, then 1 byte, yielding (row indices, values)."""
        lengths = self.lengths * (self.lengths < _LONG_RANGE_BYTES)
        for width, modulus in ((8, _LONG_RANGE_BYTES), (4, 8), (1, 4)):
            remaining = lengths & modulus - 1
            rows = np.flatnonzero(remaining >= width)
            remaining = remaining.take(rows)
            offsets = self.starts.take(rows) + lengths.take(rows) - remaining
            while len(rows):
                unaligned_view = np.ndarray(
                    len(self.data) - width + 1, f"V{width}", self.data, 0, (1,)
                )
                yield rows, unaligned_view[offsets].view(f"<u{width}")
                active = np.flatnonzero(remaining >= 2 * width)
                rows = rows[active]
                offsets = offsets[active] + width
                remaining = remaining[active] - width

    def _long_ones(self) -> Iterator[tuple[int, bytes]]:
        rows = np.flatnonzero(self.lengths >= _LONG_RANGE_BYTES)
        data = memoryview(self.data)
        long_ranges = np.column_stack([rows, self.starts[rows], self.lengths[rows]])
        for row, start, length in long_ranges.tolist():
            yield row, data[start : start + length].tobytes()


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


@functools.cache
def _build_crc_tables() -> np.ndarray:
    """Build the slicing-by-8 tables: each byte's CRC-32 contribution when followed by 0 to 7 bytes."""
    messages = (
        [bytes([byte]) + bytes(n_trailing) for byte in range(256)]
        for n_trailing in range(8)
    )
    checksums = np.array([list(map(zlib.crc32, row)) for row in messages], np.uint32)
    return checksums ^ checksums[:, :1]
