"""Flat-array representation of the words in a batch of texts, avoiding per-word Python loops."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15


def get_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer of ``texts`` and their start offsets, plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array by slicing ``data`` at consecutive ``offsets``."""
    buffers = map(pa.py_buffer, (offsets, data))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the raw bytes of ``values``, sliced at element ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(value, seed) for value in encoded], np.uint64)


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each slice ``hashes[start:end]``."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a batch: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``.

    Codes index into ``vocabulary``, so expensive operations run once per distinct token.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(
        cls, tokens: pa.Array, offsets: np.ndarray, *extra_fields: np.ndarray
    ) -> Self:
        """Dictionary-encode ``tokens`` into a vocabulary and codes."""
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, *extra_fields
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` within each text."""
        sums = np.zeros(len(self.sizes), np.result_type(values, np.int64))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums


@dataclass(frozen=True)
class Words(Tokens):
    """Tokens delimited by ASCII whitespace, with their byte ranges in ``data``."""

    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split ``texts`` into words. The input must not contain nulls."""
        data, text_offsets = get_text_buffer(texts)
        in_word = ~is_space(data)
        # Mask of positions a word can't span, with one entry before each byte and one at the end.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        words = to_string_array(data[in_word], sizes_to_offsets(ends - starts))
        return cls.encode(
            words,
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
            data,
            text_offsets,
        )

    def char_ranges(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``start:stop`` to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        text_offsets = to_char_offsets(self.text_starts)[self.owners[start]]
        char_starts = to_char_offsets(self.starts[start])
        char_ends = to_char_offsets(self.ends[stop - 1])
        return char_starts - text_offsets, char_ends - text_offsets
