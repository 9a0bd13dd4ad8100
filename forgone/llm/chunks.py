"""Split texts at boundaries that no token can span, and tokenise each distinct chunk once.

Subword tokenizers first split a text into words and never merge across them. Words repeat so
often in natural text that caching their tokens saves most of the work.
"""

import functools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forgone.llm.words import Tokens, is_space, to_string_array, get_text_buffer

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PROBE_TEXT = "It's a test, e.g. 12.5%...  Of  cuts\u00a0 and\n\n\tlines. \n Caf\u00e9, \u4e16\u754c. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_tokenizer(path: str) -> str:
    """Return the JSON definition of the tokenizer at ``path``, with truncation and padding disabled.

    Raises ``ValueError`` if splitting a probe text into chunks changes its tokens.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    chunks = split_chunks(pa.array([_PROBE_TEXT]))
    expected_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_PROBE_TEXT, *chunks.vocabulary.take(chunks.codes).to_pylist())
    )
    if expected_ids != [token_id for ids in ids_per_chunk for token_id in ids]:
        raise ValueError(f"The tokens of {path} depend on more than one word at a time")
    return tokenizer.to_str()


def split_chunks(texts: pa.Array) -> Tokens:
    """Split texts where whitespace begins, and between an ASCII letter and a full stop or comma."""
    data, text_offsets = get_text_buffer(texts)
    is_whitespace = is_space(data)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    for byte in _WIDE_SPACE_BYTES:
        is_boundary[2:] &= (data[:-1] != byte) | (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return Tokens.encode(
        to_string_array(data, chunk_offsets),
        np.searchsorted(chunk_offsets, text_offsets),
    )


class ChunkCache:
    """A per-chunk cache of ``compute`` results that is cleared once it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        max_bytes: int = 64 * 2**20,
    ):
        self._compute = compute
        self._kind = kind
        self._max_bytes = max_bytes
        self._parts: list[tuple[pa.Array, pa.Array]] = []

    def results(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each of the distinct ``chunks``, computing only the cache misses."""
        if (
            sum(keys.nbytes + values.nbytes for keys, values in self._parts)
            > self._max_bytes
        ):
            self._parts.clear()
        cached_keys = pa.chunked_array([keys for keys, _ in self._parts], chunks.type)
        indices = pc.index_in(cached_keys, value_set=chunks)
        hits = indices.drop_null().to_numpy()
        cached_values = pa.chunked_array(
            [values for _, values in self._parts], self._kind
        )
        hit_values = cached_values.filter(indices.is_valid()).chunks

        misses = np.delete(np.arange(len(chunks)), hits)
        new_keys = chunks.take(misses)
        new_values = pa.array(self._compute(new_keys.to_pylist()), self._kind)
        if len(new_keys):
            self._parts.append((new_keys, new_values))
        order = np.argsort(np.concatenate([hits, misses]))
        return pa.concat_arrays([*hit_values, new_values]).take(order)


def token_ids(
    texts: pa.Array, definition: str, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text.

    ``eos_id`` is appended to each text and included in its count. ``definition`` comes from
    :func:`read_tokenizer`.
    """
    chunks = split_chunks(texts)
    ids = _get_token_id_cache(definition).results(chunks.vocabulary).take(chunks.codes)
    token_counts = chunks.sum_by_text(ids.value_lengths().to_numpy())
    ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(token_counts), eos_id)
    return ids_with_eos.astype("<u4", copy=False), token_counts + 1


@functools.lru_cache(maxsize=1)
def _get_token_id_cache(definition: str) -> ChunkCache:
    """Return this worker's cache of token ids per chunk, which is reused across tasks."""
    encode = functools.partial(
        Tokenizer.from_str(definition).encode, add_special_tokens=False
    )
    return ChunkCache(
        lambda chunks: [encode(chunk).ids for chunk in chunks], pa.list_(pa.uint32())
    )
