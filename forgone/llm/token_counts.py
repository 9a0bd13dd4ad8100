"""BPE token counting with a heap and a linked list, without materialising token ids."""

import functools
import heapq
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from forgone.llm.chunks import ChunkCache, read_tokenizer, split_chunks
from forgone.llm.execution import Columns, with_text_columns

MergeRanks = dict[tuple[str, str], int]

# Unsupported tokenizer options: they make the output differ from plain BPE merging.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of byte-level BPE tokens in the full ``text``.

    No BOS or EOS token is added, and a special token in the text counts as one token.
    Null or empty text has zero tokens. Rows are counted independently, without a shuffle.
    """
    definition = read_tokenizer(tokenizer_path)
    _require_byte_level(json.loads(definition))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(definition)

    def count_batch(texts: pa.Array) -> Columns:
        chunks = split_chunks(texts)
        counts = (
            _get_chunk_count_cache(tokenizer_bc.value)
            .results(chunks.vocabulary)
            .to_numpy()
        )
        return {"n_tokens": chunks.sum_by_text(counts[chunks.codes])}

    return with_text_columns(docs, count_batch, "n_tokens BIGINT")


def count_bpe_tokens(word: str, ranks: MergeRanks) -> int:
    """Return the number of tokens in ``word`` after applying all possible BPE merges.

    The heap yields the lowest-ranked pair, leftmost first. Stale entries are detected by a rank
    mismatch and skipped (lazy deletion), so each word takes O(n log n) time.
    """
    size = len(word)
    # None is the sentinel for both ends of the linked list, at index -1 and index ``size``.
    symbols = [*word, None]
    next_links = list(range(1, size + 1))
    prev_links = list(range(-1, size))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, zip(word, word[1:], strict=False)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_links[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        n_merges += 1
        if (rank := get_rank((symbols[prev_idx], merged))) is not None:
            heapq.heappush(heap, (rank, prev_idx))
        if (rank := get_rank((merged, symbols[next_idx]))) is not None:
            heapq.heappush(heap, (rank, left))
    return size - n_merges


def _require_byte_level(spec: dict) -> None:
    if (
        spec["model"]["type"] != "BPE"
        or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel"
        or spec["normalizer"]
        or any(spec["model"].get(option) for option in _MODEL_OPTIONS)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in _ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be counted by merging"
        )


@functools.lru_cache(maxsize=1)
def _get_chunk_count_cache(definition: str) -> ChunkCache:
    """Return the worker-local cache of token counts per chunk, which is reused across tasks."""
    spec = json.loads(definition)
    ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
    special_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    split_words = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str

    def count_chunk(chunk: str) -> int:
        parts = split_on_special_tokens(chunk)
        counts = [
            count_bpe_tokens(word, ranks)
            for part in parts
            for word, _ in split_words(part)
        ]
        return sum(counts) + len(parts) - 1

    return ChunkCache(lambda chunks: list(map(count_chunk, chunks)), pa.int64())
