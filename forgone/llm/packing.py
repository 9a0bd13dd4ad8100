"""Training sequences by power-of-two decomposition.

A document of 5,003 tokens becomes sequences of 4096, 512, 256, 128, 8, 2 and 1 tokens. Batches
are made of sequences of one length, so they need no padding and attention never crosses from one
document to another. See Pouransari et al., "Dataset Decomposition" (NeurIPS 2024).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgone.llm.chunks import read_tokenizer, token_ids
from forgone.llm.execution import Columns, flat_map_texts, count_text_bytes
from forgone.llm.words import to_binary_array, sizes_to_offsets

_SEQUENCES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, token_ids BINARY"
)
_SHARD_BYTES = 4 * 2**20


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    batch_tokens: int = 65536,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and cut it into sequences: one row for each.

    - ``doc_id``, ``start``, ``length``: which of the document's ``doc_tokens`` tokens it holds.
      Each token is in exactly one sequence, and the longer sequences of a document come first.
    - ``token_ids``: those tokens, as little-endian unsigned 32-bit integers, and ``ids_crc32``,
      their checksum. The tokens are shuffled only if they are selected.
    - ``bucket``: the base-2 logarithm of ``length``.
    - ``sequence_id``: unique, in shuffled order and with gaps. It depends on the rows of
      ``docs`` only, not on their order or partitioning.
    - ``batch_id``: shared by sequences of one bucket that add up to ``batch_tokens``. Buckets
      are numbered in shards of a few megabytes, and the last batch of a shard may be smaller.

    A null or empty text gives one sequence with just ``end_id``. Every row is packed, also if
    its ``doc_id`` is null or repeated.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens < max_length:
        raise ValueError(
            "max_length must be a power of two, and batch_tokens no smaller"
        )
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def cut(texts: pa.Array, doc_ids: pa.Array) -> Columns:
        ids, sizes = token_ids(texts, shared.value, end_id)
        owners, lengths = decompose_into_powers_of_two(sizes, max_length)
        bounds = sizes_to_offsets(lengths)
        return {
            "doc_id": doc_ids.take(owners),
            "start": bounds[:-1] - sizes_to_offsets(sizes)[owners],
            "length": lengths,
            "doc_tokens": sizes[owners],
            "token_ids": to_binary_array(ids, bounds),
        }

    pieces = flat_map_texts(docs, cut, _SEQUENCES_SCHEMA, F.col("doc_id").cast("long"))
    n_shards = max(math.ceil(count_text_bytes(docs) / _SHARD_BYTES), 1)
    summed = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    return _number_in_buckets(summed, max_length.bit_length(), n_shards, batch_tokens)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store ``sequences`` in a new Parquet folder, with a subfolder per bucket, in batch order."""
    ordered = sequences.sortWithinPartitions("bucket", "batch_id", "sequence_id")
    ordered.write.partitionBy("bucket").parquet(path)


def decompose_into_powers_of_two(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Write each size as a falling sum of powers of two: for each term, its index and value."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] %= 2
    owners = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    return owners, np.repeat(np.tile(powers, len(sizes)), counts.ravel())


def _number_in_buckets(
    pieces: DataFrame, n_buckets: int, n_shards: int, batch_tokens: int
) -> DataFrame:
    """One bucket can hold most tokens, so each is dealt into shards that number their own."""
    dealt = pieces.selectExpr(
        "*",
        "bit_count(length - 1) AS bucket",
        "xxhash64(doc_id, start, token_ids) AS draw",
    ).withColumn("shard", F.expr(f"pmod(draw, {n_shards}) * {n_buckets} + bucket"))
    shuffled = Window.partitionBy("shard").orderBy(
        "draw", "doc_id", "start", "doc_tokens"
    )
    stride = f"{n_shards * n_buckets}L"
    return dealt.withColumn("place", F.row_number().over(shuffled) - 1).selectExpr(
        *pieces.columns,
        "bucket",
        f"place * {stride} + shard AS sequence_id",
        f"place DIV ({batch_tokens} DIV length) * {stride} + shard AS batch_id",
    )
