"""Order each document's shingles by ascending document frequency and choose its prefix length.

A corpus has about as many distinct shingles as words, so one row per shingle would be several
times its size. Instead, documents are hash-partitioned into *blocks* and shingles into *shards*.
Each block sends one array of counts to each shard and receives totals only for non-unique shingles.
This avoids skew: however frequent a shingle is, its shard receives one entry for it per block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.llm.execution import (
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    count_text_bytes,
    sanitised_text,
)
from forgone.llm.words import Words, hash_ranges, hash_strings, sizes_to_offsets
from forgone.sources.task_files import ship_package

_COUNTS_SCHEMA = "block INT, shard INT, cells ARRAY<INT>, counts ARRAY<INT>"
_SETS_SCHEMA = "doc_id BIGINT, size BIGINT, shared ARRAY<BIGINT>, n_prefix INT, n_rare INT, fingerprint BINARY"
_BLOCK_BYTES = 6 * 2**20
_MAX_COUNT = 2**31 - 1
_MAX_MATCHES = 32
# Cost of verifying one shingle of a candidate, relative to one row of the candidate join.
_VERIFY_COST = 0.25


@dataclass(frozen=True)
class Similarity:
    """Shingle size and Jaccard threshold for near-duplicate detection.

    Two documents match if ``100 * intersection >= min_percent * union`` for their shingle sets.
    A shingle is ``shingle_words`` consecutive words with ASCII letters lowercased; a shorter text
    forms a single shingle. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    min_percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and min_percent must lie between 1 and 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles as a flat array, with per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        sizes = np.maximum(words.sizes - self.shingle_words + 1, words.sizes > 0)
        offsets = sizes_to_offsets(sizes)
        starts = np.arange(offsets[-1]) + np.repeat(
            (words.offsets - offsets)[:-1], sizes
        )
        ends = starts + np.repeat(np.minimum(words.sizes, self.shingle_words), sizes)
        hashes = hash_strings(words.vocabulary)[words.codes]
        shingles = hash_ranges(hashes, starts, ends).view(np.int64)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def shortest_prefix(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum prefix length guaranteed to share a shingle with every similar set."""
        return size * (100 - self.min_percent) // 100 + 1

    def cheapest_prefix(self, frequencies: np.ndarray) -> int:
        """Return the prefix length with the lowest estimated cost, given ascending frequencies.

        Each prefix shingle joins with ``frequency - 1`` other documents. When m matches are
        required, at most one in m of those join rows yields a candidate that must be verified.
        """
        min_length = self.shortest_prefix(len(frequencies))
        join_rows = np.cumsum(frequencies[: min_length + _MAX_MATCHES - 1] - 1)[
            min_length - 1 :
        ]
        candidates = join_rows / np.arange(1, len(join_rows) + 1)
        return min_length + int(
            np.argmin(join_rows + candidates * len(frequencies) * _VERIFY_COST)
        )


def build_ordered_shingle_sets(
    docs: DataFrame, similarity: Similarity, max_rare: int
) -> DataFrame:
    """Build a frequency-ordered shingle set for each row of ``docs``.

    Every output row has ``doc_id`` and ``size``, its shingle count. ``shared`` lists the shingles
    that may also occur in other rows, rarest first. The prefix consists of all unlisted shingles
    and the first ``n_prefix`` listed ones, of which the first ``n_rare`` occur in at most
    ``max_rare`` rows. Identical sets have the same ``fingerprint``. These four columns are null
    for rows that cannot match any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(math.ceil(count_text_bytes(docs) / _BLOCK_BYTES), n_partitions)
    counts_schema = ddl_to_arrow_schema(_COUNTS_SCHEMA)
    sets_schema = ddl_to_arrow_schema(_SETS_SCHEMA)

    def count_shingles(block: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                _count_block_shingles(block, similarity, n_blocks), counts_schema
            )
        )

    def sum_counts(shard: pa.Table) -> pa.Table:
        return pa.table(to_record_batch(_sum_shard_counts(shard), counts_schema))

    def order_shingles(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets = _order_block_shingles(block, totals, similarity, n_blocks, max_rare)
        return pa.Table.from_pylist(sets, sets_schema)

    def group_by_block():
        """Group the documents by block. Both uses share a single shuffle."""
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitised_text().alias("text")
        )
        block_id = F.pmod(F.hash("doc_id", "text"), F.lit(n_blocks))
        return texts.withColumn("block", block_id).groupBy("block")

    totals = (
        group_by_block()
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("shard")
        .applyInArrow(sum_counts, _COUNTS_SCHEMA)
    )
    return (
        group_by_block()
        .cogroup(totals.groupBy("block"))
        .applyInArrow(order_shingles, _SETS_SCHEMA)
    )


def _hash_to_cells(shingles: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each shingle to a counter cell: its shard in the high 32 bits, hash bits in the low 32.

    Collisions overestimate a shingle's frequency. That can add candidates but never causes a
    missed match, because all documents still order their shingles consistently.
    """
    return (shingles >> 32) % n_shards << 32 | shingles & 0xFFFFFFFF


def _group_counts_into_lists(
    key_col: str, keys: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> Columns:
    """Collect ``cells`` and ``counts`` into lists, with one row per run of equal ``keys``."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    offsets = np.append(starts, len(keys))
    return {
        key_col: keys[starts],
        "cells": pa.ListArray.from_arrays(offsets, cells.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _repeat_per_cell(table: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        table[column].to_numpy(), pc.list_value_length(table["cells"]).to_numpy()
    )


def _count_block_shingles(
    block: pa.Table, similarity: Similarity, n_shards: int
) -> Columns:
    shingles, _ = similarity.shingle_sets(block["text"].combine_chunks())
    cells, counts = np.unique(_hash_to_cells(shingles, n_shards), return_counts=True)
    columns = _group_counts_into_lists("shard", cells >> 32, cells, counts)
    return {
        "block": np.full(len(columns["shard"]), block["block"][0].as_py()),
        **columns,
    }


def _sum_shard_counts(shard: pa.Table) -> Columns:
    shard = shard.sort_by("block")
    cells = _flatten_column(shard, "cells")
    indices = pa.array(cells).dictionary_encode().indices.to_numpy()
    totals = np.bincount(indices, _flatten_column(shard, "counts")).clip(
        max=_MAX_COUNT
    )[indices]
    is_shared = totals > 1
    block_ids = _repeat_per_cell(shard, "block")[is_shared]
    columns = _group_counts_into_lists(
        "block", block_ids, cells[is_shared], totals[is_shared]
    )
    return {
        "shard": np.full(len(columns["block"]), shard["shard"][0].as_py()),
        **columns,
    }


def _get_document_frequencies(
    shingles: np.ndarray, totals: pa.Table, n_shards: int
) -> np.ndarray:
    """Look up each shingle's document frequency in ``totals``, defaulting to 1."""
    if not len(totals):
        return np.ones(len(shingles), np.int64)
    shard_ids = _repeat_per_cell(totals, "shard").astype(np.int64)
    shared_cells = pa.array(
        shard_ids << 32 | _flatten_column(totals, "cells").view(np.uint32)
    )
    indices = pc.index_in(
        _hash_to_cells(shingles, n_shards), value_set=shared_cells
    ).fill_null(-1)
    return np.append(_flatten_column(totals, "counts"), 1)[indices.to_numpy()]


def _order_block_shingles(
    block: pa.Table,
    totals: pa.Table,
    similarity: Similarity,
    n_shards: int,
    max_rare: int,
) -> list[dict]:
    shingles, offsets = similarity.shingle_sets(block["text"].combine_chunks())
    frequencies = _get_document_frequencies(shingles, totals, n_shards)
    sizes = np.diff(offsets)
    n_unique = np.diff(sizes_to_offsets(frequencies == 1)[offsets])
    ids = block["doc_id"].to_pylist()
    rows = [
        {"doc_id": doc_id, "size": size}
        for doc_id, size in zip(ids, sizes, strict=True)
    ]
    for i in np.flatnonzero(
        n_unique < np.minimum(similarity.shortest_prefix(sizes), sizes)
    ):
        doc_slice = slice(offsets[i], offsets[i + 1])
        order = np.argsort(frequencies[doc_slice], kind="stable")
        sorted_frequencies = frequencies[doc_slice][order]
        prefix = sorted_frequencies[
            n_unique[i] : similarity.cheapest_prefix(sorted_frequencies)
        ]
        rows[i] |= {
            "shared": shingles[doc_slice][order[n_unique[i] :]],
            "n_prefix": len(prefix),
            "n_rare": np.count_nonzero(prefix <= max_rare),
            "fingerprint": xxhash.xxh3_128_digest(shingles[doc_slice].tobytes()),
        }
    return rows
