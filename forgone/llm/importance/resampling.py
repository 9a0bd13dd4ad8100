"""Importance weighting from hashed n-gram counts, and weighted Gumbel top-k sampling."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.ranking import with_global_row_number
from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.execution import (
    Columns,
    flat_map_texts,
    unique_column_name,
    with_text_columns,
)
from forgone.llm.importance.ranges import ByteRanges
from forgone.llm.importance.table import NgramTable
from forgone.llm.words import get_text_buffer
from forgone.session import checkpoint_and_measure, run_concurrently

MILLINATS = 1000
"""Fixed-point scale: logs are stored as integer thousandths, so sums are exact in any order."""

_WORDS_PER_TABLE = 2**15
_RANDOM_DRAW_DIGITS = 8
_SPACE = ord(" ")
# Lookup table that lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
_FOLDED_BYTES = np.array(
    [
        ord(bytes([n]).lower()) if n > 0x7F or bytes([n]).isalnum() else _SPACE
        for n in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hashing for all n-grams of 1 to ``max_words`` words in a text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    bucket is the CRC-32 of the words, joined by a single space, modulo ``n_buckets``.
    """

    max_words: int = 3
    n_buckets: int = 10_000

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count the n-gram occurrences per bucket across all texts."""

        def count_batch(texts: pa.Array) -> Columns:
            counts = np.zeros(self.n_buckets, np.int64)
            for _, table in self.tables(*_split_words(texts)):
                np.add.at(counts, table.buckets, table.counts)
            return {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

        partial_counts = flat_map_texts(docs, count_batch, "bucket BIGINT, n BIGINT")
        counts = np.zeros(self.n_buckets, np.int64)
        for bucket, n in partial_counts.groupBy("bucket").sum("n").collect():
            counts[bucket] = n
        return counts

    def tables(
        self, words: ByteRanges, text_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, NgramTable]]:
        """Yield, per batch of ``words``, each n-gram's text index and a table of interned n-grams.

        A batch covers a fixed number of n-gram start positions, regardless of text length.
        """
        for batch_start in range(0, len(words), _WORDS_PER_TABLE):
            batch = np.arange(
                batch_start, min(batch_start + _WORDS_PER_TABLE, len(words))
            )
            first_idx = np.tile(batch, self.max_words)
            last_idx = first_idx + np.repeat(np.arange(self.max_words), len(batch))
            is_valid = (last_idx < len(words)) & (
                text_indices[first_idx] == text_indices.take(last_idx, mode="clip")
            )
            first_idx = first_idx[is_valid]
            last_words = words[last_idx[is_valid]]
            starts = words.starts[first_idx]
            ngrams = ByteRanges(
                words.data, starts, last_words.starts + last_words.lengths - starts
            )
            yield text_indices[first_idx], NgramTable(ngrams, self.n_buckets)


def _split_words(texts: pa.Array) -> tuple[ByteRanges, np.ndarray]:
    """Return the words of ``texts``, separated by single spaces, and each word's text index."""
    data, bounds = get_text_buffer(texts)
    normalized = np.insert(_FOLDED_BYTES[data], bounds, _SPACE)
    in_word = normalized != _SPACE
    follows_word = np.roll(in_word, 1)
    word_ends = np.flatnonzero(follows_word & ~in_word)
    n_words = np.diff(
        np.searchsorted(word_ends, bounds + np.arange(len(bounds)), "right")
    )

    compact = normalized[in_word | follows_word]
    ends = np.flatnonzero(compact == _SPACE)
    lengths = np.diff(ends, prepend=-1) - 1
    return ByteRanges(compact, ends - lengths, lengths), np.repeat(
        np.arange(len(texts)), n_words
    )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target corpus to the source corpus."""

    features: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
    ) -> Self:
        """Fit on every full ``text`` in both DataFrames, shuffling one count per bucket and task.

        Uses add-one smoothing, so an empty DataFrame yields a uniform distribution.
        """
        count_jobs = (partial(features.count, df) for df in (docs, target))
        source_counts, target_counts = (
            counts + 1.0 for counts in run_concurrently(docs.sparkSession, *count_jobs)
        )
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        return cls(features, np.floor(MILLINATS * np.log(ratios)).astype(np.int64))

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the sum of ``gains`` over all features.

        All three are 0 for a null or empty text. Rows are scored independently, without a shuffle.
        """
        schema = "n_words BIGINT, n_features BIGINT, weight BIGINT"
        return with_text_columns(docs, self._weigh, schema)

    def _weigh(self, texts: pa.Array) -> Columns:
        words, word_text_indices = _split_words(texts)
        n_features, weights = np.zeros((2, len(texts)), np.int64)
        for ngram_text_indices, table in self.features.tables(words, word_text_indices):
            n_features += np.bincount(ngram_text_indices, minlength=len(texts))
            np.add.at(weights, ngram_text_indices, table.gather(self.gains))
        n_words = np.bincount(word_text_indices, minlength=len(texts))
        return {"n_words": n_words, "n_features": n_features, "weight": weights}


def draw_by_weight(
    weighted_docs: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Sample without replacement from rows with ``doc_id``, ``n_words`` and ``weight`` columns.

    Adds ``score``, the weight plus Gumbel noise from a hash of ``seed`` and the id, and ``rank``.
    Selects the top ``percent`` percent by score (rounded down) of the rows with at least
    ``min_words`` words, breaking ties by lower id. These are ranked from 1; others get a null rank.

    A null id is hashed as an empty string and sorts last in ties. Duplicate rows are counted and
    ranked separately. All columns pass through a sort, so drop the text or use :func:`resample`.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage must lie between 0 and 100")
    is_eligible = (F.col("n_words") >= min_words).eqNullSafe(True)
    scored = weighted_docs.drop("rank").withColumn(
        "score", F.col("weight") + _gumbel_noise(seed)
    )
    # Pack the row into a struct to avoid name collisions with temporary columns.
    packed = scored.select(
        "doc_id", "score", is_eligible.alias("takes_part"), F.struct("*").alias("row")
    )
    packed, n_eligible = checkpoint_and_measure(packed, F.count_if("takes_part"))
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.col("row.n_words")]
    ranked = with_global_row_number(packed.where("takes_part"), order, "place")
    return ranked.unionByName(
        packed.where("NOT takes_part"), allowMissingColumns=True
    ).selectExpr(
        "row.*", f"IF(place <= {percent * n_eligible // 100}, place, NULL) AS rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Sample ``docs`` with :func:`draw_by_weight`, adding ``weight``, ``score`` and ``rank``.

    Rows with the same id and text are selected together and share their best rank.
    """
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("version"))
    weighted_docs = ImportanceModel.fit(docs, target).weigh(docs)
    doc_weights = weighted_docs.select(
        "doc_id", "n_words", "weight", doc_key.alias("identity")
    )
    key_col = unique_column_name(docs, "key")
    sample_col = unique_column_name(docs, "draw")
    sampled = (
        draw_by_weight(doc_weights, percent, min_words, seed)
        .where("rank IS NOT NULL")
        .groupBy(F.col("identity").alias(key_col))
        .agg(F.min(F.struct("rank", "weight", "score")).alias(sample_col))
    )
    return (
        docs.join(hint_no_broadcast(sampled), doc_key == F.col(key_col))
        .withColumns(
            {name: F.col(sample_col)[name] for name in ("weight", "score", "rank")}
        )
        .drop(key_col, sample_col)
    )


def _gumbel_noise(seed: int) -> Column:
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256)
    hash_value = F.conv(digest.substr(1, _RANDOM_DRAW_DIGITS), 16, 10).cast("long")
    uniform = (hash_value + 0.5) / 16.0**_RANDOM_DRAW_DIGITS
    return F.floor(-MILLINATS * F.log(-F.log(uniform)))
