"""Count tokens over a corpus and sum per-token values from model tables of any size.

Values for the most frequent tokens are broadcast and summed map-side. All other tokens are joined
with the model. This avoids shuffling text and keeps the broadcast size bounded, while the model
itself can grow with the corpus.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.skew import hint_no_broadcast, with_group_aggregates
from forgone.llm.execution import (
    Columns,
    flat_map_texts,
    releasing_shuffles,
    unique_column_name,
    with_text_columns,
)
from forgone.llm.words import Tokens
from forgone.session import checkpoint

# Converts texts into tokens whose vocabulary consists of 64-bit keys.
Tokenize = Callable[[pa.Array], Tokens]


class TokenModel(Protocol):
    """A model that scores a text by summing per-token values."""

    columns: Sequence[str]
    counts: DataFrame
    tokenize: Tokenize

    def with_values(self, keys: DataFrame) -> DataFrame:
        """Add ``columns`` as doubles to a DataFrame with one row per ``key``, seen or unseen."""


def count_token_frequencies(docs: DataFrame, tokenize: Tokenize) -> DataFrame:
    """Count the occurrences (``n``) of each token (``key``) across all texts in ``docs``."""

    def count_batch(texts: pa.Array) -> Columns:
        tokens = tokenize(texts)
        return {"key": tokens.vocabulary, "n": np.bincount(tokens.codes)}

    partial_counts = flat_map_texts(docs, count_batch, "key BIGINT, n BIGINT")
    with releasing_shuffles(docs.sparkSession):
        return checkpoint(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))


def score_texts(
    docs: DataFrame, models: Sequence[TokenModel], max_broadcast_keys: int = 2**20
) -> DataFrame:
    """Replace ``text`` with the ``columns`` of all ``models``, summed over its tokens.

    Each row is scored independently, regardless of its other columns. Null text is treated as
    empty. ``max_broadcast_keys`` caps each model's broadcast and doesn't affect the result.
    """
    frequent_values = [
        _collect_frequent_token_values(model, max_broadcast_keys) for model in models
    ]
    broadcast_values = docs.sparkSession.sparkContext.broadcast(frequent_values)
    tokenizers = [model.tokenize for model in models]
    rare_cols = [unique_column_name(docs, f"rare_{i}") for i in range(len(models))]

    def score_frequent_tokens(texts: pa.Array) -> Columns:
        result = {}
        for tokenize, values, name in zip(
            tokenizers, broadcast_values.value, rare_cols, strict=True
        ):
            sums, result[name] = _sum_known_token_values(tokenize(texts), values)
            result.update(sums)
        return result

    fields = [f"{column} DOUBLE" for model in models for column in model.columns]
    fields += [f"{name} ARRAY<BIGINT>" for name in rare_cols]
    row_id_col = unique_column_name(docs, "row")
    # Checkpoint to keep the row ids stable, since they are the join key for the rare-token sums.
    partial_scores = checkpoint(
        with_text_columns(docs, score_frequent_tokens, ", ".join(fields))
        .drop("text")
        .withColumn(row_id_col, F.monotonically_increasing_id())
    )
    scored = partial_scores.drop(*rare_cols)
    for model, name in zip(models, rare_cols, strict=True):
        rare_tokens = partial_scores.select(
            F.col(row_id_col).alias("row"), F.explode(name).alias("key")
        )
        sums = (
            with_group_aggregates(
                rare_tokens, ["key"], [], "row", refine=model.with_values
            )
            .groupBy(F.col("row").alias(row_id_col))
            .agg(
                F.struct(
                    *(F.sum(column).alias(column) for column in model.columns)
                ).alias(name)
            )
        )
        totals = {
            c: F.col(c) + F.coalesce(F.col(name)[c], F.lit(0.0)) for c in model.columns
        }
        scored = (
            scored.join(hint_no_broadcast(sums), row_id_col, "left")
            .withColumns(totals)
            .drop(name)
        )
    return scored.drop(row_id_col)


def _collect_frequent_token_values(model: TokenModel, max_keys: int) -> pd.DataFrame:
    """Collect values for up to ``max_keys`` of the most frequent tokens, without a global sort."""
    binned_counts = model.counts.withColumn("band", F.expr("floor(4 * log2(n))"))
    n_keys, bands = 0, []
    for band, size in sorted(
        binned_counts.groupBy("band").count().collect(), reverse=True
    ):
        n_keys += size
        if n_keys <= max_keys:
            bands.append(band)
    frequent_values = model.with_values(
        binned_counts.where(F.col("band").isin(bands)).select("key")
    )
    return frequent_values.toArrow().to_pandas().set_index("key")


def _sum_known_token_values(
    tokens: Tokens, values: pd.DataFrame
) -> tuple[Columns, pa.Array]:
    """Return, per text, the sums for tokens found in ``values`` and the unmatched token keys."""
    keys = tokens.vocabulary.to_numpy()
    indices = values.index.get_indexer(keys)
    # Unmatched keys have index -1, which selects the appended zero.
    sums = {
        name: tokens.sum_by_text(
            np.append(column.to_numpy(), 0.0)[indices][tokens.codes]
        )
        for name, column in values.items()
    }
    rare_positions = np.flatnonzero((indices < 0)[tokens.codes])
    offsets = np.searchsorted(rare_positions, tokens.offsets)
    return sums, pa.ListArray.from_arrays(offsets, keys[tokens.codes[rare_positions]])
