"""A word-level unigram model, used as a baseline for other language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.language_models.scoring import count_token_frequencies
from forgone.llm.words import Tokens, Words, hash_strings

_END_KEY = 0


def word_keys(texts: pa.Array) -> Tokens:
    """Tokenize each text into 64-bit hashes of its ASCII-lowercased words, plus an end token."""
    words = Words.of(pc.ascii_lower(texts))
    keys = np.append(hash_strings(words.vocabulary).view(np.int64), _END_KEY)
    codes = np.insert(words.codes, words.offsets[1:], len(keys) - 1)
    return Tokens(pa.array(keys), codes, words.offsets + np.arange(len(words.offsets)))


class UnigramModel:
    """Unigram model trained on all texts in ``docs``, with additive ``smoothing``.

    Scoring a text produces ``n_tokens``, ``n_known`` (tokens seen in training) and
    ``unigram_score``, its log10 probability. Out-of-vocabulary words share one extra entry.
    """

    columns = ("n_tokens", "n_known", "unigram_score")

    def __init__(self, docs: DataFrame, smoothing: float = 0.1):
        self.tokenize = word_keys
        self.counts = count_token_frequencies(docs, word_keys)
        self.smoothing = smoothing
        totals = self.counts.selectExpr("nvl(sum(n), 0)", "count(*)")
        self.n_tokens, self.n_distinct = totals.first()

    def with_values(self, keys: DataFrame) -> DataFrame:
        """Add the per-occurrence contribution of each ``key`` to :attr:`columns`."""
        smoothed_total = self.n_tokens + self.smoothing * (self.n_distinct + 1)
        count = F.coalesce("n", F.lit(0))
        return keys.join(hint_no_broadcast(self.counts), "key", "left").select(
            *keys.columns,
            F.lit(1.0).alias("n_tokens"),
            (count > 0).cast("double").alias("n_known"),
            F.log10((count + self.smoothing) / smoothed_total).alias("unigram_score"),
        )
