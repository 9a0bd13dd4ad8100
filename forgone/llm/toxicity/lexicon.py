"""Per-word toxicity log-odds, smoothed with Dirichlet priors."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.llm.execution import Columns, flat_map_texts
from forgone.llm.words import Words

_PUNCTUATION = string.punctuation + "“”‘’«»¿¡…"
_STEM_CHARS = 4
_MIN_DOCUMENTS = 2
_COUNT_COLUMNS = ("n_all", "n_toxic")


def _extract_terms(words: Words) -> list[pa.DictionaryArray]:
    """Return each distinct word's stem and normalised form (lowercased, punctuation trimmed)."""
    normalised = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    stems = pc.utf8_slice_codeunits(normalised, 0, _STEM_CHARS)
    return [stems.dictionary_encode(), normalised.dictionary_encode()]


def _count_documents(texts: pa.Array, is_toxic: pa.Array) -> Columns:
    words = Words.of(texts)
    labels = is_toxic.to_numpy(zero_copy_only=False)
    counts = []
    for level, terms in enumerate(_extract_terms(words)):
        n_terms = len(terms.dictionary)
        doc_terms = pc.unique(
            terms.indices.to_numpy()[words.codes] + words.owners * n_terms
        ).to_numpy()
        doc_indices, codes = np.divmod(doc_terms, max(n_terms, 1))
        columns = {
            "level": np.full(n_terms, level),
            "term": terms.dictionary,
            "n_all": np.bincount(codes, minlength=n_terms),
            "n_toxic": np.bincount(codes[labels[doc_indices]], minlength=n_terms),
        }
        counts.append(pa.record_batch(columns))
    return pa.concat_batches(counts)


@dataclass(frozen=True)
class Lexicon:
    """Total and toxic document frequencies for each stem and word in the training data.

    A stem's toxic rate is smoothed towards the corpus-wide ``toxic_share`` with a pseudocount, the
    *prior weight*. A word's rate is smoothed towards its stem's with the same weight, so rare and
    unseen word forms back off to the stem. Terms that occur in only one document are ignored.
    """

    levels: list[pa.Table]
    toxic_share: float

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Fit on a bounded table of ``text`` and ``is_toxic``; its size also bounds the result."""
        schema = "level INT, term STRING, n_all BIGINT, n_toxic BIGINT"
        counts = (
            flat_map_texts(examples, _count_documents, schema, "is_toxic")
            .groupBy("level", "term")
            .agg(
                F.expr("int(sum(n_all)) AS n_all"),
                F.expr("int(sum(n_toxic)) AS n_toxic"),
            )
            .where(f"n_all >= {_MIN_DOCUMENTS}")
            .toArrow()
        )
        stems, words = (
            counts.filter(pc.field("level") == n).combine_chunks() for n in (0, 1)
        )
        n_toxic, n_all = (stems[name].to_numpy().sum() for name in ("n_toxic", "n_all"))
        return cls([stems, words], (n_toxic + 1) / (n_all + 2))

    def log_odds(
        self,
        words: Words,
        prior_weights: Sequence[float],
        train_labels: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each word's log-odds relative to the corpus, per prior weight; 0 is neutral.

        If ``train_labels`` is given, the texts are training documents and are scored leave-one-out.
        """
        counts = []
        weights = np.array(prior_weights)[:, None]
        for terms, table in zip(_extract_terms(words), self.levels, strict=True):
            indices = pc.index_in(terms.dictionary, value_set=table["term"]).take(
                terms.indices
            )
            counts.append(
                [table[n].take(indices).fill_null(0).to_numpy() for n in _COUNT_COLUMNS]
            )
        if train_labels is None:
            return self._posterior(counts, weights, 0, 0)[:, words.codes]
        by_label = [self._posterior(counts, weights, 1, label) for label in (0, 1)]
        return np.stack(by_label, axis=1)[
            :, train_labels.astype(int)[words.owners], words.codes
        ]

    def _posterior(
        self, counts: list, weights: np.ndarray, n_held_out: int, n_held_out_toxic: int
    ) -> np.ndarray:
        toxic_rate = self.toxic_share
        for n_all, n_toxic in counts:
            has_min_support = n_all - n_held_out >= _MIN_DOCUMENTS
            n_all = (n_all - n_held_out) * has_min_support
            n_toxic = np.clip(n_toxic - n_held_out_toxic, 0, n_all)
            toxic_rate = (n_toxic + weights * toxic_rate) / (n_all + weights)
        return _logit(toxic_rate) - _logit(self.toxic_share)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
