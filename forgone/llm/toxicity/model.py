"""Train the toxicity model on labelled documents and score a corpus with it."""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgone.llm.execution import (
    Columns,
    flat_map_texts,
    sanitised_text,
    with_text_columns,
)
from forgone.llm.learning import Calibration, sample_labelled_docs
from forgone.llm.toxicity.lexicon import Lexicon
from forgone.llm.toxicity.segments import (
    NullDistribution,
    max_segment_score,
    find_maximal_segments,
)
from forgone.llm.words import Words, sizes_to_offsets
from forgone.session import checkpoint

_PASSAGES_SCHEMA = (
    "toxic_passages ARRAY<STRUCT<start: BIGINT, end: BIGINT, e_value: DOUBLE>>"
)
_SCORES_SCHEMA = "draw BIGINT, is_toxic BOOLEAN, n_words BIGINT, values ARRAY<DOUBLE>"


@dataclass(frozen=True)
class ToxicityModel:
    """Detects toxic passages and converts their scores to a document-level probability.

    A word's score is its log-odds minus ``word_cost``. This penalty ends a passage where toxic
    words become sparse, and keeps weak language or topic bias from accumulating into a passage.
    A maximal segment is a passage if its E-value is at most ``max_e_value``. E-values scale with
    text length, so a long non-toxic text is no more likely to be flagged than a short one.
    """

    lexicon: Lexicon
    prior_weight: float
    word_cost: float
    max_e_value: float = 1.0
    chance: NullDistribution = NullDistribution()
    calibration: Calibration = Calibration(0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 50_000,
        max_bytes: int = 128 * 2**20,
        prior_weights: Sequence[float] = (1.0, 4.0, 16.0),
        word_costs: Sequence[float] = (0.5, 1.0, 1.5, 2.0, 2.5),
        max_e_values: Sequence[float] = (0.001, 0.01, 0.05),
    ) -> Self:
        """Train on the texts in ``docs`` that have a ``toxic`` label of 0 or 1 in ``labels``.

        The sample is capped at ``max_rows`` whole documents and ``max_bytes`` of text, which
        bounds the model size. Texts are deduplicated and labelled toxic if any duplicate is. Rows
        with a null id or label are ignored, and rows with the same id get the same label. If
        either class is missing, the model predicts the smoothed toxic rate for every text.

        Hyperparameters are selected from the given candidates by leave-one-out log-loss on the
        same sample. Labels outside the sample have no effect.
        """
        examples = _sample_training_data(docs, labels, max_rows, max_bytes)
        lexicon = Lexicon.fit(examples)
        models = [
            cls(lexicon, *params)
            for params in itertools.product(prior_weights, word_costs)
        ]
        is_toxic, n_words, best_scores = _score_leave_one_out(
            examples, models, _compute_best_scores
        )
        if len(set(is_toxic)) < 2:
            odds = (is_toxic.sum() + 1) / ((~is_toxic).sum() + 2)
            calibration = Calibration(0.0, math.log(odds))
            return replace(
                models[0], max_e_value=max_e_values[0], calibration=calibration
            )

        models = [
            replace(
                model,
                chance=NullDistribution.fit(scores[~is_toxic], n_words[~is_toxic]),
            )
            for model, scores in zip(models, best_scores, strict=True)
        ]
        log_surprisals = [
            _log_scale_surprisal(model.chance.surprise(scores, n_words), scores)
            for model, scores in zip(models, best_scores, strict=True)
        ]
        best_model = _select_best_calibrated_model(models, log_surprisals, is_toxic)
        models = [
            replace(best_model, max_e_value=threshold) for threshold in max_e_values
        ]
        is_toxic, _, evidence = _score_leave_one_out(
            examples, models, _compute_evidence
        )
        return _select_best_calibrated_model(models, evidence, is_toxic)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity`` (0 to 1) and ``toxic_passages``, computed from the full ``text``.

        Passages are end-exclusive code point ranges. A null or empty text has no passages and
        scores like a single non-toxic word. Each row's score depends only on its text, so no
        shuffle is needed.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            result = broadcast_model.value.scan(Words.of(texts))
            return {
                **result,
                "toxicity": broadcast_model.value.calibration.probabilities(
                    result["evidence"]
                ),
            }

        return with_text_columns(
            docs, score_batch, f"toxicity DOUBLE, {_PASSAGES_SCHEMA}"
        )

    def scan(self, words: Words, own_labels: np.ndarray | None = None) -> Columns:
        """Return each text's ``toxic_passages`` and ``evidence`` (log-scaled total surprisal).

        A text with no passages falls back to the surprisal of its highest-scoring segment.
        """
        scores = (
            self.lexicon.log_odds(words, [self.prior_weight], own_labels)[0]
            - self.word_cost
        )
        min_surprisal = -math.log(self.max_e_value)
        best_scores, evidence, passages = [], [], []
        for offset, n_words in zip(
            words.offsets[:-1].tolist(), words.sizes.tolist(), strict=True
        ):
            text_scores = scores[offset : offset + n_words]
            best_scores.append(max_segment_score(text_scores))
            best_surprisal = self.chance.surprise(best_scores[-1], n_words)
            segments = (
                find_maximal_segments(text_scores)
                if best_surprisal >= min_surprisal
                else []
            )
            significant = [
                (offset + start, offset + stop, surprisal)
                for start, stop, segment_score in segments
                if (surprisal := self.chance.surprise(segment_score, n_words))
                >= min_surprisal
            ]
            passages.append(significant)
            evidence.append(
                sum(surprisal for *_, surprisal in significant) or best_surprisal
            )
        return {
            "evidence": _log_scale_surprisal(np.array(evidence), np.array(best_scores)),
            "toxic_passages": _passages_to_arrow(words, passages),
        }


Models = Sequence[ToxicityModel]


def _log_scale_surprisal(surprisals: np.ndarray, best_scores: np.ndarray) -> np.ndarray:
    return np.log1p(np.maximum(surprisals, 0) * (best_scores > 0))


def _compute_best_scores(
    models: Models, words: Words, own_labels: np.ndarray
) -> np.ndarray:
    """Return the maximum segment score per text and model. All models must share a lexicon."""
    weights, weight_indices = np.unique(
        [model.prior_weight for model in models], return_inverse=True
    )
    costs = np.array([[model.word_cost] for model in models])
    log_odds = models[0].lexicon.log_odds(words, weights, own_labels)
    log_odds_by_text = np.split(log_odds, words.offsets[1:-1], axis=1)
    return np.array(
        [
            max_segment_score(text_log_odds[weight_indices] - costs)
            for text_log_odds in log_odds_by_text
        ]
    )


def _compute_evidence(
    models: Models, words: Words, own_labels: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [model.scan(words, own_labels)["evidence"] for model in models]
    )


def _score_leave_one_out(
    examples: DataFrame, models: Models, score_fn: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the examples' labels, word counts and leave-one-out scores under each model."""
    broadcast_models = examples.sparkSession.sparkContext.broadcast(models)

    def score_batch(
        texts: pa.Array, is_toxic: pa.Array, text_hashes: pa.Array
    ) -> Columns:
        words = Words.of(texts)
        scores = score_fn(
            broadcast_models.value, words, is_toxic.to_numpy(zero_copy_only=False)
        )
        return {
            "draw": text_hashes,
            "is_toxic": is_toxic,
            "n_words": words.sizes,
            "values": list(scores),
        }

    results = (
        flat_map_texts(examples, score_batch, _SCORES_SCHEMA, "is_toxic", "draw")
        .toArrow()
        .sort_by("draw")
    )
    scores = (
        results["values"].combine_chunks().flatten().to_numpy().reshape(-1, len(models))
    )
    return results["is_toxic"].to_numpy(), results["n_words"].to_numpy(), scores.T


def _select_best_calibrated_model(
    models: Models, model_scores: Sequence, is_toxic: np.ndarray
) -> ToxicityModel:
    """Calibrate each model on its scores and return the one with the lowest log-loss."""
    curves = [Calibration.fit(scores, is_toxic) for scores in model_scores]
    losses = [
        curve.log_loss(scores, is_toxic)
        for curve, scores in zip(curves, model_scores, strict=True)
    ]
    best_index = np.argmin(np.round(losses, 6))
    return replace(models[best_index], calibration=curves[best_index])


def _passages_to_arrow(
    words: Words, passages: list[list[tuple[int, int, float]]]
) -> pa.Array:
    starts, stops, surprisals = (
        np.array([p for text_passages in passages for p in text_passages])
        .reshape(-1, 3)
        .T
    )
    ranges = words.char_ranges(starts.astype(int), stops.astype(int))
    structs = pa.StructArray.from_arrays(
        [*ranges, np.exp(-surprisals)], ["start", "end", "e_value"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.array(list(map(len, passages)))), structs
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.selectExpr("doc_id", "boolean(toxic) AS is_toxic")
    deduplicated = checkpoint(
        sample_labelled_docs(
            docs.select("doc_id", sanitised_text().alias("text")),
            valid_labels,
            max_rows,
        )
        .groupBy("text")
        .agg(F.max("is_toxic").alias("is_toxic"))
    ).withColumn("draw", F.xxhash64("text"))
    # The unpartitioned window runs in a single task, but over at most max_rows document sizes.
    within_budget = (
        deduplicated.selectExpr("draw", "octet_length(text) AS n_bytes")
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("used", F.sum("n_bytes").over(Window.orderBy("draw")))
        .where(F.col("used") <= max_bytes)
    )
    hash_cutoff = within_budget.agg(F.max("draw")).first()[0]
    return deduplicated.where(F.col("draw") <= F.lit(hash_cutoff))
