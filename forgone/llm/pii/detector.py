"""Classify candidate PII spans with boosted trees and redact the accepted spans."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.llm.execution import Columns, sanitised_text, with_text_columns
from forgone.llm.learning import Calibration, bounded_sample
from forgone.llm.pii.boosting import BoostedTrees
from forgone.llm.pii.candidates import KINDS, Span, find_candidate_spans, certain_spans
from forgone.llm.pii.features import extract_features

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"

_HOLD_OUT_EVERY = 4
_CANDIDATES_PER_BATCH = 8192
# Sorted so that F-score ties resolve to the threshold closest to 0.5.
_THRESHOLDS = sorted(
    (n / 20 for n in range(4, 20)), key=lambda threshold: abs(threshold - 0.5)
)


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated boosted-tree classifier with a redaction threshold for each PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated_df: DataFrame, max_rows: int = 20_000, recall_weight: float = 2.0
    ) -> Self:
        """Train on at most ``max_rows`` rows of ``text`` with complete ground-truth ``spans``.

        A candidate is labelled positive if it exactly matches a ground-truth span. A quarter of
        the texts are held out to calibrate the probabilities and tune each kind's threshold by
        F-beta score, with ``recall_weight`` as beta. The model never predicts a kind that has no
        positive candidate in the held-out set.
        """
        sample = annotated_df.select(sanitised_text().alias("text"), "spans")
        sample = bounded_sample(sample, "text", max_rows).toArrow()
        texts = sample["text"].to_pylist()
        true_spans = [
            {Span(**span) for span in spans or ()}
            for spans in sample["spans"].to_pylist()
        ]
        candidates = _flatten_with_row_index(
            find_candidate_spans(sample["text"].combine_chunks())
        )
        features = extract_features((texts[row], span) for row, span in candidates)
        labels = np.array([span in true_spans[row] for row, span in candidates], bool)
        is_held_out = np.array(
            [row % _HOLD_OUT_EVERY == 0 for row, _ in candidates], bool
        )

        trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
        margins = trees.margins(features)
        calibration = Calibration.fit(margins[is_held_out], labels[is_held_out])
        probabilities = calibration.probabilities(margins)
        thresholds = {}
        for kind in KINDS:
            eval_mask = is_held_out & np.array(
                [span.kind == kind for _, span in candidates], bool
            )
            thresholds[kind] = _select_threshold(
                probabilities[eval_mask], labels[eval_mask], recall_weight
            )
        return cls(trees, calibration, thresholds)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Detect and redact PII in the full ``text`` of each row. Adds three columns:

        - ``certain_spans``: well-formed email and IP addresses, card and phone numbers.
        - ``spans``: those plus the candidates the model selected, sorted by kind and then start.
        - ``redacted_text``: the text with each span replaced by a tag such as ``[EMAIL]``.
          Overlapping spans are merged under the tag of the first.

        Null text is treated as empty and has no spans. Text without spans is returned unchanged.
        Rows are processed independently, without a shuffle.
        """
        schema = f"certain_spans {SPANS_TYPE}, spans {SPANS_TYPE}, redacted_text STRING"
        detections_df = with_text_columns(docs, self._find, schema)
        return detections_df.withColumn(
            "redacted_text", F.coalesce("redacted_text", sanitised_text())
        )

    def _find(self, texts: pa.Array) -> Columns:
        high_confidence = certain_spans(texts)
        candidates = _flatten_with_row_index(find_candidate_spans(texts))
        rows = {row for row, _ in candidates} | {
            row for row, _ in _flatten_with_row_index(high_confidence)
        }
        text_by_row = {row: texts[row].as_py() for row in rows}

        accepted = {row: [] for row in rows}
        for offset in range(0, len(candidates), _CANDIDATES_PER_BATCH):
            batch = candidates[offset : offset + _CANDIDATES_PER_BATCH]
            margins = self.trees.margins(
                extract_features((text_by_row[row], span) for row, span in batch)
            )
            probabilities = self.calibration.probabilities(margins).tolist()
            for (row, span), probability in zip(batch, probabilities, strict=True):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append((probability, span))

        spans = [[] for _ in high_confidence]
        redacted = [None] * len(texts)
        for row, text in text_by_row.items():
            spans[row] = _select_spans(high_confidence[row], accepted[row], len(text))
            redacted[row] = _redact_spans(text, spans[row]) if spans[row] else None
        return {
            "certain_spans": high_confidence,
            "spans": spans,
            "redacted_text": redacted,
        }


def _flatten_with_row_index(spans: list[list[Span]]) -> list[tuple[int, Span]]:
    return [(row, span) for row, row_spans in enumerate(spans) for span in row_spans]


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    def f_score(threshold: float) -> float:
        predictions = probabilities >= threshold
        return np.sum(predictions & labels) / (
            recall_weight**2 * labels.sum() + predictions.sum()
        )

    return max(_THRESHOLDS, key=f_score) if labels.any() else np.inf


def _select_spans(
    high_confidence: list[Span], accepted: list[tuple[float, Span]], n_chars: int
) -> list[Span]:
    """Return the high-confidence spans plus each accepted candidate that covers additional text.

    Candidates are added greedily, in descending order of probability.
    """
    covered = np.zeros(n_chars, bool)
    for span in high_confidence:
        covered[span.start : span.end] = True
    selected = list(high_confidence)
    for _, span in sorted(accepted, reverse=True):
        if not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            selected.append(span)
    return sorted(
        selected, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
