"""Shared classifier utilities: bounded training samples and probability calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OVERSAMPLE_ROWS = 100
_NEWTON_STEPS = 100
_RIDGE = 1e-3


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows by a hash of ``key``.

    Rows are prefiltered to about twice that number. Otherwise every task would emit its own
    ``max_rows`` rows, and the input to the final merge would grow with the table.
    """
    key_hash = F.xxhash64(key)
    fraction = (2 * max_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    candidates = df.where(key_hash / 2.0**64 + 0.5 <= fraction).distinct()
    return candidates.orderBy(key_hash, *df.columns).limit(max_rows)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join ``docs`` with a :func:`bounded_sample` of ``labels`` on ``doc_id``.

    The size limit allows a broadcast join, which avoids shuffling the texts.
    """
    return docs.join(F.broadcast(bounded_sample(labels, "doc_id", max_rows)), "doc_id")


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0.0, -margins))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic curve that maps raw classifier scores to probabilities."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, values: np.ndarray, is_positive: np.ndarray) -> Self:
        """Fit the curve to the classifier's scores on held-out rows.

        Label smoothing keeps the coefficients finite when the classes are perfectly separable.
        """
        n_positive = np.count_nonzero(is_positive)
        n_negative = len(values) - n_positive
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([values, np.ones(len(values))])

        def loss(weights: np.ndarray) -> float:
            margins = inputs @ weights
            cross_entropy = np.sum(np.logaddexp(0.0, margins) - targets * margins)
            return cross_entropy + _RIDGE * weights @ weights / 2

        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            fitted = logistic(inputs @ weights)
            hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + _RIDGE * np.eye(2)
            step = np.linalg.solve(
                hessian, inputs.T @ (fitted - targets) + _RIDGE * weights
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*weights.tolist())

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each raw score."""
        return logistic(self.slope * values + self.intercept)

    def log_loss(self, values: np.ndarray, is_positive: np.ndarray) -> float:
        """Return the negative log-likelihood of the labels."""
        margins = self.slope * values + self.intercept
        return float(
            np.sum(np.logaddexp(0.0, np.where(is_positive, -margins, margins)))
        )
