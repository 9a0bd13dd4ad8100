"""Maximum-scoring segments of a sequence and the null distribution of their scores."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.typing import ArrayLike

_DECAYS = np.geomspace(0.1, 10.0, 200)


class _Candidate(NamedTuple):
    start: int
    stop: int
    low: float
    high: float
    lower_before: int


def max_segment_score(scores: np.ndarray) -> np.ndarray | float:
    """Return the maximum subarray sum along the last axis. The empty subarray scores 0."""
    prefix_sums = np.cumsum(scores, axis=-1)
    return np.max(
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=-1),
        axis=-1,
        initial=0,
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, score)`` for every maximal-scoring segment.

    These are the best segment and, recursively, the best segments to its left and right.

    Uses the linear-time algorithm of Ruzzo and Tompa (ISMB 1999). ``low`` and ``high`` are the
    prefix sums before and after a candidate. ``lower_before`` is the index of the nearest earlier
    candidate with a smaller ``low``, which lets the search skip the candidates in between.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_runs = np.flatnonzero(
        np.diff(scores > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    candidates: list[_Candidate] = []
    for (start, stop), (low, high) in zip(
        positive_runs.tolist(), prefix_sums[positive_runs].tolist(), strict=True
    ):
        prev_index = len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].lower_before
            if prev_index < 0 or candidates[prev_index].high >= high:
                break
            previous = candidates[prev_index]
            del candidates[prev_index:]
            start = previous.start
            low = previous.low
            prev_index = previous.lower_before
        candidates.append(_Candidate(start, stop, low, high, prev_index))
    return [
        (segment.start, segment.stop, segment.high - segment.low)
        for segment in candidates
    ]


@dataclass(frozen=True)
class NullDistribution:
    """The extreme-value distribution of Karlin and Altschul (PNAS 1990).

    A non-toxic text of n words is expected to contain ``rate * n * exp(-decay * s)`` segments
    scoring at least s. This expected count is the *E-value* of a segment with score s.
    """

    decay: float = 1.0
    log_rate: float = 0.0

    @classmethod
    def fit(cls, best_scores: np.ndarray, n_words: np.ndarray) -> Self:
        """Fit by maximum likelihood to the highest segment score of each non-toxic text."""
        if not len(best_scores):
            return cls()
        log_sizes = np.log(np.maximum(n_words, 1))
        log_sums = [
            np.logaddexp.reduce(log_sizes - decay * best_scores) for decay in _DECAYS
        ]
        log_rates = np.log(len(best_scores)) - np.array(log_sums)
        best_index = np.argmax(
            np.log(_DECAYS) + log_rates - _DECAYS * best_scores.mean()
        )
        return cls(float(_DECAYS[best_index]), float(log_rates[best_index]))

    def surprise(self, score: ArrayLike, n_words: ArrayLike) -> ArrayLike:
        """Return a segment's surprisal, the negative logarithm of its E-value."""
        return self.decay * score - self.log_rate - np.log(np.maximum(n_words, 1))
