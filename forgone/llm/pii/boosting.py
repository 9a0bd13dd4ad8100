"""Gradient-boosted trees trained on a bounded sample and stored as arrays for use in any task."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from forgone.llm.learning import logistic

_MAX_BINS = 32
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree: at each level, node ``n`` has the children ``2n`` and ``2n + 1``."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaves: np.ndarray

    def values(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(rows), np.intp)
        for features, thresholds in self.levels:
            nodes = _route_to_children(rows, nodes, features, thresholds)
        return self.leaves[nodes]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble fitted sequentially by Newton steps on the logistic loss."""

    trees: list[_Tree]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit a binary classifier to the feature matrix ``rows`` and its ``labels``."""
        if not len(rows):
            return cls([])
        bin_edges = np.stack([_compute_bin_edges(column) for column in rows.T])
        bins = np.stack(list(map(np.searchsorted, bin_edges, rows.T)))
        margins, trees = np.zeros(len(rows)), []
        for _ in range(n_trees):
            probabilities = logistic(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            nodes, levels = np.zeros(len(rows), np.intp), []
            for level in range(depth):
                features, split_bins = _find_best_splits(
                    bins, nodes, 2**level, gradients, hessians
                )
                levels.append((features, bin_edges[features, split_bins]))
                nodes = _route_to_children(rows, nodes, *levels[-1])
            grad_sum, hess_sum = (
                np.bincount(nodes, w, 2**depth) for w in (gradients, hessians)
            )
            trees.append(
                _Tree(levels, -learning_rate * grad_sum / (hess_sum + _LEAF_PENALTY))
            )
            margins += trees[-1].leaves[nodes]
        return cls(trees)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class for each row."""
        return sum((tree.values(rows) for tree in self.trees), np.zeros(len(rows)))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edge of each bin. The last is infinite, so a node can remain unsplit."""
    values = np.unique(column)
    if len(values) >= _MAX_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _MAX_BINS), method="lower")
        )
    midpoints = (values[:-1] + values[1:]) / 2
    return np.append(midpoints, np.full(_MAX_BINS - len(midpoints), np.inf))


def _route_to_children(
    rows: np.ndarray, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 2 * nodes + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature index and the left child's last bin."""
    histogram_indices = nodes * _MAX_BINS + bins

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        sums = np.stack(
            [
                np.bincount(row, weights, n_nodes * _MAX_BINS)
                for row in histogram_indices
            ]
        )
        return sums.reshape(len(bins), n_nodes, _MAX_BINS).cumsum(axis=2).swapaxes(0, 1)

    left_grad = compute_left_sums(gradients)
    left_hess = compute_left_sums(hessians)
    gains = left_grad**2 / (left_hess + _LEAF_PENALTY)
    gains += (left_grad[..., -1:] - left_grad) ** 2 / (
        left_hess[..., -1:] - left_hess + _LEAF_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _MAX_BINS)
