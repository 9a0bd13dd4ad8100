"""The threshold algorithm of Fagin, Lotem and Naor (PODS 2001), for integer inner products.

Each dimension has a list of the candidates sorted by that component. An anchor scans the lists in
descending order for its positive components and ascending order for its negative ones, and scores
each candidate it sees by looking up the full vector. The components at the current depth give the
*threshold*, an upper bound on the score of any unseen candidate.

The anchors in a block scan in lockstep and share the candidates they see, so each vector is looked
up only once. Each anchor has its own threshold and terminates as early as that allows.
"""

from typing import NamedTuple

import numpy as np

_INITIAL_DEPTH = 4
_INITIAL_LOOKUPS = 16
_SCORES_PER_BATCH = 2**19
_MAX_EXACT_DOUBLE_INT = 2**53


class Ranking(NamedTuple):
    """Search hits, ordered by anchor, window and rank.

    ``anchors`` and ``windows`` are indices into the search arguments. ``n_met`` is the number of
    candidates scored for each anchor.
    """

    anchors: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    n_met: np.ndarray


class SortedLists:
    """A block of candidates, indexed for sorted and random access.

    Each anchor can exclude candidates by one value in ``tags``, such as its own label.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tags: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._tags = tags
        self._ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._descending = self._ascending[:, ::-1]

    def top_in_windows(
        self,
        anchors: np.ndarray,
        excluded_tags: np.ndarray,
        windows: np.ndarray,
        k: int,
    ) -> Ranking:
        """Return the top ``k`` candidates per anchor and window, skipping the anchor's excluded tag.

        ``windows`` has the same number of (low, high) pairs for every anchor. Candidates are ranked
        by descending score, with ties broken by lowest id. A window is final once the threshold is
        strictly below its k-th score, or below its lower bound if it has fewer than ``k`` hits. At
        equality, an unseen candidate could still win the tie-break on id.
        """
        n_candidates = len(self._ids)
        top_k = _TopKTracker(windows, k)
        n_seen = np.zeros(len(anchors), np.int64)
        is_seen = np.zeros(n_candidates, bool)
        active = np.flatnonzero(top_k.is_possible.any(axis=1))
        depth = 0
        while len(active) and not is_seen.all():
            depth_range = slice(
                depth, depth := min(max(2 * depth, _INITIAL_DEPTH), n_candidates)
            )
            queries = anchors[active]
            pending = np.flatnonzero(
                self._sorted_access(queries, depth_range) & ~is_seen
            )
            while len(pending):
                # Cap the batch at the number already scored, so only about k pass each window's cutoff.
                n_scored = max(n_seen[active[0]], _INITIAL_LOOKUPS)
                batch, pending = np.split(
                    pending, [min(n_scored, _SCORES_PER_BATCH // len(queries) + 1)]
                )
                scores = _inner_products(queries, self._vectors[batch])
                is_allowed = excluded_tags[active, None] != self._tags[batch]
                top_k.offer(active, self._ids[batch], scores, is_allowed)
                is_seen[batch] = True
                n_seen[active] += len(batch)
            active = active[top_k.could_take(active, self._thresholds(queries, depth))]
        return Ranking(*top_k.hits(), n_seen)

    def _sorted_access(self, anchors: np.ndarray, depth_range: slice) -> np.ndarray:
        """Return a mask of the candidates within ``depth_range`` of the sorted lists.

        The sign of each anchor component sets the scan direction. If all anchors are zero vectors,
        every candidate ties, so all of them must be visited.
        """
        is_accessed = np.full(len(self._ids), not anchors.any())
        is_accessed[self._descending[(anchors > 0).any(axis=0), depth_range]] = True
        is_accessed[self._ascending[(anchors < 0).any(axis=0), depth_range]] = True
        return is_accessed

    def _thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        dimensions = np.arange(anchors.shape[1])
        upper_bounds = self._vectors[self._descending[:, depth - 1], dimensions]
        lower_bounds = self._vectors[self._ascending[:, depth - 1], dimensions]
        return (anchors * np.where(anchors > 0, upper_bounds, lower_bounds)).sum(axis=1)


def _inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using the much faster float64 unless a sum could round."""
    max_abs = (int(np.abs(matrix).max(initial=0)) for matrix in (anchors, candidates))
    fits_in_double = (
        next(max_abs) * next(max_abs) * anchors.shape[1] <= _MAX_EXACT_DOUBLE_INT
    )
    dtype = np.float64 if fits_in_double else np.int64
    return (anchors.astype(dtype) @ candidates.astype(dtype).T).astype(np.int64)


class _TopKTracker:
    """The running top ``k`` of each window, and the cutoff score that a new candidate must reach."""

    def __init__(self, windows: np.ndarray, k: int):
        self._bars = windows[..., 0].copy()
        self._ceilings = windows[..., 1]
        self.is_possible = self._bars <= self._ceilings
        self._ids, self._scores = np.zeros((2, *self._bars.shape, k), np.int64)
        self._is_taken = np.zeros(self._ids.shape, bool)

    def could_take(self, anchors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return whether each anchor has a window that could accept a score up to its threshold."""
        meets_cutoff = thresholds[:, None] >= self._bars[anchors]
        return (meets_cutoff & self.is_possible[anchors]).any(axis=1)

    def offer(
        self,
        anchors: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray,
    ) -> None:
        """Update the top k from a ``scores`` matrix with one row per anchor and one column per id."""
        for window in range(self._bars.shape[1]):
            is_eligible = is_allowed & (scores >= self._bars[anchors, window, None])
            is_eligible &= scores <= self._ceilings[anchors, window, None]
            rows, columns = np.divmod(np.flatnonzero(is_eligible), len(ids))
            self._merge(window, anchors[rows], ids[columns], scores[rows, columns])

    def _merge(
        self, window: int, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        top_ids = self._ids[:, window]
        top_scores = self._scores[:, window]
        is_filled = self._is_taken[:, window]
        cutoffs = self._bars[:, window]
        # Duplicate vectors can all tie with the k-th hit. Prune those that lose on id before sorting.
        is_pruned = (
            is_filled[anchors, -1]
            & (scores == cutoffs[anchors])
            & (ids > top_ids[anchors, -1])
        )
        updated_anchors = np.unique(anchors[~is_pruned])
        rows, ranks = np.nonzero(is_filled[updated_anchors])
        existing_anchors = updated_anchors[rows]
        anchors = np.concatenate([existing_anchors, anchors[~is_pruned]])
        ids = np.concatenate([top_ids[existing_anchors, ranks], ids[~is_pruned]])
        scores = np.concatenate(
            [top_scores[existing_anchors, ranks], scores[~is_pruned]]
        )

        order = np.lexsort((ids, -scores, anchors))
        ranks = np.arange(len(order)) - np.searchsorted(anchors[order], anchors[order])
        in_top_k = ranks < is_filled.shape[1]
        selected = order[in_top_k]
        slots = (anchors[order[in_top_k]], ranks[in_top_k])
        top_ids[slots], top_scores[slots], is_filled[slots] = (
            ids[selected],
            scores[selected],
            True,
        )
        full_anchors = updated_anchors[is_filled[updated_anchors, -1]]
        cutoffs[full_anchors] = top_scores[full_anchors, -1]

    def hits(self) -> tuple[np.ndarray, ...]:
        """Return the anchor, window, id and score of every filled slot."""
        anchors, windows, _ = np.nonzero(self._is_taken)
        return anchors, windows, self._ids[self._is_taken], self._scores[self._is_taken]
