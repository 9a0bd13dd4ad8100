"""Filter and verify the candidate pairs in a bounded-size tile using bitsets."""

import numpy as np
import pyarrow as pa

from forgone.llm.execution import Columns
from forgone.llm.words import sizes_to_offsets

_WORDS_PER_BATCH = 2**20


def find_tile_links(tile: pa.Table, min_percent: int, spanning_only: bool) -> Columns:
    """Find similar pairs between the two chunks of ``tile``, or within its only chunk.

    With ``spanning_only``, return only a spanning forest that connects the same documents.
    """
    tile = tile.sort_by("doc_id")
    ids, sizes, chunks = (tile[name].to_numpy() for name in ("doc_id", "size", "chunk"))
    shared = tile["shared"].combine_chunks()
    n_shared = shared.value_lengths().to_numpy()
    n_prefix = tile["n_prefix"].to_numpy()
    set_indices = np.repeat(np.arange(len(ids)), n_shared)
    shingles = shared.flatten().dictionary_encode().indices.to_numpy()

    is_diagonal = tile["low_chunk"][0] == tile["high_chunk"][0]
    is_candidate = (ids[:, None] < ids) & (is_diagonal | (chunks[:, None] != chunks))
    is_candidate &= 100 * np.minimum.outer(
        sizes, sizes
    ) >= min_percent * np.maximum.outer(sizes, sizes)
    pairs = np.stack(np.nonzero(is_candidate))

    def meets_threshold(overlaps: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        return (100 + min_percent) * overlaps >= min_percent * sizes[pairs].sum(axis=0)

    in_prefix = (
        np.arange(len(set_indices))
        < (sizes_to_offsets(n_shared)[:-1] + n_prefix)[set_indices]
    )
    prefix_overlaps = _count_shared_shingles(
        set_indices[in_prefix], shingles[in_prefix], len(ids), pairs
    )
    pairs = pairs[
        :,
        meets_threshold(
            prefix_overlaps + (n_shared - n_prefix)[pairs].max(axis=0), pairs
        ),
    ]
    overlaps = _count_shared_shingles(set_indices, shingles, len(ids), pairs)
    link_indices = np.flatnonzero(meets_threshold(overlaps, pairs))
    if spanning_only:
        link_indices = link_indices[_spanning_forest(pairs[:, link_indices], len(ids))]
    pairs, overlaps = pairs[:, link_indices], overlaps[link_indices]
    jaccard = overlaps / (sizes[pairs].sum(axis=0) - overlaps)
    return {"left_id": ids[pairs[0]], "right_id": ids[pairs[1]], "jaccard": jaccard}


def _count_shared_shingles(
    set_indices: np.ndarray, shingles: np.ndarray, n_sets: int, pairs: np.ndarray
) -> np.ndarray:
    """Count the ``shingles`` in the intersection of each pair of sets."""
    is_shared = np.bincount(shingles) > 1
    bit_indices = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    bitsets = np.zeros((n_sets, np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_indices % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitsets, (set_indices[is_shared[shingles]], bit_indices // 64), masks
    )
    n_batches = pairs.shape[1] * bitsets.shape[1] // _WORDS_PER_BATCH + 1
    counts = [
        np.bitwise_count(bitsets[left] & bitsets[right]).sum(axis=1, dtype=np.int64)
        for left, right in np.array_split(pairs, n_batches, axis=1)
    ]
    return np.concatenate(counts)


def _spanning_forest(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return a mask of the ``edges`` that form a spanning forest, using Boruvka's algorithm.

    In each round, every component selects its first outgoing edge.
    """
    components = np.arange(n_nodes)
    in_forest = np.zeros(edges.shape[1], bool)
    while len(outgoing := np.flatnonzero(components[edges[0]] != components[edges[1]])):
        first_outgoing = np.full(n_nodes, len(in_forest))
        for endpoints in edges:
            np.minimum.at(first_outgoing, components[endpoints[outgoing]], outgoing)
        for edge in first_outgoing[first_outgoing < len(in_forest)]:
            left, right = components[edges[:, edge]]
            if left != right:
                components[components == right] = left
                in_forest[edge] = True
    return in_forest
