"""A NumPy-backed open-addressing hash table with vectorized batch insertion of n-grams."""

from collections.abc import Callable

import numpy as np

from forgone.llm.importance.ranges import ByteRanges

_EMPTY_SLOT = -1


class NgramTable:
    """Hash table with one slot per distinct value in ``ngrams``.

    ``slots`` maps each occurrence to its slot. ``buckets`` and ``counts`` are indexed by slot, so
    the bucket is computed once per distinct n-gram. The load factor is at most 0.5. N-grams share
    a slot only if their bytes are equal, even when their hashes collide.
    """

    def __init__(
        self,
        ngrams: ByteRanges,
        n_buckets: int,
        hash_fn: Callable[[ByteRanges], np.ndarray] = ByteRanges.xxhash64,
    ):
        capacity = 1 << (2 * len(ngrams)).bit_length()
        self._keys = np.zeros(capacity, np.uint64)
        self._holders = np.full(capacity, _EMPTY_SLOT, np.int32)
        self.slots = self._intern(ngrams, hash_fn(ngrams))
        self.counts = np.bincount(self.slots, minlength=capacity)

        distinct = np.flatnonzero(self._holders[self.slots] == np.arange(len(ngrams)))
        self.buckets = np.zeros(capacity, np.int32)
        self.buckets[self.slots[distinct]] = ngrams[distinct].crc32() % n_buckets

    def _intern(self, ngrams: ByteRanges, keys: np.ndarray) -> np.ndarray:
        """Assign slots by linear probing, advancing all pending occurrences in each round.

        If several occurrences probe the same empty slot, one becomes its occupant. An occurrence
        is resolved if it is the occupant or equals it, compared first by hash and then by bytes.
        """
        mask = len(self._keys) - 1
        slots = np.empty(len(ngrams), np.int64)
        pending = np.arange(len(ngrams))
        probes = (keys & np.uint64(mask)).astype(np.int64)
        while len(pending):
            is_free = self._holders[probes] == _EMPTY_SLOT
            claimed = probes[is_free]
            self._holders[claimed] = pending[is_free]
            self._keys[claimed] = keys[self._holders[claimed]]

            occupants = self._holders[probes]
            resolved = occupants == pending
            same_hash = np.flatnonzero(
                ~resolved & (self._keys[probes] == keys[pending])
            )
            resolved[same_hash] = ngrams[pending[same_hash]].equal(
                ngrams[occupants[same_hash]]
            )
            slots[pending[resolved]] = probes[resolved]
            pending = pending[~resolved]
            probes = (probes[~resolved] + 1) & mask
        return slots

    def gather(self, bucket_values: np.ndarray) -> np.ndarray:
        """Look up each occurrence's bucket in ``bucket_values``."""
        return bucket_values[self.buckets[self.slots]]
