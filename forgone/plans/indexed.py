"""A stored table with an incrementally maintained n-gram index.

The index only returns candidates, which a search verifies against the table. Stale postings are
therefore harmless, and an update only appends posting blocks for rows with new or changed text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.operators import search_index
from forgone.plans.clustered import replace_by_cluster_keys, read_by_cluster_keys
from forgone.session import checkpoint
from forgone.sources.layouts import KeyRanges, TableLayout
from forgone.sources.store import Release

_BLOCKS_PER_RELEASE = 2**32


@dataclass(frozen=True)
class IndexedTable:
    """A table ``name``, unique on ``key``, with an n-gram ``index`` table over its ``fields``."""

    name: str
    index: str
    key: str
    fields: Sequence[str]

    def write(self, release: Release, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and build its index."""
        # Checkpoint because sorting samples its input first, which would compute it twice.
        release.write(self.name, checkpoint(df), TableLayout(cluster_by=(self.key,)))
        release.write(
            self.index,
            self._all_postings(release),
            TableLayout(cluster_by=("gram", "block")),
        )

    def update(
        self, release: Release, source_df: DataFrame, keys: Lookup | None = None
    ) -> None:
        """Replace the rows matching ``keys``, or all rows if None, with ``source_df``.

        Only changed rows are written, and only rows with new or changed text are indexed.
        """
        changes_df = replace_by_cluster_keys(
            release, self.name, keys, source_df, [self.key]
        )
        unchanged_conditions = (
            f"was.{name} <=> now.{name}" for name in self.fields if name != self.key
        )
        is_indexed = " AND ".join(["was IS NOT NULL", *unchanged_conditions])
        unindexed_df = changes_df.where(f"now IS NOT NULL AND NOT ({is_indexed})")
        if unindexed_df.isEmpty():
            return
        if not self._is_packed(release):
            release.write(
                self.index, self._all_postings(release), release.layout(self.index)
            )
        else:
            postings_df = self._postings_of(
                release, unindexed_df.select(self.key, "now.*")
            )
            release.append(
                self.index, postings_df, rebuild=lambda: self._all_postings(release)
            )

    def postings(self, release: Release, search_terms: Sequence[str]) -> DataFrame:
        """Read the posting lists needed to look up ``search_terms``."""
        grams = (gram for term in search_terms for gram in search_index.grams_of(term))
        gram_ranges = KeyRanges.of_values("gram", [search_index.EMPTY_GRAM, *grams])
        postings_df = release.read_ranges(self.index, gram_ranges)
        return (
            search_index.unpack_posting_lists(postings_df)
            if self._is_packed(release)
            else postings_df
        )

    def candidates(self, release: Release, search_terms: Sequence[str]) -> DataFrame:
        """Return a superset of the rows containing any term. An empty term forces a full scan."""
        if not all(map(search_index.grams_of, search_terms)):
            return release.read(self.name)
        candidate_keys_df = search_index.candidates(
            self.postings(release, search_terms), search_terms, self.key
        )
        return read_by_cluster_keys(
            release, self.name, Lookup.measure(candidate_keys_df)
        )

    def _is_packed(self, release: Release) -> bool:
        """Check whether the index is packed. Plain key lists are read as is until it changes."""
        return "bits" in release.read(self.index).columns

    def _postings_of(self, release: Release, df: DataFrame) -> DataFrame:
        """Build posting lists with release-specific block ids, as lists are intersected by block."""
        postings_df = checkpoint(
            search_index.build_packed_posting_lists(df, self.key, self.fields)
        )
        return postings_df.withColumn(
            "block", F.col("block") + release.number * _BLOCKS_PER_RELEASE
        )

    def _all_postings(self, release: Release) -> DataFrame:
        return self._postings_of(release, release.read(self.name))
