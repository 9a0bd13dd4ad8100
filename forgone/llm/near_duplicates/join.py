"""Jaccard similarity self-join: candidate generation, verification and clustering."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgone.distributed.components import connected_components
from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import (
    salted_join,
    hint_no_broadcast,
    with_group_aggregates,
)
from forgone.llm.execution import (
    ddl_to_arrow_schema,
    to_record_batch,
    releasing_shuffles,
    unique_column_name,
)
from forgone.llm.near_duplicates.prefixes import Similarity, build_ordered_shingle_sets
from forgone.llm.near_duplicates.tiles import find_tile_links
from forgone.session import checkpoint

_LINKS_SCHEMA = "left_id BIGINT, right_id BIGINT, jaccard DOUBLE"
_SHINGLES_PER_MEMBER = 1024


class JaccardJoin:
    """Exact similarity self-join of ``docs``, with no false negatives for any data distribution.

    A *link* is a pair of documents that meets the Jaccard threshold. Documents with identical
    shingle sets are deduplicated before the join, keeping the lowest id. Prefix shingles that occur
    in at most ``max_rare`` rows are used directly as join keys, and a pair is verified once it has
    enough matches. Documents that share more frequent shingles form a candidate group around one
    of them, the *pivot*. Each group is split into chunks of about ``chunk_size`` documents, and
    each pair of chunks (a *tile*) is filtered and verified in one task, so its candidate pairs are
    never materialised as rows.

    Rows with a null id, a null text or a text without words have no links. Rows that share an id
    are treated as one document with the links of all its texts.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        max_rare: int = 8,
        chunk_size: int = 512,
    ):
        self._spark = docs.sparkSession
        self._percent = similarity.min_percent
        self._chunk_size = chunk_size
        with releasing_shuffles(self._spark):
            self._rows = checkpoint(
                build_ordered_shingle_sets(docs, similarity, max_rare)
            )
            eligible = self._rows.where("shared IS NOT NULL AND doc_id IS NOT NULL")
            join_keys = ["doc_id", "fingerprint"]
            min_id_agg = [F.expr("min(doc_id) AS original_id")]
            self._copies = checkpoint(
                with_group_aggregates(
                    eligible.select(join_keys), ["fingerprint"], min_id_agg, "doc_id"
                )
            )
            originals = self._copies.where("doc_id = original_id")
            self._sets = checkpoint(
                eligible.join(hint_no_broadcast(originals), join_keys, "semi")
            )

    def copies(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to ``original_id``, the lowest id with the same set."""
        duplicates = self._copies.where("doc_id <> original_id")
        return duplicates.select("doc_id", "original_id").distinct()

    def links(self) -> DataFrame:
        """Return all links between distinct sets as ``left_id`` < ``right_id`` and ``jaccard``.

        Each set is identified by its ``original_id``. A cluster of n near duplicates has up to
        n * n / 2 links, which :meth:`components` avoids materialising.
        """
        groups = checkpoint(self._crowds()).withColumn("is_settled", F.lit(False))
        links = self._verified(self._rare_candidates()).unionByName(
            self._tiled(groups, False)
        )
        return links.groupBy("left_id", "right_id").agg(
            F.max("jaccard").alias("jaccard")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the lowest id in the connected component. Group members that link to
        their pivot are already connected and are not compared with each other, so the cost for a
        cluster of very similar documents is linear in its size.
        """
        with releasing_shuffles(self._spark):
            groups = checkpoint(self._crowds())
            pivot_pairs = groups.selectExpr("pivot_id AS left_id", "doc_id AS right_id")
            candidates = (
                self._rare_candidates().union(pivot_pairs).where("left_id <> right_id")
            )
            direct_links = checkpoint(
                self._verified(candidates.distinct()).drop("jaccard")
            )
            pivot_links = direct_links.selectExpr(
                "left_id AS pivot_id", "right_id AS doc_id", "1 AS link"
            )
            groups = checkpoint(
                groups.join(
                    hint_no_broadcast(pivot_links), ["pivot_id", "doc_id"], "left"
                )
                .withColumn(
                    "is_settled", F.expr("link IS NOT NULL OR doc_id = pivot_id")
                )
                .drop("link")
            )
            edges = direct_links.union(self._tiled(groups, True).drop("jaccard")).union(
                self.copies()
            )
            roots = connected_components(edges).withColumnRenamed("node", "doc_id")
        return self._rows.join(hint_no_broadcast(roots), "doc_id", "left").selectExpr(
            "doc_id", "size AS n_shingles", "nvl(root, doc_id) AS component_id"
        )

    def _is_enough(self, overlap: str, left_size: str, right_size: str) -> str:
        """Build a SQL predicate for whether ``overlap`` meets the threshold for these set sizes."""
        return f"{100 + self._percent} * ({overlap}) >= {self._percent} * ({left_size} + {right_size})"

    def _rare_candidates(self) -> DataFrame:
        """Return candidate pairs with enough matching rare prefix shingles.

        A shared shingle that is not in both prefixes lies beyond the prefix that ends first.
        Longer prefixes leave fewer such shingles, so they require more matches.
        """
        postings = self._sets.selectExpr(
            "explode(slice(shared, 1, n_rare)) AS shingle",
            "doc_id",
            "size",
            "n_prefix - n_rare AS n_unjoined",
            "size(shared) - n_prefix AS n_beyond",
        )
        group_cols = [
            f"{side}.{column}" for side in "ab" for column in postings.columns[1:]
        ]
        max_overlap = "count + least(a.n_unjoined, b.n_unjoined) + greatest(a.n_beyond, b.n_beyond)"
        return (
            postings.alias("a")
            .join(hint_no_broadcast(postings).alias("b"), "shingle")
            .where("a.doc_id < b.doc_id")
            .where(self._is_enough("least(a.size, b.size)", "a.size", "b.size"))
            .groupBy(group_cols)
            .count()
            .where(self._is_enough(max_overlap, "a.size", "b.size"))
            .selectExpr("a.doc_id AS left_id", "b.doc_id AS right_id")
        )

    def _crowds(self) -> DataFrame:
        """Return ``pivot_id``, ``doc_id`` and ``size`` for each member of each candidate group.

        A shingle's pivot is the document in whose ordered set it appears earliest, usually the text
        the others were derived from. Two similar sets only need to match on their first shared
        shingle, so a posting is pruned if its document, or every other one, has too few shingles
        left from that position to reach the threshold.
        """
        postings = self._sets.selectExpr(
            "doc_id",
            "size",
            "size(shared) - n_rare AS n_common",
            "posexplode(slice(shared, n_rare + 1, n_prefix - n_rare)) AS (place, shingle)",
        ).selectExpr(
            "shingle",
            "doc_id",
            "size",
            "size - n_common + place AS n_ahead",
            f"(n_common - place) * {100 + self._percent}L DIV {self._percent} - size max_partner",
        )
        shingle_aggs = [
            F.expr("min(struct(n_ahead, doc_id)).doc_id AS pivot_id"),
            F.expr("min(size) AS smallest"),
            F.expr("max(max_partner) AS largest_wanted"),
        ]
        postings = postings.where(f"100 * max_partner >= {self._percent} * size")
        return (
            with_group_aggregates(postings, ["shingle"], shingle_aggs, "doc_id")
            .where("smallest <= max_partner AND size <= largest_wanted")
            .select("pivot_id", "doc_id", "size")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold. Salting handles skew on ``left_id``."""
        left, right = (
            self._sets.selectExpr(
                f"doc_id AS {side}_id", f"struct(size, shared) AS {side}_set"
            )
            for side in ("left", "right")
        )
        overlap = "bigint(size(array_intersect(left_set.shared, right_set.shared)))"
        return (
            salted_join(left, checkpoint(pairs), "left_id", "right_id")
            .join(hint_no_broadcast(right), "right_id")
            .where(self._is_enough(overlap, "left_set.size", "right_set.size"))
            .selectExpr("*", f"{overlap} AS overlap")
            .selectExpr(
                "left_id",
                "right_id",
                "overlap / (left_set.size + right_set.size - overlap) AS jaccard",
            )
        )

    def _tiled(self, groups: DataFrame, spanning_only: bool) -> DataFrame:
        """Find the links within each group, skipping pairs where both have ``is_settled`` set.

        Chunks of unsettled members are numbered from 0 up, and chunks of settled members from -1
        down. A tile is a pair of chunks in which the higher-numbered one is unsettled.
        """
        weight = f"greatest(1, size / {_SHINGLES_PER_MEMBER}) / {self._chunk_size}"
        chunk_count_aggs = [
            F.expr(f"ceil(sum(IF(is_settled, {weight}, 0))) AS n_settled"),
            F.expr(f"ceil(sum(IF(is_settled, 0, {weight}))) AS n_open"),
        ]
        hash_expr = "xxhash64(doc_id, pivot_id)"
        members = (
            with_group_aggregates(groups, ["pivot_id"], chunk_count_aggs, "doc_id")
            .where("n_open > 0")
            .selectExpr(
                "pivot_id",
                "doc_id",
                f"IF(is_settled, -1 - pmod({hash_expr}, n_settled), pmod({hash_expr}, n_open)) AS chunk",
                "IF(is_settled, 0, -n_settled) AS first_other",
                "n_open - 1 AS last_other",
            )
        )
        min_percent = self._percent
        schema = ddl_to_arrow_schema(_LINKS_SCHEMA)

        def find_links(tile: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(
                    find_tile_links(tile, min_percent, spanning_only), schema
                )
            )

        return (
            members.join(
                hint_no_broadcast(self._sets.drop("fingerprint", "n_rare")), "doc_id"
            )
            .selectExpr("*", "explode(sequence(first_other, last_other)) AS other")
            .selectExpr(
                "*",
                "least(chunk, other) low_chunk",
                "greatest(chunk, other) high_chunk",
            )
            .groupBy("pivot_id", "low_chunk", "high_chunk")
            .applyInArrow(find_links, _LINKS_SCHEMA)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster of near duplicates.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept.
    """
    duplicate_ids = Lookup.measure(
        JaccardJoin(docs, similarity)
        .components()
        .groupBy("doc_id", "component_id")
        .count()
        .where("doc_id <> component_id OR count > 1")
        .selectExpr("doc_id", "doc_id = component_id AS is_repeated")
    )
    repeated_id_rows = docs.join(
        duplicate_ids.side.where("is_repeated"), "doc_id", "semi"
    )
    window = Window.partitionBy("doc_id").orderBy("text", F.to_json(F.struct("*")))
    rank_col = unique_column_name(docs, "place")
    first_rows = repeated_id_rows.withColumn(
        rank_col, F.row_number().over(window)
    ).where(F.col(rank_col) == 1)
    deduplicated = docs.join(duplicate_ids.side, "doc_id", "anti").unionByName(
        first_rows.drop(rank_col)
    )
    return deduplicated.to(docs.schema)
