"""Similarity self-join that finds all string pairs within edit distance 2 without a cross join.

When a string is split into segments, two edits affect at most two of them, and the others appear
unchanged in the edited string. Each string therefore gets one blocking key for each way of
omitting two segments, and strings are only compared within a block. This extends the partition
filter of Li et al., "Pass-Join" (VLDB 2011).

Names often share long suffixes, so some blocks are oversized. Their strings differ only in the
omitted segments, which are used to split these blocks recursively. No matching pair is missed.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame

from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import hint_no_broadcast
from forgone.session import checkpoint

MAX_EDITS = 2
MAX_BLOCK_SIZE = 64
"""Blocks with more strings than this are split further before pairwise comparison."""

_N_SEGMENTS = 5


def _enumerate_segment_edits() -> list[tuple[int, int, int, int]]:
    """List each pair of edited segments with their possible length changes in the longer string."""
    adjacent_deltas = ((0, 0), (0, 1), (0, 2))
    non_adjacent_deltas = ((0, 0), (1, -1), (1, 0), (0, 1), (1, 1))
    return [
        (first, second, *deltas)
        for first, second in combinations(range(_N_SEGMENTS), 2)
        for deltas in (adjacent_deltas if second == first + 1 else non_adjacent_deltas)
    ]


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each entry to sub-blocks keyed by all but two segments of its unmatched ``rest``.

    ``width`` is the length of ``rest`` for a block's indexed entries (``is_resident``). The other
    entries are probes: strings of equal or greater length, whose segment boundaries are shifted
    to allow for insertions.
    """
    edit_structs = ", ".join(f"struct{edit}" for edit in _enumerate_segment_edits())
    return (
        entries.selectExpr(
            "*", f"inline(array({edit_structs})) AS (i, j, grown_i, grown_j)"
        )
        .where("grown_i + grown_j = surplus")
        .selectExpr(
            "*",
            f"int(i * width DIV {_N_SEGMENTS}) AS start_i",
            f"int((i + 1) * width DIV {_N_SEGMENTS}) + grown_i AS end_i",
            f"int(j * width DIV {_N_SEGMENTS}) + grown_i AS start_j",
            f"int((j + 1) * width DIV {_N_SEGMENTS}) + surplus AS end_j",
        )
        .where("start_j <= end_j")
        .selectExpr(
            "text",
            """xxhash64(block, i, j, substr(rest, 1, start_i),
                substr(rest, end_i + 1, start_j - end_i), substr(rest, end_j + 1)) AS block""",
            """substr(rest, start_i + 1, end_i - start_i)
                || substr(rest, start_j + 1, end_j - start_j) AS rest""",
            "end_i - start_i + end_j - start_j - surplus AS width",
            "surplus",
            "is_resident AND grown_i = 0 AS is_resident",
        )
    )


def _find_pairs_in_blocks(indexed: DataFrame, entries: DataFrame) -> DataFrame:
    return (
        indexed.selectExpr("block", "text AS resident")
        .join(hint_no_broadcast(entries.select("block", "text")), "block")
        .where("resident <> text")
        .selectExpr(
            "least(resident, text) AS text_a",
            "greatest(resident, text) AS text_b",
            f"levenshtein(resident, text, {MAX_EDITS}) AS edit_distance",
        )
        .where("edit_distance > 0")
    )


def find_similar_pairs(
    texts: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs ``text_a`` < ``text_b`` with an ``edit_distance`` of 1 or 2.

    ``texts`` must have a single column of distinct strings.
    """
    # Each string explodes into dozens of entries, so repartition even a small input.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        checkpoint(texts.toDF("text").repartition(n_partitions, "text"))
        .selectExpr("text", f"explode(sequence(0, {MAX_EDITS})) AS surplus")
        .where("length(text) >= surplus")
        .selectExpr(
            "*",
            "text AS rest",
            "length(text) - surplus AS width",
            "bigint(width) AS block",
            "surplus = 0 AS is_resident",
        )
    )
    pairs = []
    while True:
        entries = _split_blocks(entries)
        indexed = entries.where("is_resident")
        # Indexed strings that differ in at most two characters all match, so need no splitting.
        block_sizes = indexed.where(f"width > {MAX_EDITS}").groupBy("block").count()
        oversized = Lookup.measure(
            block_sizes.where(f"count > {max_block_size}").select("block")
        )
        if oversized.rows.isEmpty():
            pairs.append(_find_pairs_in_blocks(indexed, entries))
            return reduce(DataFrame.union, pairs).distinct()
        pairs.append(
            _find_pairs_in_blocks(
                indexed.join(oversized.side, "block", "anti"), entries
            )
        )
        entries = checkpoint(entries.join(oversized.side, "block", "semi"))
