"""Mine positives and hard negatives for a set of anchors from all labelled embeddings."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.ranking import top_rows_per_key
from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.execution import Columns
from forgone.llm.hard_negatives.threshold import SortedLists
from forgone.llm.vector_tiles import IS_FINITE, TileGrid, apply_in_tiles, as_matrix
from forgone.session import checkpoint, checkpoint_and_measure

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")
_UNBOUNDED_SCORE_WINDOW = np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]])
_EMPTY_SCORE_WINDOW = np.array([[1, 0]])
_INTEGER_BITS = {"TINYINT": 7, "SMALLINT": 15, "INT": 31, "BIGINT": 63}
# Fixed per-row overhead in a task, expressed as a number of extra vector components.
_OVERHEAD = 16


@dataclass(frozen=True)
class MiningRule:
    """Parameters for hard negative mining.

    Each component x is quantised to floor(``scale`` * x), so scores are exact integers. A negative
    must score between ``low_percent`` and ``high_percent`` of its positive's score: a lower one is
    too easy to help training, and a higher one is more likely mislabelled than hard.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("Both counts and the scale must be positive")

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive lower and upper bounds on a negative's score."""
        low = -(-self.low_percent * positive_score // 100)
        return low, self.high_percent * positive_score // 100


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningRule = MiningRule(),
    anchor_block: int = 2**19,
    candidate_block: int = 2**21,
) -> DataFrame:
    """Mine hard negatives for all anchors in a table of ``vec_id``, ``embedding`` and ``label``.

    A row's score is its integer inner product with the anchor. Rows are ranked by descending score,
    with ties broken by lowest id. An anchor's positives are the top other rows with its label. Each
    positive's negatives are the top rows with a different label in its score window. Returns
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the greatest (label, vector). Vectors of different lengths are never
    compared. A positive with an empty window produces no rows, and neither does an empty input.
    Raises ``ValueError`` if components are so large that a score could overflow 64 bits.

    Each task holds about ``anchor_block`` plus ``candidate_block`` components, and emits only the
    top rows of each window.
    """
    vectors, anchor_size, total_size = _quantise(embeddings, is_anchor, rule)
    grid = TileGrid.of(
        vectors.sparkSession, anchor_size / anchor_block, total_size / candidate_block
    )
    anchors = vectors.where("is_anchor").drop("is_anchor")
    candidates = vectors.drop("is_anchor")

    def find_top_k(
        query_df: DataFrame, search: Callable, columns: tuple[str, ...], k: int
    ) -> DataFrame:
        *keys, id_column, score_column = columns
        schema = ", ".join(f"{name} BIGINT" for name in columns)
        hits_df = apply_in_tiles(*grid.spread(query_df, candidates), search, schema)
        return top_rows_per_key(
            hits_df, keys, [F.desc(score_column), id_column], k, "rank"
        )

    positives = (
        find_top_k(
            anchors,
            partial(_mine_tile_positives, rule),
            _POSITIVE_COLUMNS,
            rule.n_positives,
        )
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.expr("collect_list(array(positive_id, positive_score)) AS positives"))
    )
    paired_df = checkpoint(anchors.join(hint_no_broadcast(positives), "vec_id"))
    negatives = find_top_k(
        paired_df,
        partial(_mine_tile_negatives, rule),
        _NEGATIVE_COLUMNS,
        rule.n_negatives,
    )
    return negatives.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise(
    embeddings: DataFrame, is_anchor: Column, rule: MiningRule
) -> tuple[DataFrame, int, int]:
    """Filter and deduplicate the embeddings, and quantise them to integer ``codes``.

    Also returns the size of the anchors and of all rows, in components including per-row overhead.
    """
    row = F.struct("label", "embedding", is_anchor.eqNullSafe(True).alias("is_anchor"))
    valid_df = (
        embeddings.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {IS_FINITE}")
        .select(F.col("vec_id").cast("long"), row.alias("row"))
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .selectExpr("vec_id", "row.*", "size(row.embedding) AS dimensions")
    )
    metrics = f"""struct(
        nvl(sum(IF(is_anchor, dimensions + {_OVERHEAD}, 0)), 0),
        nvl(sum(dimensions + {_OVERHEAD}), 0),
        nvl(max(dimensions), 0),
        nvl(double(max(greatest(array_max(embedding), -array_min(embedding)))), 0))"""
    valid_df, (anchor_size, total_size, max_dims, max_abs) = checkpoint_and_measure(
        valid_df, F.expr(metrics)
    )
    max_code = int(max_abs * rule.scale) + 1
    max_percent = max(abs(rule.low_percent), abs(rule.high_percent), 100)
    if max_dims * max_code**2 * max_percent >= 100 * 2**63:
        raise ValueError(
            f"Components of up to {max_abs} are too large for the scale {rule.scale}"
        )
    # Use the narrowest integer type, since codes are shuffled once per block of the other side.
    int_type = next(name for name, bits in _INTEGER_BITS.items() if max_code < 2**bits)
    codes = f"transform(embedding, x -> CAST(floor({rule.scale} * double(x)) AS {int_type})) AS codes"
    return (
        valid_df.selectExpr("vec_id", "label", "is_anchor", "dimensions", codes),
        anchor_size,
        total_size,
    )


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        table["vec_id"].to_numpy(),
        table["label"].to_numpy(),
        as_matrix(table["codes"], np.int64),
    )


def _mine_tile_positives(
    rule: MiningRule, anchors: pa.Table, candidates: pa.Table
) -> Columns:
    """Find each anchor's top positives within one tile.

    Each label is indexed separately, so an anchor scans only candidates with its own label.
    """
    anchor_ids, anchor_labels, anchor_codes = _unpack(anchors)
    ids, labels, codes = _unpack(candidates)
    results = [np.zeros((len(_POSITIVE_COLUMNS), 0), np.int64)]
    for label in np.intersect1d(anchor_labels, labels):
        has_label = labels == label
        query_rows = np.flatnonzero(anchor_labels == label)
        index = SortedLists(ids[has_label], codes[has_label], tags=ids[has_label])
        query_ids = anchor_ids[query_rows]
        windows = np.tile(_UNBOUNDED_SCORE_WINDOW, (len(query_rows), 1, 1))
        hits = index.top_in_windows(
            anchor_codes[query_rows], query_ids, windows, rule.n_positives
        )
        results.append(np.stack([query_ids[hits.anchors], hits.ids, hits.scores]))
    return dict(zip(_POSITIVE_COLUMNS, np.hstack(results), strict=True))


def _mine_tile_negatives(
    rule: MiningRule, anchors: pa.Table, candidates: pa.Table
) -> Columns:
    """Find the top negatives for each (anchor, positive) pair within one tile.

    Anchors with fewer positives than the others are padded with empty windows.
    """
    anchor_ids, anchor_labels, anchor_codes = _unpack(anchors)
    ids, labels, codes = _unpack(candidates)
    positive_lists = anchors["positives"].to_pylist()
    windows = np.tile(
        _EMPTY_SCORE_WINDOW, (len(positive_lists), max(map(len, positive_lists)), 1)
    )
    positives = np.zeros_like(windows)
    for row, anchor_positives in enumerate(positive_lists):
        positives[row, : len(anchor_positives)] = anchor_positives
        windows[row, : len(anchor_positives)] = [
            rule.window(score) for _, score in anchor_positives
        ]
    index = SortedLists(ids, codes, tags=labels)
    hits = index.top_in_windows(anchor_codes, anchor_labels, windows, rule.n_negatives)
    pair_columns = anchor_ids[hits.anchors], *positives[hits.anchors, hits.windows].T
    return dict(
        zip(_NEGATIVE_COLUMNS, (*pair_columns, hits.ids, hits.scores), strict=True)
    )
