"""Exact nearest-neighbour search by inner product, using a block matrix join on 8-bit vectors.

Every vector is quantised once. The queries and corpus are partitioned into blocks, and each pair
of blocks is one tile of the product matrix. A tile receives only the 8-bit codes, multiplies them
and bounds the quantisation error of each product. A pair remains a candidate if its upper bound is
at least the query's k-th best lower bound across all tiles, so no true neighbour is missed. The
original vectors are fetched only for these candidates and reranked in double precision, and the
per-tile results are merged with a top-k heap.
"""

import functools
import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgone.distributed.ranking import top_rows_per_key
from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.execution import (
    Columns,
    ddl_to_arrow_schema,
    slice_by_size,
    to_record_batch,
)
from forgone.llm.vector_tiles import (
    IS_FINITE,
    TILE_COLUMNS,
    TileGrid,
    apply_in_tiles,
    as_matrix,
)
from forgone.llm.words import to_binary_array, get_text_buffer
from forgone.session import checkpoint, checkpoint_and_measure
from forgone.sources.task_files import ship_package

_QUANTISED_SCHEMA = "vec_id BIGINT, dimensions INT, codes BINARY, scale DOUBLE, norm DOUBLE, error DOUBLE"
_SHORTLISTS_SCHEMA = """query_id BIGINT, tile_column BIGINT, dimensions INT, lowers ARRAY<DOUBLE>,
    vec_ids ARRAY<BIGINT>, uppers ARRAY<DOUBLE>, unlisted_upper DOUBLE"""
_NEIGHBOUR_LISTS_SCHEMA = "query_id BIGINT, vec_ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
_MAX_CODE = 127
_VALUES_PER_BATCH = 2**20
_LISTS_PER_BATCH = 1024
_ROUNDING_TOLERANCE = 1e-9
# Per-vector overhead on top of its codes, and the size of one entry in a query's shortlist.
_ROW_BYTES, _ENTRY_BYTES = 48, 16

# (-score, vec_id), so the nearest neighbour sorts first.
Neighbour = tuple[float, int]


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    query_block_bytes: int = 64 * 2**20,
    corpus_block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return the ``k`` rows of ``corpus`` with the largest inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, ``rank`` (1-based),
    ``vec_id`` and ``score``; ties go to the lower ``vec_id``. A query never matches its own id or
    vectors of a different dimension, and gets fewer than ``k`` rows only if no more are eligible.

    Rows are ignored if the id is null, or the vector is null, empty, zero or has a null or
    non-finite component. Rows that share an id are deduplicated, keeping the greatest vector.
    Blocks are sized by the bytes of their codes and shortlists, so longer vectors don't need larger
    tasks.
    """
    ship_package(corpus.sparkSession)
    shortlist_bytes = _ENTRY_BYTES * _max_shortlist_size(k, F.size("embedding"))
    queries, query_bytes = _measure_vectors(
        _filter_valid_vectors(queries), shortlist_bytes
    )
    corpus, corpus_bytes = _measure_vectors(
        _limit_duplicate_vectors(_filter_valid_vectors(corpus), k), _ROW_BYTES
    )
    grid = TileGrid.of(
        corpus.sparkSession,
        query_bytes / query_block_bytes,
        corpus_bytes / corpus_block_bytes,
    )
    tiles = grid.spread(_quantise_vectors(queries), _quantise_vectors(corpus))
    shortlists = checkpoint(
        apply_in_tiles(
            *tiles, functools.partial(_build_shortlists, k), _SHORTLISTS_SCHEMA
        )
    )
    candidates = checkpoint(
        _prune_shortlists(shortlists, k).select("*", grid.row_of("query_id"))
    )

    query_candidates = candidates.join(
        hint_no_broadcast(queries.withColumnRenamed("vec_id", "query_id")), "query_id"
    )
    neighbour_lists = apply_in_tiles(
        query_candidates,
        _fetch_original_vectors(corpus, candidates, grid),
        functools.partial(_rerank_exact, k),
        _NEIGHBOUR_LISTS_SCHEMA,
    )
    return (
        neighbour_lists.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            functools.partial(
                _merge_top_k, k, ddl_to_arrow_schema(_NEIGHBOUR_LISTS_SCHEMA)
            ),
            _NEIGHBOUR_LISTS_SCHEMA,
        )
        .selectExpr("query_id", "scores", "posexplode(vec_ids) AS (place, vec_id)")
        .selectExpr("query_id", "place + 1 AS rank", "vec_id", "scores[place] AS score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .where(f"vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND {IS_FINITE}")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k + 1`` copies of each vector.

    Bounds cannot prune identical vectors, but only ``k`` of them can be returned; the extra copy
    allows for the query's own row. Duplicates are identified by a 128-bit hash because sorting by
    the vectors themselves is very slow.
    """
    hashed = corpus.selectExpr(
        "*", "xxhash64(embedding) AS low", "xxhash64(1, embedding) AS high"
    )
    first_copies = top_rows_per_key(
        hashed, ["low", "high"], ["vec_id"], k + 1, "copy_no"
    )
    return first_copies.select(corpus.columns)


def _measure_vectors(
    vectors: DataFrame, row_bytes: Column | int
) -> tuple[DataFrame, float]:
    checkpointed, n_bytes = checkpoint_and_measure(
        vectors, F.sum(F.size("embedding") + row_bytes)
    )
    return checkpointed, n_bytes or 0


def _max_shortlist_size(k: int, dimensions: Column | int) -> Column | float:
    """Return the shortlist size limit, which grows with ``dimensions`` as the bounds loosen."""
    return 4 * k + dimensions / 2


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``scales * codes``, with their norms and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        """Quantise ``vectors`` to 8-bit integers with a per-row scale."""
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _MAX_CODE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
        return cls(codes, scales, np.linalg.norm(vectors, axis=1), errors)

    @classmethod
    def from_rows(cls, rows: pa.Table) -> Self:
        """Deserialise vectors from the format produced by :meth:`columns`."""
        codes = (
            get_text_buffer(rows["codes"].combine_chunks())[0]
            .view(np.int8)
            .reshape(len(rows), -1)
        )
        return cls(
            codes, *(rows[name].to_numpy() for name in ("scale", "norm", "error"))
        )

    def columns(self) -> Columns:
        """Serialise to one row per vector, with its codes as bytes."""
        n_vectors, dimensions = self.codes.shape
        return {
            "dimensions": np.full(n_vectors, dimensions),
            "codes": to_binary_array(
                self.codes.ravel(), dimensions * np.arange(n_vectors + 1)
            ),
            "scale": self.scales,
            "norm": self.norms,
            "error": self.errors,
        }

    @functools.cached_property
    def _factors(self) -> np.ndarray:
        """The codes as floats wide enough for exact dot products, as BLAS has no integer matmul."""
        fits_float32 = self.codes.shape[1] * _MAX_CODE**2 < 2**24
        return self.codes.astype(np.float32 if fits_float32 else np.float64)

    def product_bounds(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise inner products of the original vectors.

        With q = q' + e and x = x' + f, q.x - q'.x' = e.x + q'.f, and Cauchy-Schwarz bounds both.
        """
        estimates = (self._factors @ other._factors.T) * np.outer(
            self.scales, other.scales
        )
        coefficients = np.stack(
            [self.errors + _ROUNDING_TOLERANCE * self.norms, self.norms + self.errors]
        )
        margins = coefficients.T @ np.stack([other.norms, other.errors])
        return estimates - margins, estimates + margins


def _quantise_vectors(vectors: DataFrame) -> DataFrame:
    schema = ddl_to_arrow_schema(_QUANTISED_SCHEMA)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["embedding"].value_lengths().to_numpy()
            for row_slice in slice_by_size(sizes, _VALUES_PER_BATCH):
                for size in np.unique(sizes[row_slice]):
                    rows = pa.table(batch[row_slice]).filter(sizes[row_slice] == size)
                    quantised = QuantisedVectors.of(
                        as_matrix(rows["embedding"], np.float64)
                    ).columns()
                    yield to_record_batch(
                        {"vec_id": rows["vec_id"].to_numpy(), **quantised}, schema
                    )

    return vectors.mapInArrow(quantise, _QUANTISED_SCHEMA)


def _build_shortlists(k: int, queries: pa.Table, corpus: pa.Table) -> Columns:
    """Return each query's top ``k`` lower bounds and its candidate vectors within a tile.

    A vector is a candidate if its upper bound is at least the k-th best lower bound. Among near
    duplicates almost all qualify, so only those with the highest upper bounds are listed.
    ``unlisted_upper`` is the highest upper bound of the rest; if it is not pruned, the query is
    reranked against the whole block.
    """
    ids = corpus["vec_id"].to_numpy()
    quantised = QuantisedVectors.from_rows(corpus)
    limit = int(_max_shortlist_size(k, quantised.codes.shape[1]))
    kth = max(len(ids) - k, 0)
    batch_size = max(_VALUES_PER_BATCH // max(quantised.codes.shape), 1)
    shortlists = {
        name: [] for name in ("lowers", "vec_ids", "uppers", "unlisted_upper")
    }
    for batch in (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    ):
        lower, upper = QuantisedVectors.from_rows(batch).product_bounds(quantised)
        is_self_match = batch["vec_id"].to_numpy()[:, None] == ids
        lower[is_self_match] = -np.inf
        best_lowers = np.partition(lower, kth, axis=1)[:, kth:].copy()
        shortlists["lowers"] += list(best_lowers)
        for uppers, is_candidate in zip(
            upper, (upper >= best_lowers[:, :1]) & ~is_self_match, strict=True
        ):
            ranked = np.flatnonzero(is_candidate)[np.argsort(-uppers[is_candidate])]
            shortlists["vec_ids"].append(ids[ranked[:limit]])
            shortlists["uppers"].append(uppers[ranked[:limit]])
            shortlists["unlisted_upper"].append(
                next(iter(uppers[ranked[limit:]]), None)
            )
    tile_keys = {
        name: queries[name].to_numpy() for name in ("tile_column", "dimensions")
    }
    return {"query_id": queries["vec_id"].to_numpy(), **tile_keys, **shortlists}


def _prune_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Return the ``vec_ids`` to rerank for each query and tile; null means the whole block."""
    window = Window.partitionBy("query_id").orderBy(F.desc("floor"))
    thresholds = (
        shortlists.selectExpr("query_id", "explode(lowers) AS floor")
        .withColumn("place", F.row_number().over(window))
        .where(F.col("place") == k)
    )
    return (
        shortlists.join(hint_no_broadcast(thresholds), "query_id", "left")
        .fillna(-np.inf, "floor")
        .selectExpr(
            "query_id",
            "tile_column",
            "dimensions",
            """IF(unlisted_upper >= floor, NULL, filter(vec_ids, (_, n) -> uppers[n] >= floor))
                AS vec_ids""",
        )
        .where("vec_ids IS NULL OR size(vec_ids) > 0")
    )


def _fetch_original_vectors(
    corpus: DataFrame, candidates: DataFrame, grid: TileGrid
) -> DataFrame:
    """Fetch the original vectors each tile needs, deduplicated across the tile's queries."""
    dimensions = F.size("embedding").alias("dimensions")
    block_members = corpus.select("vec_id", grid.column_of("vec_id"), dimensions)
    full_scan_tiles = (
        candidates.where("vec_ids IS NULL").select(*TILE_COLUMNS).distinct()
    )
    required_ids = candidates.selectExpr(
        *TILE_COLUMNS, "explode(vec_ids) AS vec_id"
    ).unionByName(
        full_scan_tiles.join(
            hint_no_broadcast(block_members), ["tile_column", "dimensions"]
        )
    )
    return required_ids.distinct().join(hint_no_broadcast(corpus), "vec_id")


def _rerank_exact(k: int, queries: pa.Table, corpus: pa.Table) -> Columns:
    ids = corpus["vec_id"].to_numpy()
    vectors = as_matrix(corpus["embedding"])
    id_order = np.argsort(ids)
    batch_size = max(_VALUES_PER_BATCH // vectors.shape[1], 1)

    def score_candidates(
        query_id: int, query: np.ndarray, candidate_ids: np.ndarray | None
    ) -> Iterator[Neighbour]:
        candidate_ids = ids[ids != query_id] if candidate_ids is None else candidate_ids
        indices = id_order[np.searchsorted(ids, candidate_ids, sorter=id_order)]
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            # Sum left to right so that identical vectors get identical scores in every tile.
            scores = np.cumsum(vectors[batch] * query.astype(np.float64), axis=1)[:, -1]
            yield from zip((-scores).tolist(), ids[batch].tolist(), strict=True)

    query_ids = queries["query_id"].to_pylist()
    scored = map(
        score_candidates,
        query_ids,
        as_matrix(queries["embedding"]),
        queries["vec_ids"].to_numpy(),
    )
    top_k = (heapq.nsmallest(k, neighbours) for neighbours in scored)
    return _to_list_columns(list(zip(query_ids, top_k, strict=True)))


def _merge_top_k(
    k: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each query's neighbour lists with a top-k heap. A query's rows must be contiguous."""

    def iter_neighbours(rows: Iterator[dict]) -> Iterator[Neighbour]:
        for row in rows:
            yield from zip(
                (-score for score in row["scores"]), row["vec_ids"], strict=True
            )

    neighbour_lists = (row for batch in batches for row in batch.to_pylist())
    by_query = itertools.groupby(neighbour_lists, itemgetter("query_id"))
    merged = (
        (query_id, heapq.nsmallest(k, iter_neighbours(rows)))
        for query_id, rows in by_query
    )
    while results := list(itertools.islice(merged, _LISTS_PER_BATCH)):
        yield to_record_batch(_to_list_columns(results), schema)


def _to_list_columns(results: list[tuple[int, list[Neighbour]]]) -> Columns:
    return {
        "query_id": [query_id for query_id, _ in results],
        "vec_ids": [[vec_id for _, vec_id in neighbours] for _, neighbours in results],
        "scores": [
            [-neg_score for neg_score, _ in neighbours] for _, neighbours in results
        ],
    }
