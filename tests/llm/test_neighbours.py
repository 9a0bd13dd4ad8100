"""Test the block matrix join against a full matrix product."""

import numpy as np
import pyarrow as pa
import pytest

from forgone.llm import neighbours, queries
from forgone.llm.neighbours import QuantisedVectors, nearest_neighbours
from forgone.llm.plain_sql import NEAREST_NEIGHBOURS_SQL
from forgone.session import checkpoint
from tests.llm.corpus import assert_matches_sql
from tests.support import physical_plan, rows, shuffled_columns


def embeddings(spark, ids, vectors):
    table = {
        "vec_id": ids,
        "embedding": pa.array(list(vectors), pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(table))


def reference_neighbours(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    expected = []
    for query_id in range(0, len(vectors), query_stride):
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[
            :, -1
        ].tolist()
        top_k = sorted(
            set(range(len(vectors))) - {query_id}, key=lambda n: (-scores[n], n)
        )[:k]
        expected += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)]
    return expected


@pytest.mark.parametrize("n_dimensions", [1, 64, 2000])
def test_dot_product_bounds_are_valid_and_tight(n_dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(80, n_dimensions)) * 10.0 ** rng.integers(
        -30, 30, (80, 1)
    )
    quantised = QuantisedVectors.of(vectors)
    lower, upper = quantised.product_bounds(quantised)
    assert np.all((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper))
    assert np.all(upper - lower < 0.05 * np.outer(quantised.norms, quantised.norms))


def test_small_tiles_match_reference_with_ties_and_near_ties(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.1, 3, (600, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(size=(100, 16)) * 1e-5
    vectors = vectors.astype(np.float32)
    corpus = embeddings(spark, range(600), vectors)
    result_df = nearest_neighbours(
        corpus.where("vec_id % 7 = 0"), corpus, 10, 20_000, 3000
    )
    assert not any(
        join in physical_plan(result_df) for join in ("Cartesian", "Broadcast")
    )

    assert sorted(rows(result_df)) == reference_neighbours(vectors, 7, 10)


def test_search_is_exact_when_near_duplicates_overflow_candidate_lists(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[::2] = 2 * vectors[0] + rng.normal(size=(450, 8)) * 1e-4
    vectors[50] *= 1.0005
    corpus = embeddings(spark, range(900), vectors)
    result_df = nearest_neighbours(corpus.where("vec_id % 25 = 0"), corpus, k=2)
    assert sorted(rows(result_df)) == reference_neighbours(vectors, 25, 2)


def test_first_pass_shuffles_only_codes_and_second_fetches_candidate_floats(
    spark, monkeypatch
):
    passes = []
    apply_in_tiles = neighbours.apply_in_tiles

    def spy_apply_in_tiles(tile_queries, tile_corpus, *args):
        passes.append((tile_corpus, apply_in_tiles(tile_queries, tile_corpus, *args)))
        return passes[-1][1]

    monkeypatch.setattr(neighbours, "apply_in_tiles", spy_apply_in_tiles)
    vectors = np.random.default_rng(3).normal(size=(500, 1024)).astype(np.float32)
    corpus = checkpoint(embeddings(spark, range(500), vectors))
    result_df = nearest_neighbours(
        corpus.where("vec_id % 50 = 0"), corpus, 3, 24_000, 100_000
    )
    assert sorted(rows(result_df)) == reference_neighbours(vectors, 50, 3)
    (codes_df, products_df), (floats_df, _) = passes
    assert set().union(*shuffled_columns(products_df)) & {"codes", "embedding"} == {
        "codes"
    }
    assert codes_df.count() == 4 * 500
    assert floats_df.count() < codes_df.count() / 4


def test_handles_duplicate_ids_null_ids_and_mismatched_dimensions(spark):
    vectors = [[1, 0], [1, 0], [2, 0], [3, 0], [9, 9], [1, 1, 1]]
    corpus = embeddings(spark, [0, 0, 1, 1, None, 2], vectors).selectExpr(
        "*", "1 AS tile_row"
    )
    assert rows(nearest_neighbours(corpus, corpus)) == [(0, 1, 1, 3.0), (1, 1, 0, 3.0)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_neighbours_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = queries.embedding_neighbours(spark, data_dir)
    assert_matches_sql(result_df, NEAREST_NEIGHBOURS_SQL, data_dir)


def test_ties_break_by_lowest_id_excluding_self_match(spark):
    # The first four ids share a tile, where the query's self-match must not count towards k.
    tile_expr = f"pmod(xxhash64(id), {spark.sparkContext.defaultParallelism})"
    ids_df = spark.range(3000).where(f"id >= 1000 OR {tile_expr} = 0")
    vectors_df = ids_df.selectExpr(
        "id AS vec_id", "array(1F, IF(id = 2999, 3F, 2F)) AS embedding"
    )
    query_id, *other_ids = (row.id for row in ids_df.orderBy("id").take(4))
    query_df = vectors_df.where(f"vec_id = {query_id}")
    for corpus, expected in [
        (vectors_df.where("vec_id < 2999"), other_ids),
        (vectors_df, [2999, *other_ids]),
    ]:
        results = nearest_neighbours(query_df, corpus, k=3).orderBy("rank").collect()
        assert [row.vec_id for row in results] == expected[:3]
