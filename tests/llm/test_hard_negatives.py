"""Test the threshold algorithm and mined triples against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgone.llm import queries
from forgone.llm.hard_negatives import MiningRule, mine_hard_negatives
from forgone.llm.hard_negatives.threshold import SortedLists
from forgone.llm.plain_sql import TRAINING_TRIPLES_SQL
from tests.llm.corpus import SCHEMAS, assert_matches_sql
from tests.support import physical_plan, rows


def embeddings(spark, records):
    columns = [list(column) for column in zip(*records, strict=True)]
    return spark.createDataFrame(pa.table(columns, SCHEMAS["embeddings"]))


def reference_triples(records: list[tuple], anchor_stride: int) -> list[tuple]:
    quantised = [
        (n, [math.floor(256 * float(x)) for x in vector], label)
        for n, vector, label in records
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in quantised if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (-math.sumprod(anchor, codes), n, label) for n, codes, label in quantised
        )
        positives = [
            (n, -score)
            for score, n, label in ranked
            if label == anchor_label and n != anchor_id
        ]
        negatives = [(n, -score) for score, n, label in ranked if label != anchor_label]
        for positive_id, pos_score in positives[:5]:
            hard_negatives = [
                (n, score)
                for n, score in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (n, score) in enumerate(hard_negatives[:3], 1):
                triples.append((anchor_id, positive_id, rank, n, pos_score, score))
    return sorted(triples)


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**32), st.integers(1, 120), st.integers(0, 4), st.integers(1, 4))
def test_top_in_windows_matches_brute_force_with_ties(seed, size, n_dimensions, k):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(size)
    vectors = rng.integers(-3, 4, (size, n_dimensions))
    anchors = rng.integers(-2, 3, (rng.integers(1, 6), n_dimensions))
    tags = rng.integers(0, 5, size)
    excluded_tags = rng.integers(0, 5, len(anchors))
    windows = rng.integers(-12, 13, (len(anchors), 4, 2))
    *hits, _ = SortedLists(ids, vectors, tags).top_in_windows(
        anchors, excluded_tags, windows, k
    )
    expected = []
    for row, anchor in enumerate(anchors):
        is_allowed = tags != excluded_tags[row]
        ranked = sorted(
            zip(-(vectors @ anchor)[is_allowed], ids[is_allowed], strict=True)
        )
        for window, (low, high) in enumerate(windows[row]):
            in_window = [
                (n, -negated) for negated, n in ranked if low <= -negated <= high
            ]
            expected += [(row, window, *hit) for hit in in_window[:k]]
    assert list(zip(*hits, strict=True)) == expected


def top_three_neighbours(ids, vectors, *anchors):
    windows = np.tile([-(2**62), 2**62], (len(anchors), 1, 1))
    lists = SortedLists(ids, vectors, np.zeros(len(ids)))
    return lists.top_in_windows(np.array(anchors), np.ones(len(anchors)), windows, 3)


def test_scan_terminates_early_unless_threshold_equals_kth_score():
    ids = np.arange(20_000)
    vectors = np.random.default_rng(0).normal(0, 1000, (len(ids), 3)).astype(int)
    n_seen_1d, n_seen_2d, n_seen_zero = top_three_neighbours(
        ids, vectors, [0, 0, 1], [5, -2, 0], [0, 0, 0]
    ).n_met
    assert n_seen_1d < n_seen_2d < len(ids) / 20 and n_seen_zero == len(ids)

    tied_vectors = (ids % 100 == 0).astype(int)[:, None]
    for ordered_ids in (ids, ids[::-1]):
        result = top_three_neighbours(ordered_ids, tied_vectors, [1])
        assert result.ids.tolist() == sorted(ordered_ids[::100])[:3]
        assert 200 < result.n_met[0] <= 400


def test_scores_are_exact_beyond_double_precision():
    vectors = np.array([[2**30, n] for n in range(5)])
    result = top_three_neighbours(np.arange(5), vectors, [2**30, 1])
    assert result.scores.tolist() == [2**60 + n for n in (4, 3, 2)]


def test_small_tiles_match_reference_with_duplicates_and_label_skew(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(500, 6)) * rng.uniform(0.01, 2, (500, 1))).astype(
        np.float32
    )
    vectors[::3], vectors[11] = vectors[0], 0
    labels = np.where(rng.random(500) < 0.4, 0, rng.integers(0, 60, 500))
    records = list(zip(range(-99, 401), vectors, labels, strict=True))
    triples_df = mine_hard_negatives(
        embeddings(spark, records), F.col("vec_id") % 11 == 0, MiningRule(), 300, 1500
    )
    assert not any(
        join in physical_plan(triples_df) for join in ("Cartesian", "Broadcast")
    )
    assert sorted(rows(triples_df)) == reference_triples(records, 11)


def test_window_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    unit = 1 / 256
    invalid_vectors = [None, [], [None], [math.nan], [math.inf]]
    records = [
        (0, [unit], 1),
        (0, [unit], 1),
        (1, [100 * unit], 1),
        (1, [3 * unit], 1),
        (2, [-10 * unit], 1),
        *((score, [score * unit], 2) for score in (-7, 49, 50, 95, 96)),
        (None, [70 * unit], 2),
        (10, [70 * unit], None),
        (11, [70 * unit, 0], 2),
        *((20 + n, vector, 2) for n, vector in enumerate(invalid_vectors)),
    ]
    conflicting_df = embeddings(spark, records).selectExpr(
        "*", "1 codes", "2 row", "3 tile_row"
    )
    triples_df = mine_hard_negatives(conflicting_df, F.col("vec_id") == 0)
    assert rows(triples_df) == [(0, 1, 1, 95, 100, 95), (0, 1, 2, 50, 100, 50)]


def test_large_components_score_exactly_or_raise(spark):
    records = [(0, [1e6, -3], 1), (1, [1e6, 5], 1), (2, [7e5, 1], 2)]
    is_anchor = F.col("vec_id") == 0
    triples_df = mine_hard_negatives(embeddings(spark, records), is_anchor)
    assert rows(triples_df) == reference_triples(records, 3)
    with pytest.raises(ValueError, match="too large"):
        mine_hard_negatives(embeddings(spark, [(0, [1e30], 1)]), is_anchor)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_triples_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    triples_df = queries.training_triples(spark, data_dir)
    assert_matches_sql(triples_df, TRAINING_TRIPLES_SQL, data_dir)
    assert not triples_df.isEmpty()
