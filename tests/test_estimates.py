"""Test that approximate results stay within their documented error bounds."""

import math
from decimal import Decimal

import numpy as np
import pytest

from forgone.jobs import estimates
from forgone.operators.section_model import fit_section_model, predict_sections
from forgone.operators.sketches import (
    PERCENTILES,
    group_sketches,
    estimate_peer_quantiles,
    roll_up_sketches,
)
from tests.support import (
    make_entity_id,
    make_df,
    ledger,
    record,
    rows,
    shuffled_columns,
    write_tables,
)


@pytest.fixture(params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_count_estimates_ignore_duplicates_and_partitioning(spark):
    amounts_df = spark.range(60_000).selectExpr(
        "2020 AS tax_year",
        "string(id % 3 = 0) AS mechanism",
        "'C' AS section_code",
        "string(id) AS group_id",
        "0.00 AS amount",
    )
    baseline, with_duplicates = (
        rows(roll_up_sketches(group_sketches(df)))
        for df in (amounts_df.coalesce(1), amounts_df.union(amounts_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert baseline[0][:3] == ("*", "*", "*")
    assert baseline[0][-1] == pytest.approx(60_000, rel=0.04)


def _assert_percentiles_within_tolerance(quantiles, amounts_by_peer_group):
    assert len(quantiles) == len(amounts_by_peer_group)
    for section, year, n_groups, max_amount, *values in quantiles:
        amounts = sorted(amounts_by_peer_group[section, year])
        assert (n_groups, max_amount) == (len(amounts), amounts[-1])
        assert values == sorted(values)
        for percentile, value in zip(PERCENTILES, values, strict=True):
            ranks = [rank for rank, amount in enumerate(amounts, 1) if amount == value]
            target_rank = percentile / 100 * n_groups
            assert (
                min(abs(rank - target_rank) for rank in ranks) <= 0.001 * n_groups + 1
            )


def test_peer_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = [Decimal(10**17 + 7919 * n * n) / 100 for n in range(30_000)]
    group_years_df = make_df(
        spark,
        "section_code STRING, tax_year INT, amount DECIMAL(30,2)",
        [("C", 2020, amount) for amount in amounts],
    )
    _assert_percentiles_within_tolerance(
        rows(estimate_peer_quantiles(group_years_df)), {("C", 2020): amounts}
    )


def _distances_to_centroids(vectors, labels):
    centroids = {label: vectors[labels == label].mean(axis=0) for label in set(labels)}
    assigned_dist = np.linalg.norm(
        vectors - np.array([centroids[label] for label in labels]), axis=1
    )
    nearest_dist = np.min(
        [np.linalg.norm(vectors - c, axis=1) for c in centroids.values()], axis=0
    )
    return assigned_dist, nearest_dist


def test_empty_ledger_yields_no_clusters_or_predictions(spark, empty_dir):
    assert estimates.cluster_groups_by_mix(spark, empty_dir).isEmpty()
    assert estimates.predict_missing_section(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(("coded_group", "suggested"), [(12, "B"), (10, None)])
def test_model_is_fitted_on_training_split_only(
    spark, tmp_path, coded_group, suggested
):
    totals = ledger(
        record(make_entity_id(coded_group), 2020, 1, industry_code="06000"),
        record(
            make_entity_id(11), 2020, 1, industry_code="28518", legal_name="HELD OUT"
        ),
        record("-3", 2020, 1),
    )
    result_df = estimates.predict_missing_section(
        spark, write_tables(tmp_path, waiver_totals=totals)
    )
    assert rows(result_df, "predicted_section") == [(suggested,)] * 3


@pytest.mark.parametrize("n_others", [5_000, 200_000])
def test_distinctive_token_predicts_minority_section_despite_class_imbalance(
    spark, n_others
):
    examples_df = spark.range(100 + n_others).selectExpr(
        "string(id) AS entity_id",
        "string(id) AS group_id",
        "IF(id < 100, 'B', IF(id % 2 = 0, 'C', 'G')) AS known_section",
        "IF(id = 0, 'test', 'train') AS split",
        "array('*', 'ltd', 'name' || id, IF(id < 100, 'mining', 'trade')) AS tokens",
    )
    predictions_df = predict_sections(
        examples_df.where("split = 'test'"), fit_section_model(examples_df)
    )
    assert rows(predictions_df, "predicted_section") == [("B",)]


def test_section_scores_are_not_shuffled_and_rare_tokens_score_the_same(
    spark, like_a_cluster
):
    examples_df = spark.range(60).selectExpr(
        "id AS entity_id",
        "id AS group_id",
        "char(65 + id % 3) AS known_section",
        "'train' AS split",
        "array('*', 'trade' || id % 6, 'name' || id) AS tokens",
    )
    model_df = fit_section_model(examples_df).checkpoint()
    predictions_df = predict_sections(examples_df, model_df)
    assert not any(
        {"entity_id", "section"} <= cols for cols in shuffled_columns(predictions_df)
    )
    assert rows(predictions_df) == rows(
        predict_sections(examples_df, model_df, n_common=3)
    )
