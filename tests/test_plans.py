"""Tests for the physical plan properties that let queries scale to a large ledger."""

import re

import pytest
from forgone.jobs.rebuild import rebuild_all
from forgone.plans import comparisons, model, quality
from forgone.plans.real_terms import (
    annualize_series,
    coverage_factors,
    sector_year_matrix,
)
from forgone.plans.recipients import top_groups_real
from forgone.sources.tables import read_table
from tests.support import assert_matches_sql, physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the plans of checkpointed DataFrames, which don't appear in the final query plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


@pytest.mark.parametrize("query", [annualize_series, coverage_factors])
def test_series_are_scanned_in_parallel(spark, odd_dir, query):
    assert "Coalesce" not in physical_plan(query(spark, odd_dir))


@pytest.mark.parametrize("query", [sector_year_matrix, comparisons.compare_to_budget])
def test_matrix_and_budget_queries_avoid_cross_joins(spark, odd_dir, query):
    assert not re.search("Cartesian|NestedLoop", physical_plan(query(spark, odd_dir)))


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (model.mart_year, {"tax_year", "entity_id", "amount"}),
        (model.mart_state_year, {"tax_year", "entity_id", "state_code", "amount"}),
        (quality.reconcile_sources, {"file_name", "entity_id", "amount"}),
    ],
)
def test_ledger_scans_prune_unused_columns(spark, odd_dir, query, columns):
    plan = physical_plan(query(spark, odd_dir), "formatted")
    schemas = re.findall(r"ReadSchema: struct<(.*entity_id.*)>", plan)
    assert {
        name for schema in schemas for name in re.findall(r"(\w+):", schema)
    } == columns


def test_reconcile_sources_uses_single_shuffle(spark, odd_dir):
    assert (
        physical_plan(quality.reconcile_sources(spark, odd_dir)).count("Exchange") == 1
    )
