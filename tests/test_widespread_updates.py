"""Tests that updates affecting most recipients avoid unnecessary recomputation.

All recipients and amounts are synthetic.
"""

from forgone.jobs import maintenance
from forgone.jobs.warehouse import build_warehouse_if_empty
from tests.support import make_df, rows


def test_new_year_does_not_reaggregate_recipients_prior_years(spark):
    schema = "entity_id STRING, tax_year INT"
    staged_df = make_df(
        spark, schema, [("a", 2023), ("a", 2024), ("a", 2024), ("b", 2023), ("b", 2024)]
    )
    affected_keys = maintenance.AffectedKeys.by(
        make_df(spark, schema, [("a", 2024), ("b", 2023)])
    )
    assert rows(*affected_keys.records_in(staged_df)) == [
        ("a", 2024),
        ("a", 2024),
        ("b", 2023),
    ]
