"""Tests that incremental warehouse updates match a full build while processing only changed data.

All recipients and figures are synthetic.
"""

import re
from forgone.jobs.warehouse import build_warehouse_if_empty
from forgone.plans.warehouse import CUBE_TABLE
from forgone.sources.layouts import TableLayout
from forgone.sources.store import Store
from tests.support import (
    assert_matches_sql,
    connect,
    make_entity_id,
    rows,
)

A = make_entity_id(5)
B = make_entity_id(6)
C = make_entity_id(5, 2)
D = make_entity_id(1)
BYSTANDER = make_entity_id(9)
YEAR_PARTITIONED_TABLES = (
    "stage_totals",
    "stage_detail",
    "fact_entity_year",
    "fact_item_year",
    CUBE_TABLE,
)
NATURAL_KEYS = {
    "entity_key": ("dim_entity", "entity_id"),
    "item_key": ("dim_item", "[waiver_kind, benefit, tax, legal_basis]"),
}


def rewritten_years(before, after) -> dict[str, set[int]]:
    """Return the year partitions whose files differ between two releases, keyed by table."""
    changed_files = {
        n: {*before.read(n).inputFiles()} ^ {*after.read(n).inputFiles()}
        for n in YEAR_PARTITIONED_TABLES
    }
    return {
        name: {int(re.search(r"tax_year=(\d+)", path)[1]) for path in paths}
        for name, paths in changed_files.items()
        if paths
    }


def test_replace_partitions_overwrites_drops_and_adds_individual_partitions(
    spark, tmp_path
):
    def make_versioned_df(version):
        return spark.range(8).selectExpr("int(id % 4) AS part", f"{version} AS version")

    store = Store(spark, tmp_path)
    with store.publish() as first_release:
        first_release.write(
            "numbers",
            make_versioned_df(1).where("part < 3"),
            TableLayout(partition_by="part"),
        )
    with store.publish(carry_over=True) as second_release:
        second_release.replace_partitions(
            "numbers", make_versioned_df(2).where("part <> 2"), {1, 2, 3}
        )
    assert rows(store.latest().read("numbers").distinct()) == [(0, 1), (1, 2), (3, 2)]
    assert rows(first_release.read("numbers").distinct()) == [(0, 1), (1, 1), (2, 1)]
    assert store.superseded_paths() == [
        f"{tmp_path}/v000001/numbers/part={n}" for n in (1, 2)
    ]
    assert store.superseded_paths(keep=2) == []
    with store.publish(carry_over=True) as third_release:
        third_release.replace_partitions(
            "numbers", make_versioned_df(3).limit(0), range(4)
        )
    assert store.latest().read("numbers").isEmpty()
