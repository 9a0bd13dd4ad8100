"""Tests that pruning reduces the rows scanned by warehouse and dossier queries without changing results.

All recipients and figures are synthetic.
"""

import random
from functools import partial

import pytest
from forgone.distributed.lookup import Lookup
from forgone.errors import WrongStoreError
from forgone.jobs.dossiers import Dossiers, publish_company_dossiers
from forgone.jobs.warehouse import build_warehouse, derive_mart
from forgone.operators import explorer, search_index
from forgone.plans import recipients, warehouse
from forgone.plans.warehouse import LEGAL_BASES_TABLE, CUBE_TABLE, open_layers
from forgone.sources.layouts import KeyRanges, TableLayout
from forgone.sources.store import Release, Store
from tests.support import (
    assert_matches_sql,
    counting_shuffles,
    make_entity_id,
    make_df,
    ledger,
    physical_plan,
    record,
    rows,
    collect_scan_metrics,
    write_tables,
)

N_GROUPS = 12_000
CHOSEN = "00004711"
HOT = "00000007"
PER_RECIPIENT_TABLES = {
    "stage_totals",
    "stage_detail",
    "dim_entity",
    "fact_entity_year",
    "fact_item_year",
}


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a skewed dataset with many small groups and one that holds a third of all records."""
    entity_ids = [make_entity_id(group) for group in range(N_GROUPS)] + [
        make_entity_id(4711, 2)
    ]
    entity_ids += [make_entity_id(7, branch) for branch in range(2, N_GROUPS // 2)]
    records = ledger(
        *(
            record(
                entity_id,
                year,
                n % 97,
                legal_name=f"Firma Nº {n:x}",
                legal_basis=f"Law {n % 5}",
            )
            for n, entity_id in enumerate(entity_ids)
            for year in (2020, 2021)
        )
    )
    data_dir = tmp_path_factory.mktemp("wide")
    return write_tables(data_dir, waiver_totals=records, waiver_detail=records)


def run_build_job(spark, data_dir, job=build_warehouse) -> str:
    out_dir = Store(spark).root
    job(spark, data_dir, out_dir)
    return out_dir


@pytest.fixture(scope="module")
def wide_warehouse(spark, wide_dir):
    return run_build_job(spark, wide_dir, partial(build_warehouse, with_index=True))


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_dir):
    return run_build_job(spark, odd_dir, partial(build_warehouse, with_index=True))


@pytest.fixture(scope="module")
def dossiers(spark, wide_dir):
    return Dossiers(
        spark.newSession(), run_build_job(spark, wide_dir, publish_company_dossiers)
    )


@pytest.mark.parametrize("fact", ["fact_entity_year", "fact_item_year"])
def test_stored_facts_join_dim_entity_without_shuffle(
    spark, wide_warehouse, like_a_cluster, fact
):
    release = Store(spark, wide_warehouse).latest()
    joined_df = release.read(fact).join(release.read("dim_entity"), "entity_key")
    assert "SortMergeJoin" in physical_plan(
        joined_df
    ) and "Exchange" not in physical_plan(joined_df)
    assert joined_df.count() == release.read("stage_totals").count()


@pytest.mark.parametrize(
    ("columns", "source"),
    [
        ((), "mart_mechanism_year"),
        (("section_code", "mechanism"), "mart_section_mechanism"),
        (("kind_short", "legal_basis"), "mart_item_year"),
        (("state_code", "waiver_kind", "mechanism"), CUBE_TABLE),
        (("city",), "fact_item_year"),
    ],
)
def test_amount_queries_route_to_smallest_table_with_required_grain(
    spark, odd_dir, odd_warehouse, columns, source
):
    layers = open_layers(spark, odd_dir, odd_warehouse)
    routed_df, expected_df = (
        amounts_df.groupBy("tax_year", *columns).sum("amount")
        for amounts_df in (layers.money_by(*columns), layers.item_amounts(*columns))
    )
    assert collect_scan_metrics(routed_df).keys() - {"dim_item", "dim_entity"} == {
        source
    }
    assert rows(routed_df) == rows(expected_df)


@pytest.mark.parametrize(
    ("columns", "sources"),
    [
        ((), {"mart_year"}),
        (("section_code",), {"mart_section_year"}),
        (("state_code",), {"mart_state_year"}),
        (("section_code", "state_code"), {"fact_entity_year", "dim_entity"}),
    ],
)
def test_totals_queries_route_to_mart_matching_grouping_columns(
    spark, odd_dir, odd_warehouse, columns, sources
):
    routed, raw = (
        open_layers(spark, odd_dir, warehouse_dir)
        .totals_by(*columns)
        .groupBy("tax_year", *columns)
        for warehouse_dir in (odd_warehouse, None)
    )
    assert collect_scan_metrics(routed.sum("amount")).keys() == sources
    assert rows(routed.sum("amount")) == rows(raw.sum("amount"))


def test_single_group_query_prunes_fact_scan(
    spark, wide_dir, wide_warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse, "checkpoint", lambda df: df)
    layers = open_layers(spark, wide_dir, wide_warehouse)
    group_layers = layers.of_groups(
        Lookup.measure(make_df(spark, "group_id STRING", [(CHOSEN,)]))
    )
    amounts_df = group_layers.item_amounts("mechanism")
    assert (
        collect_scan_metrics(amounts_df)["fact_item_year"]["rows"]
        < 0.04 * layers.fact_item_year.count()
    )
    assert rows(amounts_df) == rows(
        layers.item_amounts("mechanism").where(f"group_id = '{CHOSEN}'")
    )


def test_hot_key_in_clustered_table_spans_multiple_files(spark, like_a_cluster):
    skewed_df = spark.range(3000).selectExpr("IF(id < 2500, 0, id) AS key", "id")
    with Store(spark).publish() as release:
        release.write("table", skewed_df, TableLayout(cluster_by=["key", "id"]))
    key_ranges = (KeyRanges.of_values("key", [value]) for value in (0, 2999))
    hot_key_df, rare_key_df = (
        release.read_ranges("table", key_range) for key_range in key_ranges
    )
    assert (len(hot_key_df.inputFiles()), hot_key_df.count()) == (3, 2500)
    assert (len(rare_key_df.inputFiles()), rare_key_df.count()) == (1, 1)


def test_search_index_has_no_false_negatives(spark, like_a_cluster):
    rng = random.Random(0)
    alphabet = [*"abÁé .\n%\\İ株", "😀"]

    def generate_text(max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    records = [
        (n, generate_text(12), rng.choice([None, "", generate_text(3)]))
        for n in range(400)
    ]
    df = make_df(spark, "id INT, a STRING, b STRING", records)
    search_terms = [generate_text(4) for _ in range(40)]
    postings = search_index.build_posting_lists(
        df, "id", ["a", "b"], rows_per_block=50
    ).collect()
    assert max(len(row["keys"]) for row in postings) < 80
    hits = rows(explorer.search(df, search_terms, ["a", "b"]), "search_text", "id")
    index_entries = {(row.gram, key) for row in postings for key in row["keys"]}
    assert all(
        (gram, key) in index_entries
        for term, key in hits
        for gram in search_index.grams_of(term)
    )

    long_terms = [term for term in search_terms if len(term) > 2]
    candidates_df = search_index.candidates(
        spark.createDataFrame(postings), long_terms, "id"
    )
    assert {key for (key,) in candidates_df.collect()} == {
        key
        for key in range(400)
        for term in long_terms
        if all((gram, key) in index_entries for gram in search_index.grams_of(term))
    }


def test_interrupted_publish_preserves_previous_dossiers(
    spark, empty_dir, dossiers, monkeypatch
):
    original_write = Release.write
    previous_release = dossiers.release

    def write_then_interrupt(release, name, *args):
        original_write(release, name, *args)
        raise InterruptedError

    monkeypatch.setattr(Release, "write", write_then_interrupt)
    with pytest.raises(InterruptedError):
        publish_company_dossiers(spark, empty_dir, previous_release.root)
    assert (
        Dossiers(spark, previous_release.root).release.tables == previous_release.tables
    )
    with pytest.raises(WrongStoreError):
        Dossiers(spark, empty_dir)


def test_distinct_counts_avoid_shuffling_every_fact_row(
    spark, wide_dir, wide_warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    layers = open_layers(spark, wide_dir, wide_warehouse)
    with counting_shuffles(spark) as shuffled_rows:
        by_state = rows(derive_mart(layers, "mart_state_year"), "tax_year", "n_groups")
        by_basis = rows(derive_mart(layers, LEGAL_BASES_TABLE), "n_entities")
    assert by_state == [(2020, N_GROUPS), (2021, N_GROUPS)]
    assert sum(count for (count,) in by_basis) == layers.dim_entity.count()
    assert (
        shuffled_rows["group_id"] < 1.1 * N_GROUPS
        and shuffled_rows["legal_basis"] < 100
    )
