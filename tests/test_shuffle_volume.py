"""Tests that operators shuffle only relevant rows, even without broadcast joins. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from forgone.distributed import sieve
from forgone.distributed.lookup import Lookup
from forgone.jobs.dossiers import publish_company_dossiers, update_dossiers
from forgone.operators import audits, deltas, marts
from forgone.plans.clustered import read_by_cluster_keys
from forgone.session import checkpoint
from forgone.sources import store as store_module
from forgone.sources.layouts import TableLayout
from forgone.sources.store import Release, Store
from forgone.sources.tables import TOTALS_FIELDS
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    counting_shuffles,
    csv_bytes,
    make_download,
    make_entity_id,
    make_df,
    ledger,
    record,
    rows,
    write_tables,
)


@pytest.mark.parametrize(("n_words", "most_moved"), [(2**20, 250), (1, 4002)])
def test_rows_without_matching_key_are_not_shuffled(
    spark, like_a_cluster, monkeypatch, n_words, most_moved
):
    monkeypatch.setattr(sieve, "_WORDS", n_words)
    df = make_df(
        spark, "id BIGINT, text STRING", [(n, f"t{n}") for n in [None, *range(2000)]]
    )
    keys = Lookup.measure(
        make_df(spark, "id INT", [(n,) for n in [None, *range(0, 2000, 20)]])
    )
    with counting_shuffles(spark) as shuffled_rows:
        matched = rows(deltas.filter_by_keys(df, keys))
        unmatched = rows(keys.others(df, ["id"]))
    assert matched == rows(df.join(keys.rows, "id", "semi"))
    assert unmatched == rows(df.join(keys.rows, "id", "anti"))
    assert 200 <= shuffled_rows["text"] <= most_moved


def test_reading_upserts_shuffles_only_the_replaced_rows(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(store_module, "_FEW_CHANGED_BYTES", 0)
    store = Store(spark)
    with store.publish() as release:
        release.write("notes", spark.range(1000).selectExpr("id", "'old' AS text"))
    with store.publish(carry_over=True) as release:
        release.upsert(
            "notes", spark.range(990, 1010).selectExpr("id", "'new' AS text"), ["id"]
        )
    with counting_shuffles(spark) as shuffled_rows:
        notes = dict(rows(release.read("notes")))
    assert notes == {n: "old" if n < 990 else "new" for n in range(1010)}
    assert shuffled_rows["text"] < 50


def test_read_by_cluster_keys_avoids_shuffle_for_many_keys(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_WORDS", 2)
    with Store(spark).publish() as release:
        notes_df = spark.range(900).selectExpr("id DIV 3 AS owner", "id AS note")
        release.write("notes", notes_df, TableLayout(cluster_by=("owner",)))
    owner_keys = Lookup(spark.range(0, 300, 5).toDF("owner").hint("merge"))
    with counting_shuffles(spark) as shuffled_rows:
        actual = rows(read_by_cluster_keys(release, "notes", owner_keys))
    assert sorted(actual) == [(n // 3, n) for n in range(900) if n // 3 % 5 == 0]
    assert not shuffled_rows["note"]


def test_dossier_update_compares_only_restated_records(spark, tmp_path):
    records = ledger(
        *(record(make_entity_id(1, n % 50 + 1), 2020, n) for n in range(500))
    )
    data_dir = write_tables(tmp_path, waiver_totals=records)
    store = Store(spark)
    publish_company_dossiers(spark, data_dir, store.root)
    restated_csv = csv_bytes(TOTALS_FIELDS, [record(make_entity_id(1, 1), 2020, 7)])
    add_file(
        data_dir, "ledger_files", [make_download(1, "2020_t.csv", 1, restated_csv)]
    )
    with counting_shuffles(spark) as shuffled_rows:
        years_df = update_dossiers(spark, data_dir, store.root)
    assert (
        rows(years_df, "n_records") == [(491,)]
        and store.latest().read("records").count() == 491
    )
    assert 0 < shuffled_rows["was"] < 100


def test_rank_changes_are_computed_without_reshuffling_mart(spark):
    def make_entity_years(amount_expr):
        return spark.range(120).selectExpr(
            "string(id DIV 3) AS group_id",
            "group_id AS entity_id",
            "'C' AS section_code",
            "int(2020 + id % 3) AS tax_year",
            f"CAST({amount_expr} AS DECIMAL(30,2)) AS amount",
        )

    labels_df = make_df(spark, "label_maps", [])
    mart_df = checkpoint(marts.mart_group_year(make_entity_years("id + 1"), labels_df))
    restated_df = make_entity_years(
        "CASE id WHEN 0 THEN 4 WHEN 3 THEN 1 ELSE id + 1 END"
    )
    restated_df = restated_df.where("NOT (group_id = '0' AND tax_year = 2022)")
    group_keys = Lookup.measure(
        make_df(spark, "group_id STRING", [("0",), ("1",), ("2",)])
    )
    with counting_shuffles(spark) as shuffled_rows:
        changes = rows(
            deltas.compute_group_year_changes(
                mart_df, restated_df, group_keys, range(2020, 2023), labels_df
            )
        )
    expected_upserts = rows(
        marts.mart_group_year(restated_df, labels_df).subtract(mart_df)
    )
    assert_same_rows(changes, [*expected_upserts, ("0", 2022, *[None] * 13)])
    assert len(changes) < 50 and not shuffled_rows["rank_year"]


def test_raw_fields_are_shuffled_only_for_evidence_records(spark, like_a_cluster):
    valid_records = [record(make_entity_id(n), 2020, n) for n in range(500)]
    anomalous_records = [
        record(make_entity_id(1), 2020, -5),
        record(audits.SENTINEL_ID, 2020, 5),
        *valid_records[:3],
    ]
    detail_df = make_df(
        spark, "waiver_detail", ledger(*valid_records, *anomalous_records)
    )
    with counting_shuffles(spark) as shuffled_rows:
        evidence = audits.extract_evidence_records(
            detail_df, audits.duplicate_rows(detail_df)
        )
    counts = {name: df.count() for name, df in evidence.items()}
    assert counts == {"repeated": 3, "negative": 1, "sentinel": 1}
    assert 5 <= shuffled_rows["legal_name"] < 25
