"""Test that bucketed, clustered and indexed tables keep correct rows and layout across updates.

All names are synthetic test data.
"""

import random

import pytest

from forgone.distributed.lookup import Lookup
from forgone.operators import deltas, explorer
from forgone.plans.indexed import IndexedTable
from forgone.sources import store as store_module
from forgone.sources.layouts import KeyRanges, TableLayout
from forgone.sources.store import Store
from tests.support import make_df, physical_plan, rows, collect_scan_metrics

BUCKETS = TableLayout(bucket_by="id", n_buckets=4)
NAMES_TABLE = IndexedTable("names", "name_index", "id", ["name"])
NAMES_SCHEMA = "id BIGINT, name STRING, size INT"


def bytes_written(release, name):
    """Return a table's size in bytes, counting only folders written by ``release`` itself."""
    entry = {**release.tables[name]}
    entry["folders"] = [
        folder for folder in entry["folders"] if folder.startswith(release.version)
    ]
    return store_module.Release(release.spark, release.root, tables={name: entry}).size(
        name
    )


def test_bucketed_join_avoids_shuffle_after_upserts(spark, like_a_cluster):
    store, n_rows = Store(spark), 20_000
    dimension_df = spark.range(n_rows).selectExpr("id", "xxhash64(id) AS value")
    with store.publish() as release:
        tables = {"dimension": dimension_df, "fact": spark.range(n_rows + 9)}
        release.write_all(tables, dict.fromkeys(tables, BUCKETS))
    expected, base_bytes, write_ratios = (
        dict(dimension_df.collect()),
        release.size("dimension"),
        [],
    )
    bulk = {n: n * 7919 for n in range(0, n_rows, 2)}
    for changes in (
        {1: 10, 2: None, n_rows: 5},
        {1: None, 2: 7, 3: None},
        bulk,
        {3: 4, 4: None},
    ):
        with store.publish(carry_over=True) as release:
            changes_df = make_df(spark, "id BIGINT, value BIGINT", changes.items())
            release.upsert("dimension", changes_df, ["id"])
            release.withdraw_where("dimension", "value IS NULL")
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        joined_df = (
            store.latest().read("fact").join(store.latest().read("dimension"), "id")
        )
        assert sorted(joined_df.collect()) == sorted(expected.items())
        assert "Exchange" not in physical_plan(joined_df)
        write_ratios.append(bytes_written(release, "dimension") / base_bytes)
    assert max(write_ratios[:2]) < 0.05
    assert len(release.tables["dimension"]["folders"]) == 1


@pytest.mark.parametrize(
    ("layout", "key"),
    [(BUCKETS, []), (BUCKETS, ["value"]), (TableLayout(cluster_by=["id"]), ["value"])],
)
def test_upsert_rejects_key_incompatible_with_layout(spark, layout, key):
    df = spark.range(3).selectExpr("id", "id AS value")
    with pytest.raises(ValueError, match="layout"), Store(spark).publish() as release:
        release.write("table", df, layout)
        release.upsert("table", df, key)


def test_clustered_range_read_applies_changes_and_prunes_files(spark, like_a_cluster):
    store = Store(spark)
    df = spark.range(900).selectExpr("id", "0 AS n")
    with store.publish() as release:
        release.write("table", df, TableLayout(cluster_by=["id"]))
    for changes in ([(5, 1), (6, 1)], [(5, 2), (7, None)], [(800, 3)]):
        with store.publish(carry_over=True) as release:
            release.upsert("table", make_df(spark, "id BIGINT, n INT", changes), ["id"])
            release.withdraw_where("table", "n IS NULL")
    range_df = store.latest().read_ranges(
        "table", KeyRanges.of_values("id", range(5, 9))
    )
    assert rows(range_df) == [(5, 2), (6, 1), (8, 0)]
    assert sum("/v000001/" in file for file in range_df.inputFiles()) == 1
    assert not any("/v000004/" in file for file in range_df.inputFiles())


def test_seek_avoids_full_scan_of_sorted_files_for_few_keys(spark):
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "hash(id DIV 3) AS key", "int(id % 3) AS part"
    )
    with Store(spark).publish() as release:
        release.write("table", df, TableLayout(partition_by="part", sort_by="key"))
    keys = Lookup.measure(spark.range(2).selectExpr("hash(id) AS key"))
    (matched_df,) = deltas.seek(keys, release.read("table"))
    assert collect_scan_metrics(matched_df)["table"]["rows"] < 0.06 * 60_000
    assert rows(matched_df) == rows(deltas.filter_by_keys(df, keys)) != []


def test_index_tracks_updates_and_compacts_stale_postings(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    rng, store = random.Random(0), Store(spark)
    terms = ["a", "cb", "abc", "bbca", "old", "zzz"]

    def make_random_rows(ids):
        return {
            n: (n, "".join(rng.choices("abc", k=rng.randint(0, 7))), 1) for n in ids
        }

    current = make_random_rows(range(1, 40)) | {0: (0, "old", 1)}
    with store.publish() as release:
        NAMES_TABLE.write(release, make_df(spark, NAMES_SCHEMA, current.values()))
    has_stale_postings = []
    for _ in range(3):
        changed_ids = [0, *rng.sample(range(1, 60), 20)]
        upserts = make_random_rows(changed_ids[:15])
        current = {
            n: row for n, row in current.items() if n not in changed_ids
        } | upserts
        with store.publish(carry_over=True) as release:
            keys = Lookup.measure(make_df(spark, "id BIGINT", zip(changed_ids)))
            NAMES_TABLE.update(
                release, make_df(spark, NAMES_SCHEMA, upserts.values()), keys
            )
        hits_df = explorer.search(
            NAMES_TABLE.candidates(release, terms), terms, ["name"]
        )
        expected = [
            (term, *row) for term in terms for row in current.values() if term in row[1]
        ]
        assert sorted(hits_df.collect()) == sorted(expected)
        has_stale_postings.append(not NAMES_TABLE.postings(release, ["old"]).isEmpty())
    assert sorted(NAMES_TABLE.candidates(release, [""]).collect()) == sorted(
        current.values()
    )
    assert has_stale_postings == [True, True, False]


def test_update_writes_only_changed_rows_and_indexes_only_new_text(spark):
    store = Store(spark)
    initial_rows = [(1, "one", 1), (2, None, 2), (3, "three", 3)]
    with store.publish() as initial_release:
        NAMES_TABLE.write(initial_release, make_df(spark, NAMES_SCHEMA, initial_rows))
    with store.publish(carry_over=True) as noop_release:
        NAMES_TABLE.update(noop_release, make_df(spark, NAMES_SCHEMA, initial_rows))
    assert noop_release.paths() == initial_release.paths()
    with store.publish(carry_over=True) as release:
        NAMES_TABLE.update(
            release, make_df(spark, NAMES_SCHEMA, [initial_rows[0], (2, None, 9)])
        )
    (new_path,) = release.paths() - initial_release.paths()
    assert rows(spark.read.parquet(new_path)) == [(2, None, 9), (3, None, None)]
    assert rows(release.read("names")) == [initial_rows[0], (2, None, 9)]


def test_aggregate_delta_drops_zero_group_counts_but_keeps_zero_amounts(spark):
    def agg_df(*records):
        return make_df(
            spark, "state STRING, amount DECIMAL(30,2), n_groups BIGINT", records
        )

    stored_df = agg_df(("N", 5, 1), ("S", 4, 2), (None, 9, 3), ("W", 1, 1))
    old_df = agg_df(("N", 5, 1), ("S", 4, 1), (None, 2, 1))
    new_df = agg_df((None, 3, 1), ("E", 0, 1))
    updated_df = deltas.apply_aggregate_delta(stored_df, old_df, new_df)
    assert set(rows(updated_df)) == {
        ("S", 0, 1),
        (None, 10, 3),
        ("W", 1, 1),
        ("E", 0, 1),
    }
    assert updated_df.dtypes == stored_df.dtypes
