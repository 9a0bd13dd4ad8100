"""Tests for the search index storage format. All names are synthetic."""

from forgone.operators import search_index
from forgone.plans.indexed import IndexedTable
from forgone.sources.layouts import TableLayout
from forgone.sources.store import Store
from tests.support import make_df, rows

NAMES_SCHEMA = "id BIGINT, name STRING"
NAMES_TABLE = IndexedTable("names", "grams", "id", ["name"])


def test_packed_index_stores_each_key_once(spark):
    with Store(spark).publish() as release:
        NAMES_TABLE.write(
            release,
            make_df(spark, NAMES_SCHEMA, [(n, f"kite works {n}") for n in range(200)]),
        )
    assert release.read("grams").selectExpr("explode(keys)").count() == 200
    assert rows(NAMES_TABLE.postings(release, ["kit"]), "keys") == [(list(range(200)),)]
    assert rows(NAMES_TABLE.candidates(release, ["s 127"]), "id") == [(127,)]


def test_unpacked_posting_lists_support_search_and_update(spark):
    store = Store(spark)
    names_df = make_df(spark, NAMES_SCHEMA, [(1, "kite"), (2, "rope")])
    with store.publish() as unpacked_release:
        unpacked_release.write("names", names_df, TableLayout(cluster_by=("id",)))
        postings_df = search_index.build_posting_lists(names_df, "id", ["name"])
        unpacked_release.write(
            "grams", postings_df, TableLayout(cluster_by=("gram", "block"))
        )
    assert rows(NAMES_TABLE.candidates(unpacked_release, ["kite"]), "id") == [(1,)]
    with store.publish(carry_over=True) as updated_release:
        NAMES_TABLE.update(
            updated_release, make_df(spark, NAMES_SCHEMA, [(1, "kite"), (2, "kites")])
        )
    assert rows(NAMES_TABLE.candidates(updated_release, ["kite"]), "id") == [(1,), (2,)]
