"""Tests for reducing the size of large tables, both on disk and before they are written.

All test data is synthetic.
"""

from forgone.distributed.codebook import DictionaryEncoder
from forgone.sources.layouts import TableLayout
from forgone.sources.store import Store
from tests.support import assert_matches_sql, make_df, rows


def test_page_size_scales_with_table_size_within_bounds():
    page_sizes = [
        TableLayout().sized_for(n).rows_per_page for n in (0, 2**18, 2**20, 2**40)
    ]
    assert page_sizes == [256, 256, 1024, 4096]


def test_larger_page_size_reduces_storage_and_persists_after_partition_overwrite(
    spark, tmp_path
):
    df = spark.range(0, 2**15, 1, 1).selectExpr(
        "id", "string(id % 3) AS label", "1 AS part"
    )
    base_layout = TableLayout(partition_by="part", sort_by="id")
    store = Store(spark, tmp_path)
    with store.publish() as release:
        release.write("short", df, base_layout)
        release.write("long", df, base_layout.sized_for(2**22))
    with store.publish(carry_over=True) as release:
        release.replace_partitions("long", df, [1])
    latest_release = store.latest()
    assert latest_release.layout("long").rows_per_page == 4096
    assert latest_release.size("long") < latest_release.size("short")
    assert rows(latest_release.read("long")) == rows(df)


def test_chained_dictionary_encoders_round_trip(spark):
    records = [
        (1, "mill", "North"),
        (2, "mill", None),
        (3, "mine", "North"),
        (4, None, "South"),
    ]
    df = make_df(spark, "id INT, trade STRING, city STRING", records)
    trade_encoder, city_encoder = (
        DictionaryEncoder.of(df, [name], 1, f"_{name}") for name in ("trade", "city")
    )
    encoded_df = city_encoder.shorten(trade_encoder.shorten(df))
    assert rows(encoded_df.where("id = 1"), "trade", "city") == [(None, None)]
    assert rows(city_encoder.restore(trade_encoder.restore(encoded_df))) == rows(df)
