"""Test that dossier writes use few shuffles and keep shuffled rows small. All data is synthetic."""

from forgone.distributed.codebook import DictionaryEncoder
from forgone.distributed.skew import HotKeys
from forgone.jobs import dossiers
from forgone.sources import layouts
from forgone.sources.layouts import TableLayout
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    rows,
    shuffled_columns,
)


def test_dictionary_encodes_only_frequent_values_and_round_trips_in_order(spark):
    texts = (
        [("x", None)] * 3
        + [(None, None)] * 2
        + [("", "x"), ("y" * 5000, "")]
        + [(None, "x")]
    )
    records = [(n, *pair) for n, pair in enumerate(texts)]
    df = make_df(spark, "n INT, a STRING, b STRING", records[::-1])
    encoder = DictionaryEncoder.of(df, ["a", "b"], max_entries=2)
    encoded_df = encoder.shorten(df)
    assert rows(encoded_df.where("nvl(a, b) IS NOT NULL"), "n") == [(5,), (6,), (7,)]
    assert (
        encoder.restore(encoded_df.repartition(1).sortWithinPartitions("n")).collect()
        == records
    )


def test_range_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(layouts, "_ROWS_PER_RANGE", 10)
    n_ranges = spark.sparkContext.defaultParallelism + 1
    result_df = TableLayout(cluster_by=("id",)).in_ranges(
        spark.range(10 * n_ranges), 10 * n_ranges
    )
    assert result_df.rdd.getNumPartitions() == n_ranges


def test_only_hot_keys_are_pre_aggregated(spark):
    df = spark.range(300).selectExpr(
        "IF(id < 200, NULL, id DIV 2) AS key", "id AS amount"
    )
    hot_keys = HotKeys.of(df, "key", many=50)
    expected = [(None, sum(range(200))), *((n // 2, n) for n in range(200, 300))]
    assert_same_rows(rows(hot_keys.gather(df, ["key"], "amount")), expected)


def test_facets_and_years_each_shuffle_compact_rows_once(spark, odd_dir, monkeypatch):
    original_writer = TableLayout.writer
    written_dfs = {}

    def spy_writer(layout, df, *args):
        written_dfs[layout.cluster_by[1:]] = df
        return original_writer(layout, df, *args)

    monkeypatch.setattr(TableLayout, "writer", spy_writer)
    dossiers.publish_company_dossiers(spark, odd_dir)
    (facet_shuffle_cols,), (year_shuffle_cols,) = (
        [
            cols
            for cols in shuffled_columns(written_dfs[dossiers.PARTS[part]])
            if "group_id" in cols
        ]
        for part in ("facets", "years")
    )
    assert "_code" in facet_shuffle_cols and "profile" in year_shuffle_cols
