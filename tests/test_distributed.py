"""Test the distributed primitives against brute-force results."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from forgone.distributed.components import connected_components
from forgone.distributed.kmeans import refine_clusters
from forgone.distributed.lookup import BROADCAST_LIMIT_SETTING, Lookup
from forgone.distributed.matching import with_first_matching_rule
from forgone.distributed.medians import exact_medians
from forgone.distributed.ranking import (
    top_rows_per_key,
    with_global_row_number,
    with_running_total,
)
from forgone.distributed.similarity import find_similar_pairs
from forgone.distributed.skew import (
    salted_join,
    find_duplicate_key_rows,
    with_group_aggregates,
)
from tests.support import make_df, physical_plan, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def _largest_partition_share(df):
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_global_row_numbers_follow_sort_order_across_partitions(spark):
    rng = random.Random(1)
    values = [(n, rng.choice([0, 0, rng.randint(-50, 50), None])) for n in range(3000)]
    order = [F.desc_nulls_last("score"), "id"]
    ranked_df = with_global_row_number(
        make_df(spark, "id INT, score INT", values), order, "place", first=0
    )
    sorted_rows = sorted(
        values, key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )
    assert dict(rows(ranked_df, "id", "place")) == {
        row[0]: n for n, row in enumerate(sorted_rows)
    }
    assert _largest_partition_share(ranked_df) < 0.5


def test_top_rows_per_key_applies_limit_before_shuffle(spark):
    numbers_df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    top_df = top_rows_per_key(numbers_df, ["parity"], [F.desc("id")], 2, "place")
    assert rows(top_df, "id", "place") == [(96, 2), (97, 2), (98, 1), (99, 1)]
    assert "2, Partial" in physical_plan(top_df)


@pytest.mark.parametrize("limit", [0, 10_000])
def test_lookup_joins_correctly_and_is_broadcast_only_when_small(
    spark, configure, limit
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    words_df = make_df(spark, "word STRING", [("b",), (None,), ("a",), ("b",), ("",)])
    lookup = Lookup.measure(words_df.distinct()).numbered(["word"], "key")
    keyed_df = lookup.attach(words_df, ["word"], ["key"])
    assert rows(keyed_df, "key", "word") == [
        (0, ""),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, None),
    ]
    assert ("Broadcast" in physical_plan(keyed_df)) == lookup.is_small == (limit > 0)


def test_hot_key_is_split_when_lookup_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            BROADCAST_LIMIT_SETTING: 0,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    members_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "IF(id % 100 > 0, -1, id) AS team"
    )
    team_lookup = Lookup.measure(members_df.groupBy("team").count())
    assert (
        _largest_partition_share(team_lookup.attach(members_df, ["team"], ["count"]))
        < 0.25
    )


@pytest.mark.parametrize("is_counted", [False, True])
def test_salting_distributes_hot_key_of_large_lookup_and_keeps_all_rows(
    spark, is_counted
):
    members_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2900, NULL, int(id)) AS team"
    )
    teams = members_df.where("id < 2990").groupBy(F.expr("bigint(team) AS team"))
    lookup = Lookup.measure(
        teams.agg(F.expr("min(id) AS leader"), F.expr("count(*) AS size"))
    )
    if is_counted:
        lookup = lookup.with_usage("size")
    joined_df = lookup.attach(
        members_df, ["team"], ["leader"], spread_by="id", how="left"
    )
    assert joined_df.columns == ["id", "team", "leader"]
    expected = [*[0] * 2900, *range(2900, 2990), *[None] * 10]
    assert sorted(rows(joined_df, "id", "leader")) == list(enumerate(expected))
    assert _largest_partition_share(joined_df) < 0.4


def test_group_aggregates_distribute_hot_key_across_partitions(spark):
    members_df = spark.range(3000).selectExpr("id", "IF(id < 2900, -1, id) AS team")
    result_df = with_group_aggregates(
        members_df, ["team"], [F.expr("count(*) AS size")], "id"
    )
    assert Counter(size for (size,) in rows(result_df, "size")) == {2900: 2900, 1: 100}
    assert _largest_partition_share(result_df) < 0.5


def test_salted_join_distributes_hot_key_across_partitions(spark):
    members_df = spark.range(3000).selectExpr("id", "IF(id < 2900, -1, id) AS team")
    joined_df = salted_join(
        make_df(spark, "team BIGINT", [(-1,), (2950,), (7,)]), members_df, "team", "id"
    )
    assert sorted(member for (member,) in rows(joined_df, "id")) == [*range(2900), 2950]
    assert _largest_partition_share(joined_df) < 0.5


def test_duplicate_key_detection_distributes_hot_key_across_partitions(spark):
    members_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2900, -1, least(id, 2998)) AS team"
    )
    duplicates_df = find_duplicate_key_rows(members_df, "team", "id")
    assert sorted(member for (member,) in rows(duplicates_df, "id")) == [
        *range(2900),
        2998,
        2999,
    ]
    assert _largest_partition_share(duplicates_df) < 0.5


@pytest.mark.parametrize("limit", [3, 200, 10**6])
def test_medians_are_exact_regardless_of_value_distribution(spark, limit):
    rng = random.Random(2)
    groups = {
        "single": [-3.0],
        "pair": [1.0, 30.0],
        "odd": [rng.gauss(0, 3) for _ in range(1001)],
        "even": [rng.gauss(8, 1) for _ in range(1000)],
        "constant": [2.5] * 400,
        "mostly tied": [1.0] * 300 + [rng.gauss(1, 0.001) for _ in range(300)],
        "two heaps": [
            base + rng.random() / 1e4 for base in (0, 20) for _ in range(300)
        ],
        "nested heaps": [
            5 + rng.random() * 10 ** -rng.choice([2, 6, 12, 12]) for _ in range(900)
        ],
    }
    values = [(name, x) for name, xs in groups.items() for x in xs]
    df = make_df(spark, "name STRING, value DOUBLE", values)
    medians_df = exact_medians(df, ["name"], "value", len(values), limit)
    assert rows(medians_df) == sorted(
        (k, len(v), statistics.median(v)) for k, v in groups.items()
    )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_first_matching_rule_agrees_with_brute_force(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    rng = random.Random(3)
    texts = {
        "".join(rng.choices("ab%.\n😀", k=rng.randint(0, 14))) for _ in range(400)
    } | {None}
    patterns = [
        "".join(rng.choices("ab%.\n😀", k=rng.randint(3, 5))) for _ in range(200)
    ] + ["a", ""]
    matched_df = with_first_matching_rule(
        make_df(spark, "name STRING", [(text,) for text in texts]),
        F.col("name"),
        make_df(
            spark,
            "pattern STRING, no INT",
            [(pattern, i) for i, pattern in enumerate(patterns)],
        ),
        F.col("pattern"),
        priority="no",
    )
    matches = {
        t: [i for i, p in enumerate(patterns) if t is not None and p in t]
        for t in texts
    }
    assert set(rows(matched_df, "name", "rule.no", "n_matches")) == {
        (text, min(rule_ids, default=None), len(rule_ids))
        for text, rule_ids in matches.items()
    }


def test_connected_components_handle_long_chain_hub_and_isolated_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    hub_edges = [(999, spoke) for spoke in range(300, 600)]
    edges = [*pairwise(chain), *hub_edges, (700, 701), (701, 700), (800, 800)]
    roots_df = connected_components(make_df(spark, "a INT, b INT", edges))
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(301, 600), 999], 300),
    }
    assert sorted(rows(roots_df)) == sorted({**expected, 701: 700}.items())


def _edit_distance(a, b):
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("block_limit", [1, 1000])
def test_finds_all_similar_pairs_even_in_oversized_blocks(spark, block_limit):
    rng = random.Random(5)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "b", "c"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    stems = ["".join(rng.choices("abc", k=n)) for n in (1, 3, 4, 6, 9, 12, 13, 17, 31)]
    stems += [stem + "mercantilltda" for stem in stems[:4]]
    texts = sorted({apply_random_edits(stem) for stem in stems for _ in range(30)})
    candidate_pairs = (
        (a, b) for a, b in combinations(texts, 2) if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, n) for a, b in candidate_pairs if (n := _edit_distance(a, b)) <= 2
    ]
    pairs_df = find_similar_pairs(
        make_df(spark, "text STRING", [(t,) for t in texts]), block_limit
    )
    assert len(expected) > 500
    assert sorted(rows(pairs_df)) == expected


def test_clusters_converge_from_poor_initialization(spark):
    points_df = spark.range(90).selectExpr(
        "id",
        "int(id >= 80) AS cluster_no",
        "array((IF(id < 45, 'a', 'b') AS feature, 1 + id % 3 * 0.1D AS weight)) AS vector",
    )
    assignments_df, centroids_df = refine_clusters(points_df, k=2)
    assert rows(centroids_df) == [
        (0, 45, "a", pytest.approx(1.1)),
        (1, 45, "b", pytest.approx(1.1)),
    ]
    for point_id, cluster, distance in rows(
        assignments_df, "id", "cluster_no", "distance"
    ):
        assert cluster == int(point_id >= 45)
        assert math.isclose(distance, abs(point_id % 3 - 1) * 0.1, abs_tol=1e-6)


def test_empty_clusters_are_reseeded_while_distinct_points_remain(spark):
    points_df = spark.range(60).selectExpr(
        "id",
        "0 AS cluster_no",
        "array(('a' AS feature, pow(3, id % 3) AS weight)) AS vector",
    )
    assignments_df, centroids_df = refine_clusters(points_df, k=4)
    assert rows(centroids_df, "n_points", "mean") == [(20, 1.0), (20, 3.0), (20, 9.0)]
    assert {distance for (distance,) in rows(assignments_df, "distance")} == {0}


def test_running_totals_accumulate_across_blocks(spark):
    totals_df = with_running_total(
        spark.range(1, 50), "id", "id", "total", block_size=8
    )
    assert sorted(rows(totals_df)) == [(n, n * (n + 1) // 2) for n in range(1, 50)]
