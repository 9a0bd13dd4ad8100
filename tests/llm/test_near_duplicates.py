"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from forgone.llm import queries
from forgone.llm.near_duplicates import JaccardJoin, Similarity, drop_near_duplicates
from forgone.llm.plain_sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    folded,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, rows


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of(folded(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[n : n + width]) for n in starts)


def generate_near_duplicates() -> list[str | None]:
    """Generate clusters of successively edited texts, with many pairs near any threshold."""
    rng = random.Random(0)
    texts = []
    for cluster_id, size in enumerate([150, 30, 9, 5, *[3] * 10, *[2] * 20]):
        members = [generate_text(cluster_id, rng.randint(6, 90)).split()]
        while len(members) < size:
            words = list(rng.choice([members[0], members[-1]]))
            for _ in range(rng.randint(0, 2)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 3)] = rng.choices("xyz", k=2)
            members.append(words)
        footers = ["", "", generate_text("footer", 9)]
        texts += [" ".join(words) + rng.choice(footers) for words in members]
    rng.shuffle(texts)
    return [*texts, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    ("similarity", "max_rare", "chunk_size"),
    [(Similarity(), 8, 16), (Similarity(), 1000, 512), (Similarity(2, 60), 1, 7)],
)
def test_edges_and_components_match_brute_force(
    spark, like_a_cluster, similarity, max_rare, chunk_size
):
    texts = generate_near_duplicates()
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    edges, components = [], list(range(len(shingle_sets)))
    for (id_a, a), (id_b, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= similarity.min_percent * len(a | b):
            low, high = sorted([components[id_a], components[id_b]])
            components = [
                low if component == high else component for component in components
            ]
            if canonical_ids[id_a] == id_a and canonical_ids[id_b] == id_b:
                edges.append((id_a, id_b, len(a & b) / len(a | b)))

    join = JaccardJoin(documents(spark, texts), similarity, max_rare, chunk_size)
    assert_same_rows(rows(join.links()), edges)
    assert_same_rows(
        rows(join.copies()),
        [(n, canonical) for n, canonical in enumerate(canonical_ids) if n != canonical],
    )
    expected = list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, strict=True)
    )
    assert_same_rows(rows(join.components()), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(start: int, n_shingles: int) -> str:
        return " ".join(map(str, range(start, start + n_shingles + 4)))

    texts = [
        make_text(0, 100),
        make_text(0, 75),
        make_text(500, 100),
        make_text(500, 74),
    ]
    assert collect_by_doc_id(
        JaccardJoin(documents(spark, texts)).components(), "component_id"
    ) == [0, 0, 2, 3]


def test_prefix_extends_while_cheap_and_stops_before_frequent_shingles():
    similarity = Similarity()
    assert similarity.shortest_prefix(100) == 26
    assert similarity.cheapest_prefix(np.array([2] * 30 + [10_000] * 70)) == 30
    assert similarity.cheapest_prefix(np.array([2] * 26 + [10_000] * 74)) == 26
    assert similarity.cheapest_prefix(np.array([1] * 25 + [2] * 75)) == 26


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_groups_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS_SQL, data_dir)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    texts = [
        text,
        f"{text} More.",
        other_text,
        other_text,
        other_text,
        None,
        None,
        text,
    ]
    docs = documents(spark, texts, [5, 3, 7, 7, 8, 10, 11, None])
    docs = docs.selectExpr("1 AS component_id", "*", "2 AS is_repeated", "3 AS size")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id") == [(10,), (11,), (3,), (7,), (None,)]
