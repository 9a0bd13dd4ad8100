"""Test the n-gram table against exact counts, and sampling against Python and SQL references."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from forgone.llm import queries
from forgone.llm.importance import ImportanceModel, draw_by_weight, resample
from forgone.llm.importance.ranges import ByteRanges
from forgone.llm.importance.table import NgramTable
from forgone.llm.plain_sql import IMPORTANCE_DRAWS_SQL
from forgone.llm.words import sizes_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    folded,
    generate_text,
    stored,
    vocabulary,
    write_corpus,
)
from tests.support import make_df, physical_plan, rows


def reference_importance_samples(
    docs: dict[int, str | None], target: list[str | None]
) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(text))

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[i : i + n] for n in (1, 2, 3) for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]

    doc_buckets = {doc_id: hash_ngrams(text) for doc_id, text in docs.items()}
    source_counts = Counter(
        bucket for buckets in doc_buckets.values() for bucket in buckets
    )
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[n] + 1) * source_total / ((source_counts[n] + 1) * target_total)
        for n in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    weights, scores = {}, {}
    for doc_id, buckets in doc_buckets.items():
        id_hash = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weights[doc_id] = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scores[doc_id] = weights[doc_id] + gumbel_noise
    eligible_ids = [
        doc_id for doc_id, text in docs.items() if len(tokenize(text)) >= 20
    ]
    sampled_ids = sorted(eligible_ids, key=lambda n: (-scores[n], n))[
        : 5 * len(eligible_ids) // 100
    ]
    ranks = {doc_id: rank for rank, doc_id in enumerate(sampled_ids, 1)}
    return [
        (n, len(doc_buckets[n]), weights[n], scores[n], ranks.get(n))
        for n in sorted(docs)
    ]


def to_byte_ranges(values: list[bytes]) -> ByteRanges:
    lengths = np.array(list(map(len, values)), int)
    return ByteRanges(
        np.frombuffer(b"".join(values), np.uint8),
        sizes_to_offsets(lengths)[:-1],
        lengths,
    )


def test_byte_range_hashes_and_equality_match_reference_across_lengths():
    values = [random.Random(n).randbytes(n % 70) for n in range(700)]
    assert to_byte_ranges(values).xxhash64().tolist() == list(
        map(xxhash.xxh64_intdigest, values)
    )
    assert to_byte_ranges(values).crc32().tolist() == list(map(zlib.crc32, values))

    pairs = [
        (bytes(n), (bytes(i) + b"x" + bytes(n))[:n])
        for n in range(40)
        for i in range(40)
    ]
    ranges = to_byte_ranges(
        [value for pair in [*pairs, (b"a", b"ab")] for value in pair]
    )
    assert ranges[::2].equal(ranges[1::2]).tolist() == [
        *(a == b for a, b in pairs),
        False,
    ]


@pytest.mark.parametrize("key_bits", [64, 2, 0])
@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=4).map(str.encode), max_size=80))
def test_only_equal_ngrams_share_a_slot_despite_hash_collisions(key_bits, ngrams):
    table = NgramTable(
        to_byte_ranges(ngrams),
        97,
        lambda ranges: ~(ranges.xxhash64() & 2**key_bits - 1),
    )
    assert len(set(zip(ngrams, table.slots, strict=True))) == len(set(ngrams))
    assert table.counts[table.slots].tolist() == [
        ngrams.count(ngram) for ngram in ngrams
    ]
    assert table.gather(np.arange(97)).tolist() == [
        zlib.crc32(ngram) % 97 for ngram in ngrams
    ]


def test_edge_cases_and_text_spanning_multiple_tables_match_reference(
    spark, like_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 80_000),
        *(generate_text(n % 150, n % 45) for n in range(200)),
    ]
    target = [*EDGE_CASE_TEXTS, generate_text(30, 30), generate_text(44, 44).upper()]
    docs = documents(spark, texts).selectExpr("*", "'x' AS weight", "2 AS bucket")
    weighted_df = ImportanceModel.fit(docs, documents(spark, target)).weigh(docs)
    assert "hashpartitioning" not in physical_plan(weighted_df)
    ranked_df = draw_by_weight(weighted_df.drop("text"))
    actual = rows(ranked_df, "doc_id", "n_features", "weight", "score", "rank")
    assert sorted(actual) == reference_importance_samples(
        dict(enumerate(texts)), target
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs = {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}
    target = [item["text"] for item in stored(sample_dir, "benchmark")]
    assert sorted(
        rows(queries.importance_draws(spark, sample_dir))
    ) == reference_importance_samples(docs, target)


def test_importance_samples_match_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 90, 10 + n % 30) for n in range(120)),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[(n - 5, text, None, None, None) for n, text in enumerate(texts)],
        benchmark=enumerate([None, generate_text(25, 35), generate_text(26, 12)]),
    )
    assert_matches_sql(
        queries.importance_draws(spark, data_dir), IMPORTANCE_DRAWS_SQL, data_dir
    )


def test_sampling_handles_ties_null_ids_duplicates_and_column_conflicts(spark):
    schema = "doc_id BIGINT, n_words BIGINT, weight BIGINT"
    noise_df = draw_by_weight(make_df(spark, schema, [(n, 0, 0) for n in (1, 2, None)]))
    tied_rows = [(n, 20, -noise) for n, noise in rows(noise_df, "doc_id", "score")]
    weighted_df = make_df(
        spark, schema, [*tied_rows, tied_rows[0], (3, 19, 10**6), (4, None, 10**6)]
    )
    ranked_df = draw_by_weight(
        weighted_df.selectExpr("*", "7 rank", "8 row", "9 _part"), percent=99
    )
    assert rows(ranked_df, "doc_id", "rank") == [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, None),
        (4, None),
        (None, None),
    ]
    assert set(rows(ranked_df, "row", "_part")) == {(8, 9)}


def test_resample_selects_documents_similar_to_target(spark):
    target_vocab = vocabulary("wxyz", 40)
    texts = [
        generate_text(n, 40, target_vocab) if n % 10 == 0 else generate_text(n, 40)
        for n in range(200)
    ]
    target_df = documents(
        spark, [generate_text(-n, 200, target_vocab) for n in range(1, 30)]
    )
    sample = resample(
        documents(spark, texts).selectExpr("*", "1 AS _key"), target_df
    ).collect()
    assert sorted(row.rank for row in sample) == list(range(1, 11))
    assert all(row.doc_id % 10 == 0 and row.text == texts[row.doc_id] for row in sample)
