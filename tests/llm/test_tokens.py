"""Test token counts and packed sequences against the tokenizer library run on full texts."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from forgone.llm import queries
from forgone.llm.chunks import ChunkCache, resolve_tokenizer_path
from forgone.llm.packing import (
    decompose_into_powers_of_two,
    pack_sequences,
    write_buckets,
)
from forgone.llm.tables import COUNTING_TOKENIZER, PACKING_TOKENIZER
from forgone.llm.token_counts import count_bpe_tokens, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    encode_texts,
    generate_text,
    stored,
)
from tests.support import physical_plan, rows, shuffled_columns

_FRAGMENTS = [*"aZ.,'s1é世 \n\t\r  \u0085　́—", "'re", "  ", "<|endoftext|>", "the"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 6000),
    *("".join(random.Random(n).choices(_FRAGMENTS, k=40)) for n in range(400)),
]


def test_bpe_merges_leftmost_lowest_rank_pair_first():
    assert count_bpe_tokens("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 2
    assert (
        count_bpe_tokens("aaab", {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 1
    )
    assert count_bpe_tokens("", {}) == 0


def test_token_counts_match_tokenizer_library_without_shuffle(spark):
    docs = documents(spark, TEXTS)
    counts_df = count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    assert collect_by_doc_id(counts_df, "n_tokens") == list(
        map(len, encode_texts(COUNTING_TOKENIZER, TEXTS))
    )
    assert "hashpartitioning" not in physical_plan(counts_df)


def test_corpus_token_counts_match_tokenizer_library(spark, sample_dir):
    records = stored(sample_dir, "documents")
    encoded = encode_texts(COUNTING_TOKENIZER, [doc["text"] for doc in records])
    assert set(rows(queries.token_counts(spark, sample_dir))) == {
        (doc["doc_id"], len(doc["text"].encode()), len(token_ids), len(token_ids) > 512)
        for doc, token_ids in zip(records, encoded, strict=True)
    }


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.mark.parametrize(("max_bytes", "n_computed"), [(2**20, 4), (0, 7)])
def test_chunk_cache_recomputes_only_after_eviction(max_bytes, n_computed):
    computed_chunks = []

    def compute_lengths(chunks):
        computed_chunks.extend(chunks)
        return list(map(len, chunks))

    cache = ChunkCache(compute_lengths, pa.int64(), max_bytes)
    for chunks in (["a", "bb"], [], ["ccc", "a"], ["bb", "dddd", "ccc"]):
        assert cache.results(pa.array(chunks, pa.string())).to_pylist() == list(
            map(len, chunks)
        )
    assert len(computed_chunks) == n_computed


def test_length_decomposes_into_descending_powers_of_two():
    doc_indices, lengths = decompose_into_powers_of_two(np.array([9099, 1]), 4096)
    assert lengths.tolist() == [4096, 4096, 512, 256, 128, 8, 2, 1, 1]
    assert doc_indices.tolist() == [0] * 8 + [1]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_packed_sequences_concatenate_to_document_tokens(spark, name):
    packed = pack_sequences(
        documents(spark, TEXTS), resolve_tokenizer_path(name), 2, 256, 512
    ).collect()
    tokens_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for sequence in sorted(packed):
        assert sequence.start == len(tokens_by_doc[sequence.doc_id])
        assert (
            sequence.length == 2**sequence.bucket == len(sequence.token_ids) // 4 <= 256
        )
        tokens_by_doc[sequence.doc_id] += np.frombuffer(
            sequence.token_ids, "<u4"
        ).tolist()
        batches[sequence.batch_id].append(sequence.length)
    assert list(tokens_by_doc.values()) == [
        [*ids, 2] for ids in encode_texts(name, TEXTS)
    ]
    assert len({sequence.sequence_id for sequence in packed}) == len(packed)
    assert all(
        len(set(lengths)) == 1 and sum(lengths) <= 512 for lengths in batches.values()
    )
    assert (
        max(
            Counter(batch[0] for batch in batches.values() if sum(batch) < 512).values()
        )
        == 1
    )


def test_packing_duplicate_rows_and_null_ids_is_independent_of_partitioning(
    spark, tmp_path
):
    docs = documents(spark, ["a b c", "a b c", "d", None], [1, 1, None, None])
    baseline_df, coalesced_df = (
        pack_sequences(df, resolve_tokenizer_path(PACKING_TOKENIZER), 2)
        for df in (
            docs,
            docs.selectExpr("*", "7 AS length", "'x' AS shard").coalesce(1),
        )
    )
    assert rows(baseline_df) == rows(coalesced_df)
    assert rows(baseline_df, "doc_id", "length") == [
        (1, 4),
        (1, 4),
        (None, 1),
        (None, 2),
    ]
    write_buckets(baseline_df, str(tmp_path / "sequences"))
    assert rows(
        spark.read.parquet(str(tmp_path / "sequences")), *baseline_df.columns
    ) == rows(baseline_df)


def test_checksums_match_token_ids_of_each_sequence(spark, odd_corpus):
    encoded = encode_texts(
        PACKING_TOKENIZER, [doc["text"] for doc in stored(odd_corpus, "documents")]
    )
    for sequence in queries.packed_sequences(spark, odd_corpus).collect():
        doc_tokens = np.array([*encoded[sequence.doc_id], 2], "<u4")
        sequence_tokens = doc_tokens[sequence.start : sequence.start + sequence.length]
        assert (sequence.ids_crc32, sequence.doc_tokens, sequence.offset) == (
            zlib.crc32(sequence_tokens),
            len(doc_tokens),
            0,
        )


def test_checksums_are_computed_without_shuffling_token_ids(spark, odd_corpus):
    shuffles = shuffled_columns(queries.packed_sequences(spark, odd_corpus))
    assert any("ids_crc32" in columns for columns in shuffles)
    assert not any("token_ids" in columns for columns in shuffles)
