"""Test Spark SQL token counts against the tokenizer library on synthetic texts."""

import pytest

from forgone.llm.chunks import resolve_tokenizer_path
from forgone.llm.mixing import mix_to_targets
from forgone.llm.tables import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    load_language_examples,
    read_documents,
)
from forgone.llm.word_tokens import sum_word_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    encode_texts,
    generate_text,
    write_corpus,
)
from tests.support import make_df, rows


def test_common_and_rare_word_token_counts_match_tokenizer_library(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Café 한 ÿ</w>",
        *(generate_text(n, 80) for n in range(30)),
    ]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    counts_df = sum_word_tokens(documents(spark, texts), ["doc_id"], path, n_common=50)
    assert collect_by_doc_id(counts_df, "n_tokens") == list(
        map(len, encode_texts(PACKING_TOKENIZER, texts))
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="end-of-word"):
        sum_word_tokens(
            documents(spark, ["a"]),
            ["doc_id"],
            resolve_tokenizer_path(COUNTING_TOKENIZER),
        )


def test_mixing_weights_each_row_by_its_token_count(spark):
    texts = ["the the", "xqzjv wkxqz", "xqzjv wkxqz", None]
    docs = documents(spark, texts, [None, 1, 1, 1])
    labelled_df = make_df(spark, "text STRING, domain STRING", [("the", "a")])
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    mixed_df = mix_to_targets(docs, labelled_df, {"a": 1}, tokenizer_path=path)
    expected = zip(texts, map(len, encode_texts(PACKING_TOKENIZER, texts)), strict=True)
    assert sorted(rows(mixed_df, "text", "n_tokens"), key=repr) == sorted(
        expected, key=repr
    )


def test_language_examples_include_each_high_quality_document_once(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, "word", "en", "web", 4) for n in range(25_001)],
        labels=[(n, int(n > 0), 0) for n in [*range(25_001), 7]],
    )
    assert (
        load_language_examples(spark, read_documents(spark, data_dir), data_dir).count()
        == 25_000
    )
