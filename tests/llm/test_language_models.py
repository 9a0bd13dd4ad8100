"""Test the distributed language models against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from forgone.llm import queries
from forgone.llm.language_models import PpmModel, UnigramModel, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    folded,
    generate_text,
    stored,
    words_of,
)
from tests.support import assert_same_rows, rows

END = 0xFF


def steps(text: str | None, order: int):
    """Yield each symbol with its contexts, longest first."""
    stream = bytes([END] * order) + (text or "").encode() + bytes([END])
    for pos in range(order, len(stream)):
        yield stream[pos], [stream[pos - depth : pos] for depth in range(order, -1, -1)]


def ppm_scores(train_texts: list, texts: list, order: int) -> list[float]:
    trie = defaultdict(Counter)
    for symbol, contexts in (
        step for text in train_texts for step in steps(text, order)
    ):
        for context in contexts:
            trie[context][symbol] += 1

    def probability(symbol: int, contexts: list[bytes]) -> float:
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            counts = {s: n for s, n in trie[context].items() if s not in excluded}
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return [
        sum(math.log10(probability(*step)) for step in steps(text, order))
        for text in texts
    ]


def unigram_results(train_texts: list, texts: list) -> list[tuple]:
    def tokenize(text):
        return [*words_of(folded(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    freqs_per_text = [[counts[token] for token in tokenize(text)] for text in texts]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.1) / denominator) for n in freqs),
        )
        for freqs in freqs_per_text
    ]


@pytest.mark.parametrize(("order", "max_broadcast_keys"), [(4, 2**20), (6, 40), (0, 0)])
def test_scores_match_reference_models(
    spark, like_a_cluster, order, max_broadcast_keys
):
    train_texts = [
        *EDGE_CASE_TEXTS[::2],
        *(generate_text(n, 40) for n in range(10)),
        "abracadabra",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40),
        generate_text(99, 200),
        "abracadabrx cadabra",
    ]
    train_df = documents(spark, train_texts)
    models = [UnigramModel(train_df), PpmModel(train_df, order)]
    scored_rows = sorted(
        score_texts(documents(spark, texts), models, max_broadcast_keys).collect()
    )
    assert [row.ppm_score for row in scored_rows] == pytest.approx(
        ppm_scores(train_texts, texts, order)
    )
    for row, expected in zip(
        scored_rows, unigram_results(train_texts, texts), strict=True
    ):
        assert (row.n_tokens, row.n_known, row.unigram_score) == pytest.approx(expected)


def test_ppm_probabilities_sum_to_one_per_context(spark):
    model = PpmModel(documents(spark, ["abracadabra", "abba cab"]), order=2)
    contexts = [int.from_bytes(context) for context in (b"ab", b"zb", b"zz")]
    keys_df = spark.range(256).selectExpr(
        f"explode(array{tuple(contexts)}) AS context", "id"
    )
    scored_df = model.with_values(
        keys_df.selectExpr("context", "context * 256 + id AS key")
    )
    totals_df = (
        scored_df.selectExpr("context", "pow(10, ppm_score) AS p")
        .groupBy("context")
        .sum("p")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1, 1])


def test_untrained_model_scores_duplicate_rows_independently(spark):
    docs = documents(spark, ["ab", "ab", None], [1, 1, 2]).selectExpr(
        "*", "5 _row", "6 ppm_score"
    )
    scored_df = score_texts(docs, [PpmModel(documents(spark, []))])
    assert collect_by_doc_id(scored_df, "ppm_score") == pytest.approx(
        [-n * math.log10(256) for n in (3, 3, 1)]
    )
    assert scored_df.columns == ["doc_id", "_row", "ppm_score"]


def test_corpus_scoring_excludes_held_out_documents_from_training(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    n_train_tokens = sum(len(words_of(text)) + 1 for text in train_texts)
    expected = [
        (doc_id, doc_id in held_out_ids, n_tokens, n_known, n_train_tokens, score)
        for doc_id, (n_tokens, n_known, score) in zip(
            texts, unigram_results(train_texts, list(texts.values())), strict=True
        )
    ]
    scored_rows = rows(queries.language_model_scores(spark, sample_dir))
    assert_same_rows([row[:6] for row in scored_rows], expected)
    held_out_bits = sorted(row[-1] for row in scored_rows if row[1])
    assert held_out_bits[len(held_out_bits) // 2] < 3
