"""Test domain posteriors, fitted sampling rates and the sampled mix on synthetic languages."""

import logging
from collections import Counter

import numpy as np
import pytest

from forgone.llm import queries
from forgone.llm.mixing import ConvergenceError, explode_copies, mix_to_targets
from forgone.llm.tables import LANGUAGE_WEIGHTS
from tests.llm.corpus import documents, generate_text, stored, vocabulary, words_of
from tests.support import make_df, physical_plan, rows

WORDS = {
    "a": vocabulary("abcd", 50),
    "b": vocabulary("efgh", 50),
    "c": vocabulary("ijkl", 50),
}
TARGETS = {"a": 1, "b": 1, "c": 2}


@pytest.fixture(scope="module")
def labelled(spark):
    examples = [
        (generate_text(n, 200, words), domain)
        for domain, words in WORDS.items()
        for n in range(9)
    ]
    return make_df(
        spark, "text STRING, domain STRING", [*examples, (None, "a"), ("x", None)]
    )


@pytest.fixture(scope="module")
def docs(spark):
    vocabularies = (
        [WORDS["a"]] * 6 + [WORDS["b"]] * 2 + [WORDS["c"], WORDS["a"] + WORDS["c"]]
    )
    return documents(
        spark, [generate_text(n, 2 + n % 23, vocabularies[n % 10]) for n in range(3000)]
    )


def expected_tokens(mixed_rows: list) -> np.ndarray:
    return np.array(
        [
            sum(r.rate * r.n_tokens * r.posteriors[d] for r in mixed_rows)
            for d in TARGETS
        ]
    )


@pytest.mark.parametrize("max_rate", [1.0, 8.0])
def test_expected_and_sampled_token_totals_match_targets(docs, labelled, max_rate):
    mixed_df = mix_to_targets(docs, labelled, TARGETS, max_rate=max_rate)
    assert not any(
        node in physical_plan(mixed_df) for node in ("Python", "Arrow", "Pandas")
    )
    results = mixed_df.collect()
    totals = expected_tokens(results)
    assert totals / totals.sum() == pytest.approx([0.25, 0.25, 0.5], abs=0.002)
    assert all(
        0 <= row.rate <= max_rate and abs(row.n_copies - row.rate) < 1
        for row in results
    )
    assert sum(0.1 < row.posteriors["c"] < 0.9 for row in results) > 30
    sampled_tokens = explode_copies(mixed_df).groupBy().sum("n_tokens").first()[0]
    assert sampled_tokens == pytest.approx(totals.sum(), rel=0.05)


def test_infeasible_targets_give_least_squares_fit(docs, labelled, caplog):
    with caplog.at_level(logging.WARNING):
        results = mix_to_targets(
            docs, labelled, TARGETS, total_tokens=20_000, max_rate=1
        ).collect()
    assert "instead of" in caplog.text
    assert not any(row.on_target for row in results)
    posteriors = np.array(
        [[row.posteriors[domain] for domain in TARGETS] for row in results]
    )
    available_tokens = np.array([row.n_tokens for row in results]) @ posteriors
    gradients = posteriors @ (
        (expected_tokens(results) - [5000, 5000, 10_000]) / available_tokens
    )
    rates = np.array([row.rate for row in results])
    assert np.abs(np.clip(rates - gradients, 0, 1) - rates).max() < 0.02


def reference_posteriors(
    texts: list[str], examples: list, word_to_feature: dict
) -> np.ndarray:
    counts = {domain: Counter() for domain in TARGETS}
    for text, domain in examples:
        counts.get(domain, Counter()).update(map(word_to_feature.get, words_of(text)))
    train_features = set().union(*counts.values())
    totals = {
        domain: freqs.total() + 0.5 * len(train_features)
        for domain, freqs in counts.items()
    }
    posteriors = []
    for features in (
        [word_to_feature[word] for word in words_of(text)] for text in texts
    ):
        known = [feature for feature in features if feature in train_features]
        log_likelihoods = [
            sum(np.log((counts[d][f] + 0.5) / totals[d]) for f in known)
            for d in TARGETS
        ]
        odds = np.exp(np.array(log_likelihoods) / np.sqrt(len(features)))
        posteriors.append(odds / odds.sum())
    return np.array(posteriors)


def test_posteriors_and_rates_match_reference(spark, docs, labelled):
    results = sorted(mix_to_targets(docs, labelled, TARGETS, tolerance=1e-4).collect())
    texts_df = docs.select("text").union(labelled.select("text"))
    words_df = texts_df.selectExpr("explode(split(text, ' '))")
    word_to_feature = dict(
        rows(words_df.distinct().selectExpr("*", f"pmod(xxhash64(col), {2**20 // 3})"))
    )
    posteriors = reference_posteriors(
        [row.text for row in results], labelled.collect(), word_to_feature
    )
    assert [[row.posteriors[d] for d in TARGETS] for row in results] == pytest.approx(
        posteriors
    )

    token_counts = np.array([len(words_of(row.text)) for row in results])
    rates = np.ones(len(results))
    target_tokens = token_counts.sum() * np.array([0.25, 0.25, 0.5])
    for _ in range(5000):
        residuals = ((rates * token_counts) @ posteriors - target_tokens) / (
            token_counts @ posteriors
        )
        rates = np.clip(rates - posteriors @ residuals, 0, 4)
    assert [row.rate for row in results] == pytest.approx(rates, abs=0.05)


def test_scarcest_domain_determines_total_with_custom_token_column(spark, labelled):
    texts = [generate_text(n, 40, WORDS["aaaaabbbcc"[n % 10]]) for n in range(100)]
    docs = documents(spark, texts).selectExpr(
        "*", "IF(doc_id % 10 < 5, 100, 10) AS n_tokens"
    )
    results = mix_to_targets(
        docs, labelled, TARGETS, max_rate=1, tokens="n_tokens"
    ).collect()
    assert expected_tokens(results) == pytest.approx([100, 100, 200], abs=0.25)
    assert all(row.on_target for row in results)


def test_raises_when_fit_does_not_converge(docs, labelled):
    with pytest.raises(ConvergenceError):
        mix_to_targets(docs, labelled, TARGETS, max_steps=1)


def test_handles_edge_case_rows_and_missing_domains(spark, labelled):
    text_a = generate_text(1, 10, WORDS["a"])
    text_b = generate_text(2, 10, WORDS["b"])
    docs = documents(spark, [text_a, text_a, text_a, text_b, None], [1, 1, 1, None, 1])
    docs = docs.selectExpr("*", "1 AS _key", "2 AS rate", "3 AS version")
    mixed_df = mix_to_targets(docs, labelled, {**TARGETS, "unheard": 5}).where(
        "text IS NOT NULL"
    )
    results = rows(mixed_df, "doc_id", "n_tokens", "rate")
    assert [row[:2] for row in results] == [(1, 10)] * 3 + [(None, 10)]
    assert [row[2] for row in results] == pytest.approx([2 / 3] * 3 + [2], abs=0.01)


def test_no_resampling_without_labelled_examples(spark, labelled):
    mixed_df = mix_to_targets(
        documents(spark, ["a b", None, ""]), labelled.limit(0), TARGETS
    )
    assert rows(mixed_df, "doc_id", "n_tokens", "n_copies") == [
        (0, 2, 1),
        (1, 0, 1),
        (2, 0, 1),
    ]


def test_corpus_mix_matches_language_weights(spark, sample_dir):
    languages = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    results = queries.mixing_rates(spark, sample_dir).collect()
    total = sum(row.rate * row.n_tokens for row in results)
    for language, weight in LANGUAGE_WEIGHTS.items():
        expected = sum(
            row.rate * row.n_tokens * row[f"posterior_{language}"] for row in results
        )
        assert expected / total == pytest.approx(weight, abs=0.001)
    labelled_ids = {label["doc_id"] for label in stored(sample_dir, "labels")}
    unlabelled_rows = [row for row in results if row.doc_id not in labelled_ids]
    assert (
        np.mean(
            [row[f"posterior_{languages[row.doc_id]}"] > 0.5 for row in unlabelled_rows]
        )
        > 0.9
    )
