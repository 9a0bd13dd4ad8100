"""Test maximal segments against a brute-force reference, and the model on held-out documents."""

import math
import random
import string
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forgone.llm import queries
from forgone.llm.learning import Calibration, logistic
from forgone.llm.toxicity import ToxicityModel
from forgone.llm.toxicity.segments import (
    NullDistribution,
    max_segment_score,
    find_maximal_segments,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    stored,
    words_of,
    write_corpus,
)
from tests.support import make_df, rows

# Made-up insults.
INSULTS = ["zorbling", "quaxer", "vilmut"]


def reference_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    segments = [
        (a, b, sum(scores[a:b]))
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    a, b, total = max(
        segments,
        key=lambda segment: (segment[2], segment[0] - segment[1]),
        default=(0, 0, 0),
    )
    if total <= 0:
        return []
    left = reference_segments(scores, start, a)
    right = reference_segments(scores, b, stop)
    return [*left, (a, b, total), *right]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    expected = reference_segments(scores, 0, len(scores))
    assert find_maximal_segments(np.array(scores, float)) == expected
    assert max_segment_score(np.array(scores, float)) == max(
        (s for *_, s in expected), default=0
    )


def test_e_values_predict_false_positive_rate():
    rng = np.random.default_rng(0)
    sizes = rng.integers(100, 3000, 2000)
    max_scores = np.array(
        [max_segment_score(rng.normal(-0.5, 1, size)) for size in sizes]
    )
    null_dist = NullDistribution.fit(max_scores, sizes)
    assert null_dist.decay == pytest.approx(1, abs=0.1)
    neg_log_e_values = np.array(list(map(null_dist.surprise, max_scores, sizes)))
    assert np.mean(neg_log_e_values > -np.log(0.05)) == pytest.approx(0.05, abs=0.02)


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(0)
    values = rng.normal(size=20_000)
    fitted = Calibration.fit(values, rng.random(20_000) < logistic(2 * values - 1))
    assert (fitted.slope, fitted.intercept) == pytest.approx((2, -1), abs=0.1)


def make_labelled_docs(spark, n_docs: int):
    def make_text(n: int) -> str:
        words = generate_text(n, 80).split()
        rng = random.Random(n)
        for _ in range(3 * (n % 6 == 0)):
            words.insert(rng.randrange(80), rng.choice(INSULTS))
        return " ".join(words)

    labels = [(n, int(n % 6 == 0)) for n in range(n_docs)] + [
        (None, 1),
        (1, None),
        (0, 1),
    ]
    docs = documents(spark, map(make_text, range(n_docs)))
    return docs, make_df(spark, "doc_id BIGINT, toxic INT", labels)


def test_finds_all_toxic_passages_without_flagging_long_benign_text(spark):
    param_grid = {"prior_weights": [5], "word_costs": [1.5], "max_e_values": [0.001]}
    model = ToxicityModel.fit(*make_labelled_docs(spark, 300), **param_grid)
    first = "Zorbling and quaxer!"
    second = "vilmut, é vilmut"
    toxic_text = f"é {generate_text('a', 3000)} {first} {generate_text('b', 3000)} {second} {generate_text('c', 50)}"
    docs = documents(
        spark, [toxic_text, generate_text("d", 50_000), *EDGE_CASE_TEXTS]
    ).selectExpr("*", "9 toxicity")
    toxic_result, *benign_results = sorted(model.score(docs).collect())
    assert toxic_result.toxicity > 0.9
    assert [toxic_text[start:end] for start, end, _ in toxic_result.toxic_passages] == [
        first,
        second,
    ]
    assert all(
        0 <= row.toxicity < 0.5 and not row.toxic_passages for row in benign_results
    )

    toxic_result, *benign_results = collect_by_doc_id(
        ToxicityModel.fit(*make_labelled_docs(spark, 300)).score(docs), "toxicity"
    )
    assert toxic_result > 0.9 and max(benign_results) < 0.5


def extract_terms(word: str) -> list[tuple]:
    normalized = word.lower().strip(string.punctuation)
    return [("stem", normalized[:4]), ("word", normalized)]


def test_toxicity_score_matches_python_reference(spark):
    docs, labels = make_labelled_docs(spark, 120)
    model = ToxicityModel.fit(docs, labels)
    doc_freq, toxic_doc_freq = Counter(), Counter()
    for doc_id, text in docs.collect():
        terms = {term for word in words_of(text) for term in extract_terms(word)}
        doc_freq.update(terms)
        toxic_doc_freq.update(terms if doc_id % 6 == 0 else ())
    stems = [term for term, n in doc_freq.items() if term[0] == "stem" and n > 1]
    base_rate = (sum(toxic_doc_freq[term] for term in stems) + 1) / (
        sum(map(doc_freq.get, stems)) + 2
    )

    def score_word(word: str) -> float:
        rate, weight = base_rate, model.prior_weight
        for term in extract_terms(word):
            if doc_freq[term] > 1:
                rate = (toxic_doc_freq[term] + weight * rate) / (
                    doc_freq[term] + weight
                )
        return (
            math.log(rate / (1 - rate) * (1 - base_rate) / base_rate) - model.word_cost
        )

    def score_text(text: str) -> float:
        scores = list(map(score_word, words_of(text)))
        null_dist = model.chance
        calibration = model.calibration
        neg_log_e_values = [
            null_dist.decay * total - null_dist.log_rate - math.log(len(scores))
            for *_, total in reference_segments(scores, 0, len(scores))
        ]
        significant_sum = sum(
            s for s in neg_log_e_values if math.exp(-s) <= model.max_e_value
        )
        raw_score = math.log1p(significant_sum or max([0, *neg_log_e_values]))
        return 1 / (
            1 + math.exp(-calibration.slope * raw_score - calibration.intercept)
        )

    insults = [" ".join(random.Random(n).choices(INSULTS, k=n % 5)) for n in range(40)]
    texts = [
        f"{insults[n]} {generate_text(-n, 2 * n)} {insults[n // 3].upper()}"
        for n in range(40)
    ]
    actual = collect_by_doc_id(model.score(documents(spark, texts)), "toxicity")
    assert actual == pytest.approx(list(map(score_text, texts)))
    assert min(actual) < 0.1 and max(actual) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    records = [
        (*row, None, None, None) for row in make_labelled_docs(spark, 120)[0].collect()
    ]

    def compute_scores(flipped: bool) -> list[tuple]:
        is_held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(120)]
        labels = [
            (n, 1, int((n % 6 == 0) != (flipped and is_held_out[n])))
            for n in range(120)
        ]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=records, labels=labels
        )
        return rows(queries.toxicity_scores(spark, data_dir))

    assert compute_scores(flipped=False) == compute_scores(flipped=True)


def test_duplicate_and_null_ids_do_not_affect_scores(spark):
    docs, labels = make_labelled_docs(spark, 60)
    duplicated_docs = docs.union(docs).union(docs.selectExpr("NULL", "text"))
    expected_df, actual_df = (
        ToxicityModel.fit(df, labels).score(df) for df in (docs, duplicated_docs)
    )
    assert rows(actual_df, "text", "toxicity")[::3] == rows(
        expected_df, "text", "toxicity"
    )


@pytest.mark.parametrize("bound", [{"max_rows": 1}, {"max_bytes": 600}])
def test_training_respects_row_and_byte_limits(spark, bound):
    docs, labels = make_labelled_docs(spark, 60)
    model = ToxicityModel.fit(docs, labels, **bound)
    assert [len(level) for level in model.lexicon.levels] == [0, 0]
    assert len(set(collect_by_doc_id(model.score(docs), "toxicity"))) == 1


def test_held_out_recall_meets_thresholds(spark, sample_dir):
    # The smaller sample has too few held-out toxic documents to measure recall.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    true_labels = {
        label["doc_id"]: label["toxic"] for label in stored(data_dir, "labels")
    }
    scored = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.doc_id in true_labels
    ]
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in pairs
                    if true_label == label
                ]
            )
            >= min_recall
        )
