"""Test rule-based PII spans against reference regexes, and the model on unseen texts.

All names, numbers, addresses and credentials here are synthetic test data.
"""

import hashlib
import random
import re
import string
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgone.llm import queries
from forgone.llm.pii import PiiDetector, planted_examples
from forgone.llm.pii.boosting import BoostedTrees
from forgone.llm.pii.candidates import find_candidate_spans, certain_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    stored,
)

_REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_FRAGMENTS = [*"@.-_+ ()a0é٣", "a@b.c", "1.2.", "255", "256", "0000", "+1 555"]
_FRAGMENTS.append("4111 1111 1111 1111")
_REPEAT_UNITS = [
    *"a1=.-",
    "a@",
    "1.",
    "1 ",
    "a.",
    "+1",
    "a:",
    "a at ",
    "@a.b ",
    "=.",
    "a1/",
    "a1+",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char in "0123456789"]
        luhn_sum = sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in _REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def carriers(spark):
    return documents(spark, [generate_text(n, 40) for n in range(200)])


@pytest.fixture(scope="module")
def detector(carriers):
    return PiiDetector.fit(planted_examples(carriers))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    assert certain_spans(pa.array([text])) == [reference_spans(text)]


@pytest.mark.parametrize("unit", _REPEAT_UNITS)
def test_long_repetitive_texts_take_linear_time(unit):
    texts = pa.array([unit * 100_000 + "@ 1.2 at a.b ="])
    start = time.process_time()
    certain_spans(texts), find_candidate_spans(texts)
    assert time.process_time() - start < 10


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] > 0.3) != (features[:, 3] > 0)
    margins = BoostedTrees.fit(features[:3000], labels[:3000]).margins(features[3000:])
    assert np.mean((margins > 0) == labels[3000:]) > 0.96


def test_redaction_depends_on_format_and_context(spark, detector):
    redactions = {
        "😀 Write to jo.doe@mail.example.com.": "😀 Write to [EMAIL].",
        "or to jodoe [at] example [dot] org today": "or to [EMAIL] today",
        "From 10.0.0.7 and 2001:db8::8a2e:370 it came": "From [IP] and [IP] it came",
        "Call +1 (202) 555-0143 or (202) 555-0199.": "Call [PHONE] or [PHONE].",
        "Our phone: 2025550143 is new": "Our phone: [PHONE] is new",
        "exp 12 4111 1111 1111 1111 was used": "exp 12 [CARD] was used",
        "Pay to DE89 3704 0044 0532 0130 00 soon": "Pay to [IBAN] soon",
        "Their SSN is 219-09-9999, they said": "Their SSN is [SSN], they said",
        "Dr. Tamsin Orlow, born 1984-03-12, agreed": "Dr. [NAME], born [BIRTHDATE], agreed",
        "who lives at 221 Marlow Street now": "who lives at [ADDRESS] now",
        "set password=hunter2x9 first": "set password=[SECRET] first",
    }
    non_pii_texts = [
        "Your order 2025550143 has left",
        "It was published 1984-03-12 in print",
        "See commit 3c094d17c405b9dbbd8819f68cbd3632330dd0d3 for that",
        "Licensed under the Apache License, Version 2.0.",
        "From 1990-2005 at 10:15:20 it sold 1 250 000 units",
        "Please note: something happened",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, [*redactions, *non_pii_texts, None]).selectExpr(
        "*", "1 AS spans"
    )
    assert collect_by_doc_id(detector.redact(docs), "redacted_text") == [
        *redactions.values(),
        *non_pii_texts,
        "",
    ]


@pytest.mark.parametrize("size", [300, 5000])
def test_long_secrets_are_fully_redacted(spark, detector, size):
    rng = random.Random(size)
    alphabet = string.ascii_letters + string.digits
    key, encoded = (
        "".join(rng.choices(chars, k=size)) for chars in (alphabet, alphabet + "+/")
    )
    texts = [f'token = "{key}" then', f"use {key} then", f"use {encoded}== then"]
    expected = ['token = "[SECRET]" then', "use [SECRET] then", "use [SECRET] then"]
    assert (
        collect_by_doc_id(detector.redact(documents(spark, texts)), "redacted_text")
        == expected
    )


def test_training_passages_are_sampled_from_entire_text(spark):
    texts = [f"{'early ' * 100}{'late ' * 120}{generate_text(n, 3)}" for n in range(60)]
    examples = planted_examples(documents(spark, texts), 60).collect()
    assert all(any(word in row.text for row in examples) for word in ("early", "late"))


def test_rows_with_duplicate_and_null_ids_are_redacted_independently(spark, detector):
    docs = documents(
        spark, ["a@b.example", "a@b.example", "plain", "10.0.0.7"], [1, 1, 1, None]
    )
    actual = sorted(row.redacted_text for row in detector.redact(docs).collect())
    assert actual == ["[EMAIL]", "[EMAIL]", "[IP]", "plain"]


def test_detector_is_accurate_on_unseen_examples(carriers, detector):
    examples_df = planted_examples(carriers, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    results = detector.redact(examples_df).collect()
    assert np.mean([row.truth[0] in row.spans for row in results if row.truth]) > 0.95
    assert (
        np.mean([row.spans == row.certain_spans for row in results if not row.truth])
        > 0.95
    )


def test_untrained_detector_redacts_rule_based_spans(spark, carriers):
    untrained_detector = PiiDetector.fit(planted_examples(carriers, 0))
    redacted_df = untrained_detector.redact(
        documents(spark, ["a@b.example, phone: 2025550143"])
    )
    assert collect_by_doc_id(redacted_df, "redacted_text") == [
        "[EMAIL], phone: 2025550143"
    ]


def test_corpus_results_include_rule_based_spans_and_flag_no_clean_documents(
    spark, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in stored(sample_dir, "documents"):
        row, spans = results_by_id[doc["doc_id"]], reference_spans(doc["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in _REFERENCE_PATTERNS
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            spans or re.search("AKIA|password=|token = ", doc["text"])
        )
