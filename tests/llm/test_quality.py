"""Test line quality rules on synthetic pages, and word statistics against reference SQL."""

import re

import pytest

from forgone.llm import quality, queries
from forgone.llm.plain_sql import WORD_STATISTICS_SQL
from forgone.llm.quality import LINE_FAILURE_REASONS, apply_quality_rules
from tests.llm.corpus import (
    assert_matches_sql,
    collect_by_doc_id,
    documents,
    generate_text,
    stored,
    words_of,
)
from tests.support import physical_plan, rows

LABELLED_LINES = {
    "Home | News | Sport | Weather": "navigation",
    "Shop > Shoes > Boots.": "navigation",
    "» Sign in": "navigation",
    "12 comments": "navigation",
    "All rights reserved.": "boilerplate",
    "This site uses cookies to improve your visit.": "boilerplate",
    "cheap shoes best price buy now free shipping today only": "punctuation",
    "Fig. 3": "punctuation",
    "BUY!! THIS!! NOW!! PLEASE!!": "punctuation",
    "Win$$$ big*** money### today.": "punctuation",
    "She said, “It is a fine day.”": None,
    "A whole sentence comes first. Then a stray word": None,
    "今天天气很好。": None,
    "Go home.": None,
    f"{generate_text(0, 60)} The privacy policy was the subject of the trial.": None,
    "  ": None,
}


def test_each_line_is_classified_independently(spark):
    body = generate_text(1, 200)
    result_df = apply_quality_rules(
        documents(spark, [f"{line}\n{body}" for line in LABELLED_LINES])
    )
    for row, (line, reason) in zip(
        sorted(result_df.collect()), LABELLED_LINES.items(), strict=True
    ):
        assert [name for name in LINE_FAILURE_REASONS if row[f"n_{name}_lines"]] == [
            reason
        ] * bool(reason), line
        assert row.clean_text == (body if reason else row.text)
        assert row.kept


def plain_fault(line: str) -> str | None:
    words = words_of(line)
    ends_sentence = [
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…؟।")) for word in words
    ]
    n_separators = sum(word in set("|>»›•·/") for word in words_of(f"x{line}x"))
    n_symbol_runs = len(re.findall(r"[#*$%&|<>=~^_!?]{2,}", line))
    short_line = line.lower() if len(line) <= 160 else ""
    stripped_line = re.sub(r"^\W+|\W+$", "", short_line)
    if not words:
        return None
    is_nav_label = any(
        re.fullmatch(label, stripped_line) for label in quality._NAVIGATION_LABELS
    )
    if is_nav_label or n_separators > max(1, 0.15 * len(words)):
        return "navigation"
    if any(re.search(phrase, short_line) for phrase in quality._BOILERPLATE_PHRASES):
        return "boilerplate"
    has_sentence = any(ends_sentence) or set(line) & set("。！？")
    is_terminated = ends_sentence[-1] or words[-1].rstrip("」』”）").endswith(
        tuple("。！？")
    )
    is_prose = has_sentence and (is_terminated or len(line) > 30)
    return (
        None
        if is_prose and n_symbol_runs <= max(1, 0.2 * len(words))
        else "punctuation"
    )


def test_corpus_cleaning_matches_python_reference(spark, sample_dir):
    texts = [
        *(doc["text"] for doc in stored(sample_dir, "documents")),
        "\n".join(LABELLED_LINES),
    ]
    for row in apply_quality_rules(documents(spark, texts)).collect():
        lines = row.text.split("\n")
        reasons = list(map(plain_fault, lines))
        expected_text = "\n".join(
            line for line, reason in zip(lines, reasons, strict=True) if not reason
        )
        assert [row[f"n_{name}_lines"] for name in LINE_FAILURE_REASONS] == list(
            map(reasons.count, LINE_FAILURE_REASONS)
        )
        assert row.clean_text == expected_text
        assert row.kept == (
            not row.base_failed and 10 * len(expected_text) >= 6 * len(row.text)
        )


def test_rejects_heavily_filtered_short_or_repetitive_documents(spark):
    menu = " | ".join(generate_text(2, 90).split())
    half_repeated = (
        f"{generate_text(3, 20)} {generate_text(4, 40)} {generate_text(3, 20)}"
    )
    cases = {
        f"{generate_text(5, 60)}\n{menu}": (False, False),
        f"{generate_text(5, 600)}\n{menu}": (False, True),
        generate_text(6, 49): (True, False),
        generate_text(6, 50): (False, True),
        half_repeated: (False, True),
        half_repeated.replace(generate_text(4, 40), generate_text(4, 39)): (
            True,
            False,
        ),
        None: (True, False),
    }
    results = sorted(apply_quality_rules(documents(spark, cases)).collect())
    assert [(row.base_failed, row.kept) for row in results] == list(cases.values())


def test_multi_megabyte_text_is_not_truncated(spark):
    text = "\n".join(f"Line {n} has these five words." for n in range(200_000))
    result_df = apply_quality_rules(documents(spark, ["a", text, "b c"]))
    assert collect_by_doc_id(result_df, "n_words") == [1, 1_200_000, 2]


def test_conflicting_columns_are_replaced_and_filter_does_not_reevaluate_udf(spark):
    docs = documents(spark, [generate_text(7, 60)] * 2, [None, None])
    result_df = apply_quality_rules(
        docs.selectExpr("*", "'x' AS kept", "1 _lines", "2 _computed")
    )
    assert physical_plan(result_df.where("kept")).count("ArrowEvalPython") == 1
    assert rows(result_df, "kept", "_lines", "_computed") == [(True, 1, 2)] * 2


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_word_statistics_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir), WORD_STATISTICS_SQL, data_dir
    )


def test_quality_verdicts_match_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    matches = [
        verdicts[label["doc_id"]].kept == label["quality"]
        for label in stored(sample_dir, "labels")
        if not verdicts[label["doc_id"]].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
