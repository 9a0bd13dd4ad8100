"""Test span deduplication against a sequential reference and on injected duplicates."""

import functools
import random
import re

import pytest
import xxhash

from forgone.llm import queries, repeated_spans
from forgone.llm.execution import releasing_shuffles
from forgone.llm.repeated_spans import SpanRule, remove_repeated_spans
from forgone.llm.tables import read_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    stored,
    words_of,
    write_corpus,
)
from tests.support import rows


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of each sentence."""
    sentences = []
    start = None
    words = list(re.finditer(r"[^\x20\x09-\x0d]+", text))
    for word, next_word in zip(words, [*words[1:], None], strict=False):
        start = word.start() if start is None else start
        ends_line = next_word is None or "\n" in text[word.end() : next_word.start()]
        if ends_line or word[0].rstrip("\"'”’»)]").endswith(tuple(".!?…؟।。！？")):
            sentences.append((start, word.end()))
            start = None
    return sentences


def reference_removals(texts: list[str], rule: SpanRule) -> list[list[tuple[int, int]]]:
    """Return the ranges to remove from each text, tracking seen spans in a single pass."""
    seen, results = set(), []
    for text in texts:
        sentences = sentence_spans(text)
        removed_indices = set()
        ranges = []
        for first in range(len(sentences)):
            for last in range(first + rule.n_sentences - 1, len(sentences)):
                span = tuple(words_of(text[sentences[first][0] : sentences[last][1]]))
                if len(span) >= rule.min_words:
                    removed_indices.update(
                        range(first, last + 1) if span in seen else ()
                    )
                    seen.add(span)
                    break
        for n in sorted(removed_indices):
            ranges.append(
                (
                    ranges.pop()[0] if n - 1 in removed_indices else sentences[n][0],
                    sentences[n][1],
                )
            )
        results.append(ranges)
    return results


def reference_excerpts(text: str) -> list[tuple[int, int]]:
    """Return the lowest-hash 26-gram's range per 51-word window enclosing under three sentences."""
    words = list(re.finditer(r"[^\x20\x09-\x0d]+", text))
    sentences = sentence_spans(text)
    hashes = [xxhash.xxh3_64_intdigest(word[0].encode()) for word in words]
    powers = [pow(0x9E3779B97F4A7C15, n, 2**64) for n in range(26)]
    sentence_ends = {end for _, end in sentences}
    ends_sentence = [word.end() in sentence_ends for word in words]

    @functools.cache
    def hash_ngram(start: int) -> int:
        return (
            sum(hashes[start + n] * power for n, power in enumerate(powers)) % 2**64
            >> 32
        )

    window_starts = (
        n for n in range(len(words) - 50) if sum(ends_sentence[n : n + 50]) < 4
    )
    excerpt_starts = {min(range(n, n + 26), key=hash_ngram) for n in window_starts}
    return [(words[n].start(), words[n + 25].end()) for n in excerpt_starts]


def merge_excerpt_removals(
    texts: list[str], removals: list[list]
) -> list[list[tuple[int, int]]]:
    """Merge ``removals`` with the ranges of excerpts already seen in an earlier text."""
    seen, results = set(), []
    for text, ranges in zip(texts, removals, strict=True):
        excerpts = {
            (a, b): tuple(words_of(text[a:b])) for a, b in reference_excerpts(text)
        }
        merged = []
        for start, end in sorted(
            [*ranges, *(span for span in excerpts if excerpts[span] in seen)]
        ):
            previous = (
                merged.pop() if merged and start <= merged[-1][1] else (start, end)
            )
            merged.append((previous[0], max(previous[1], end)))
        seen.update(excerpts.values())
        results.append(merged)
    return results


def words_outside(text: str, ranges: list[tuple[int, int]]) -> list[str]:
    for start, end in reversed(ranges):
        text = f"{text[:start]} {text[end:]}"
    return words_of(text)


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(n_sentences=2, min_words=7)])
def test_span_removal_matches_sequential_reference(spark, like_a_cluster, rule):
    rng = random.Random(0)
    pool = [generate_text(n, 1 + n % 4).replace("a", "ä") for n in range(6)]
    pool.append(generate_text(6, 70).replace(".", "") + "?”")
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(80)]
    cleaned = sorted(remove_repeated_spans(documents(spark, texts), rule).collect())
    assert [row.removed for row in cleaned] == reference_removals(texts, rule)
    assert all(
        row.clean_text == " ".join(words_outside(row.text, row.removed))
        for row in cleaned
    )


def test_full_corpus_matches_sequential_reference(spark, sample_dir):
    records = sorted(stored(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    texts = [doc["text"] for doc in records]
    expected = reference_removals(texts, SpanRule())
    assert (
        collect_by_doc_id(
            remove_repeated_spans(read_documents(spark, sample_dir)), "removed"
        )
        == expected
    )
    cleaned = collect_by_doc_id(queries.repeated_passages(spark, sample_dir), "text")
    expected = merge_excerpt_removals(texts, expected)
    assert list(map(words_of, cleaned)) == list(map(words_outside, texts, expected))


def test_removes_only_spans_of_complete_sentences(spark):
    short_sentences = "Yes. It is. No way. So be it."
    long_sentence = generate_text(1, 60).replace(".", "") + "."
    cases = {
        f"{short_sentences} {long_sentence} The end": None,
        short_sentences: "",
        f"Alone. {long_sentence} Again.": None,
        f"Pasted into {short_sentences} the middle.": "Pasted into Yes. the middle.",
    }
    cleaned = collect_by_doc_id(
        remove_repeated_spans(documents(spark, cases)), "clean_text"
    )
    assert cleaned == [
        text if expected is None else expected for text, expected in cases.items()
    ]


def test_each_text_is_split_into_spans_once(spark, monkeypatch):
    n_texts = spark.sparkContext.accumulator(0)
    flat_map_texts = repeated_spans.flat_map_texts

    def flat_map_spy(docs, compute, *args):
        return flat_map_texts(
            docs, lambda *a: n_texts.add(len(a[0])) or compute(*a), *args
        )

    monkeypatch.setattr(repeated_spans, "flat_map_texts", flat_map_spy)
    remove_repeated_spans(
        documents(spark, [generate_text(n % 3, 40) for n in range(9)])
    ).collect()
    assert n_texts.value == 9


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    first_context = releasing_shuffles(spark)
    first_context.__enter__()
    with releasing_shuffles(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == original_value


def test_removes_duplicate_within_document_and_preserves_line_breaks(spark):
    passage = generate_text(1, 30)
    text = f"{passage}\nBetween.\n{passage.replace(' ', '  ')}\nAfter."
    cleaned_df = remove_repeated_spans(documents(spark, [text]))
    assert collect_by_doc_id(cleaned_df, "clean_text") == [
        f"{passage}\nBetween.\nAfter."
    ]


def test_handles_edge_case_texts_null_ids_and_conflicting_columns(spark):
    short_texts = EDGE_CASE_TEXTS[:-1]
    passage = generate_text(1, 30)
    docs = documents(
        spark,
        [*short_texts, *[passage] * 3],
        [*range(10, 10 + len(short_texts)), None, None, 1],
    )
    cleaned_df = remove_repeated_spans(
        docs.selectExpr("*", "1 AS _ranges", "2 AS removed")
    )
    expected = (
        [(None, passage)] * 2
        + [(1, "")]
        + [(n, t or "") for n, t in enumerate(short_texts, 10)]
    )
    assert sorted(rows(cleaned_df, "doc_id", "clean_text"), key=repr) == sorted(
        expected, key=repr
    )
    assert set(cleaned_df.columns) == {
        "doc_id",
        "text",
        "_ranges",
        "removed",
        "clean_text",
    }


def test_no_duplicate_passage_over_fifty_words_remains_intact(spark, tmp_path):
    rng, passages = random.Random(0), []
    for n in range(300):
        suffixes = rng.choices(["", "."], [50, n % 8], k=51)
        passages.append(
            " ".join(
                f"w{n}x{position}{suffix}" for position, suffix in enumerate(suffixes)
            )
        )
    texts = [f"Before{n} {passage} after{n}" for n, passage in enumerate(passages * 2)]
    texts.append("la " * 300)
    records = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    data_dir = write_corpus(tmp_path, documents=records)
    *cleaned, repeated_word_text = collect_by_doc_id(
        queries.repeated_passages(spark, data_dir), "text"
    )
    assert cleaned[:300] == texts[:300] and repeated_word_text == texts[-1]
    for n, passage in enumerate(passages, 300):
        assert passage not in cleaned[n]
        assert cleaned[n].startswith(f"Before{n} ") and cleaned[n].endswith(
            f" after{n}"
        )


def test_deduplicates_both_frequent_and_rare_spans(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_MAX_UNSALTED", 3)
    texts = [
        f"{generate_text(n % 6, 30)} {generate_text(n + 10, 10)} {generate_text(9, 30)}"
        for n in range(12)
    ]
    removed = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts)), "removed"
    )
    assert removed == reference_removals(texts, SpanRule())


def test_frequent_span_lookup_uses_one_join_without_explode(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_MAX_UNSALTED", 3)
    occurrences = [(n or None, 0, start, 5) for n in range(40) for start in (0, 10)]
    records = [(7, 1, *occurrence, True) for occurrence in occurrences] + [
        (7, 2, 1, 0, 20, 5, False)
    ]
    spans_df = spark.createDataFrame(records, repeated_spans._SPANS_SCHEMA)
    duplicates_df = repeated_spans._find_duplicate_ranges(spans_df)
    assert dict(rows(duplicates_df, "doc_id", "ranges")) == {
        n: [[0, 5], [10, 15]] for n in range(1, 40)
    }
    plan = duplicates_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Generate" not in plan
