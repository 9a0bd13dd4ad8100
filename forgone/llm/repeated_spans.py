"""Span-level text deduplication using a sliding window of sentences."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import hint_no_broadcast
from forgone.llm.execution import (
    Columns,
    flat_map_texts,
    releasing_shuffles,
    unique_column_name,
    with_text_columns,
)
from forgone.llm.words import Words, hash_ranges, hash_strings
from forgone.session import checkpoint

_SPANS_SCHEMA = (
    "digest BIGINT, checksum INT, doc_id BIGINT, version INT, start INT, length INT,"
    " is_excerpt BOOLEAN"
)
_MAX_UNSALTED = 1024
_FIRST_OCCURRENCE_COLUMNS = ("first_id", "first_version", "first_start")
_CLEANED_TEXT_SCHEMA = (
    "clean_text STRING, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
_SENTENCE_END = "[.!?…؟।。！？][\"'”’»)\\]]*$"


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as ``n_sentences`` consecutive sentences, with a stride of one sentence.

    A sentence ends at terminal punctuation or a line break. ``min_words`` extends a span with more
    sentences until it reaches that length, which avoids false matches on runs of short sentences,
    such as dialogue.

    A long passage may contain no complete span if its sentences are long or it starts mid-sentence.
    If ``passage_words`` is set, each window of that many words without a span is fingerprinted by
    its minimum-hash excerpt of half that length (winnowing), so all copies select the same excerpt.
    """

    n_sentences: int = 3
    min_words: int = 1
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if min(self.n_sentences, self.min_words) < 1:
            raise ValueError("A span needs a sentence, and a sentence needs a word")
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("A passage needs a word")

    def spans(self, texts: pa.Array, doc_ids: pa.Array, versions: pa.Array) -> Columns:
        """Extract all spans from ``texts``, each with a whitespace-insensitive 96-bit hash."""
        words = Words.of(texts)
        hashes, checksum_hashes = (
            hash_strings(words.vocabulary, n)[words.codes] for n in (0, 1)
        )
        stops = np.flatnonzero(_ends_sentence(words)) + 1
        starts = np.concatenate([[0], stops])[:-1]
        last_idx = np.maximum(
            np.arange(len(stops)) + self.n_sentences - 1,
            np.searchsorted(stops, starts + self.min_words),
        )
        valid = (
            last_idx
            < np.searchsorted(stops, words.offsets[1:], "right")[words.owners[starts]]
        )
        starts = starts[valid]
        stops = stops[last_idx[valid]]
        n_spans = len(starts)
        excerpts = self._excerpts(words, hashes, starts, stops)
        starts, stops = np.hstack([(starts, stops), excerpts])
        char_starts, char_ends = words.char_ranges(starts, stops)
        return {
            "digest": hash_ranges(hashes, starts, stops).view(np.int64),
            "checksum": hash_ranges(checksum_hashes, starts, stops).view(np.int64)
            >> 32,
            "doc_id": doc_ids.take(words.owners[starts]),
            "version": versions.take(words.owners[starts]),
            "start": char_starts,
            "length": char_ends - char_starts,
            "is_excerpt": np.arange(len(starts)) >= n_spans,
        }

    def _excerpts(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return excerpt word ranges for passages containing none of the spans ``starts:stops``."""
        window_size = self.passage_words
        n_words = len(hashes)
        if window_size is None or n_words < window_size:
            return starts[:0], stops[:0]
        next_stop = np.full(n_words + 1, n_words)
        next_stop[starts] = stops
        next_stop = np.minimum.accumulate(next_stop[::-1])[::-1]
        # Ignore spans on a passage boundary: in a copy, the sentence may extend past the boundary.
        window_starts = np.arange(n_words - window_size + 1)
        needs_excerpt = next_stop[window_starts + 1] >= window_starts + window_size
        needs_excerpt &= words.owners[window_starts] == words.owners[window_size - 1 :]

        excerpt_size = (window_size + 1) // 2
        positions = np.arange(n_words - excerpt_size + 1)
        digests = hash_ranges(hashes, positions, positions + excerpt_size)
        sort_keys = (digests >> 32 << 32) | positions.view(np.uint64)
        min_keys = sliding_window_view(sort_keys, window_size - excerpt_size + 1).min(
            axis=1
        )
        excerpt_starts = np.unique(min_keys[needs_excerpt] & 0xFFFFFFFF).view(np.int64)
        return excerpt_starts, excerpt_starts + excerpt_size


def _ends_sentence(words: Words) -> np.ndarray:
    has_terminator = pc.match_substring_regex(words.vocabulary, _SENTENCE_END)
    is_end = has_terminator.to_numpy(zero_copy_only=False)[words.codes]
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    boundaries = np.concatenate([line_starts, words.offsets])
    is_end[boundaries[boundaries > 0] - 1] = True
    return is_end


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences covered by a duplicate span, keeping each span's first occurrence.

    The first occurrence is the earliest one in the document with the lowest ``doc_id``. All later
    ones are removed, including those in the same document. Adds ``clean_text`` and ``removed``, the
    end-exclusive code point ranges deleted from ``text``. Only whole sentences are removed, so a
    passage pasted mid-sentence retains its leading and trailing words.

    If the rule sets ``passage_words``, excerpts found in an earlier document are also removed, at
    word granularity. No passage of that length copied from another document then remains intact.

    Nothing is removed from text that is null, empty or shorter than a span; null becomes an empty
    string. A null ``doc_id`` sorts first. Rows with the same id and text are treated as one document
    and get the same result; rows that share only the id are ordered by text hash.
    """
    doc_id = F.col("doc_id").cast("long")
    version = F.hash("text")
    spans = flat_map_texts(
        docs, rule.spans, _SPANS_SCHEMA, doc_id, version.alias("version")
    )
    with releasing_shuffles(docs.sparkSession):
        duplicates = checkpoint(_find_duplicate_ranges(checkpoint(spans)))

    id_col, version_col, ranges_col = temp_cols = [
        unique_column_name(docs, name) for name in duplicates.columns
    ]
    join_condition = doc_id.eqNullSafe(F.col(id_col)) & (version == F.col(version_col))
    joined = docs.join(
        hint_no_broadcast(duplicates.toDF(*temp_cols)), join_condition, "left"
    )
    return with_text_columns(
        joined, _remove_ranges_batch, _CLEANED_TEXT_SCHEMA, F.col(ranges_col)
    ).drop(*temp_cols)


def _find_duplicate_ranges(spans: DataFrame) -> DataFrame:
    """Return, per document, the sorted ranges of spans that have an earlier occurrence.

    Most spans are rare and are grouped in a single shuffle. Frequent spans get their first
    occurrence from a lookup and are salted across tasks to avoid skew. Ranges are deduplicated,
    so their count is bounded by the text length even if the input has duplicate rows.
    """
    position = "struct(doc_id, version, start)"
    lookup = _build_frequent_span_lookup(spans, position)
    joined = lookup.attach(
        spans, ["digest", "checksum"], _FIRST_OCCURRENCE_COLUMNS, position, "left"
    )
    is_rare = "first_start IS NULL"
    salt = f"if({is_rare}, 0, hash({position}))"
    window_first = f"min({position}) OVER (PARTITION BY digest, checksum, {salt})"
    lookup_first = (
        "struct(first_id AS doc_id, first_version AS version, first_start AS start)"
    )
    is_first_doc = "doc_id <=> first.doc_id AND version = first.version"
    return (
        joined.withColumn(
            "first", F.expr(f"if({is_rare}, {window_first}, {lookup_first})")
        )
        .where(f"{position} <> first AND NOT (is_excerpt AND {is_first_doc})")
        .groupBy("doc_id", "version")
        .agg(F.expr("sort_array(collect_set(array(start, start + length))) AS ranges"))
    )


def _build_frequent_span_lookup(spans: DataFrame, place: str) -> Lookup:
    """Build a lookup from each frequent span to its first occurrence, ordered by ``place``."""
    counts = spans.groupBy("digest").count()
    hot_keys = Lookup.measure(
        counts.where(F.col("count") > _MAX_UNSALTED).select("digest")
    )
    first_occurrences = (
        spans.join(hot_keys.side, "digest", "semi")
        .groupBy("digest", "checksum")
        .agg(F.expr(f"min({place}) AS first"))
        .select("digest", "checksum", "first.*")
    )
    return Lookup.measure(
        first_occurrences.toDF("digest", "checksum", *_FIRST_OCCURRENCE_COLUMNS)
    )


def _remove_ranges_batch(texts: pa.Array, ranges: pa.Array) -> Columns:
    results = list(map(_remove_ranges, texts.to_pylist(), ranges.to_pylist()))
    return {
        "clean_text": [text for text, _ in results],
        "removed": [removed for _, removed in results],
    }


def _remove_ranges(
    text: str, ranges: list[list[int]] | None
) -> tuple[str, list[tuple[int, int]]]:
    """Remove ``ranges`` from ``text`` and return the cleaned text and the merged ranges."""
    if not ranges:
        return text, []
    merged = [tuple(ranges[0])]
    for start, end in ranges[1:]:
        if text[merged[-1][1] : start].strip(string.whitespace):
            merged.append((start, end))
        else:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
    bounds = [0, *(bound for interval in merged for bound in interval), len(text)]
    fragments = [
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    return _join_fragments(fragments), merged


def _join_fragments(fragments: list[str]) -> str:
    """Join fragments with a single space, or a newline if the adjacent whitespace contains one."""
    parts = [fragments[0]]
    for fragment in fragments[1:]:
        left = parts[-1].rstrip(string.whitespace)
        right = fragment.lstrip(string.whitespace)
        whitespace = parts[-1][len(left) :] + fragment[: len(fragment) - len(right)]
        separator = "\n" if "\n" in whitespace else " "
        parts[-1:] = [left, separator if left and right else "", right]
    return "".join(parts)
