"""Text quality filtering: remove non-prose lines, then apply document-level checks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.llm.execution import (
    Columns,
    unique_column_name,
    sanitised_text,
    with_text_columns,
)
from forgone.llm.words import Words

LINE_FAILURE_REASONS = ("navigation", "boilerplate", "punctuation")

# Link and button labels from web pages, matched against the whole line.
_NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next( page)?",
    "previous( page)?",
    "back to top",
    "read more",
    "(sign|log) ?(in|up|out)",
    "register",
    "skip to (main )?content",
    "(about|contact) us",
    "share( this| on \\w+)?",
    "add to cart",
    "page \\d+ of \\d+",
    "\\d+ (likes?|comments?|shares?|views?)",
)
# Boilerplate phrases that sites repeat on every page.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright (\\(c\\) )?\\d{4}",
    "©",
    "licen[cs]ed under",
    "released under .{0,40}licen[cs]e",
    "terms (of use|of service|and conditions)",
    "(privacy|cookie) policy",
    "uses? (of )?cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "click here",
    "^\\W*powered by",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
_SENTENCE_END = "([.!?…؟।][\"'”’»)\\]]*(\\s|$)|[。！？][」』”）]*)"
_MENU_SEPARATOR = "\\s[|>»›•·/](?=\\s)"
_SYMBOL_RUN = "[#*$%&|<>=~^_!?]{2,}"
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks.

    A line fails as *navigation* if it is only a link label, or if it has two or more menu
    separators that make up over ``max_separator_share`` of its words. It fails as *boilerplate*
    if it contains a boilerplate phrase and has at most ``notice_chars`` characters. It fails on
    *punctuation* if it has no sentence terminator, if it has at most ``fragment_chars`` characters
    and doesn't end with a terminator, or if it has two or more symbol runs such as ``!!`` and the
    ratio of runs to words exceeds ``max_symbol_run_share``.
    """

    max_separator_share: float = 0.15
    notice_chars: int = 160
    fragment_chars: int = 30
    max_symbol_run_share: float = 0.2
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4

    def line_fault(self, line: Column) -> Column:
        """Return the first of :data:`LINE_FAILURE_REASONS` that applies to ``line``.

        The result is null for prose and blank lines.
        """

        def exceeds_match_ratio(pattern: str, max_ratio: float) -> Column:
            n_matches = F.regexp_count(line, F.lit(pattern))
            return (n_matches > 1) & (
                n_matches > max_ratio * F.regexp_count(line, F.lit("\\S+"))
            )

        is_short = F.length(line) <= self.notice_chars
        is_nav_label = is_short & line.rlike(
            f"(?iU)^\\W*({'|'.join(_NAVIGATION_LABELS)})\\W*$"
        )
        is_boilerplate = is_short & line.rlike(f"(?iu){'|'.join(_BOILERPLATE_PHRASES)}")
        is_fragment = (F.length(line) <= self.fragment_chars) & ~line.rlike(
            f"{_SENTENCE_END}\\s*$"
        )
        has_excess_symbols = exceeds_match_ratio(_SYMBOL_RUN, self.max_symbol_run_share)
        return (
            F.when(~line.rlike("\\S"), F.lit(None))
            .when(
                is_nav_label
                | exceeds_match_ratio(_MENU_SEPARATOR, self.max_separator_share),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(
                is_fragment | ~line.rlike(_SENTENCE_END) | has_excess_symbols,
                "punctuation",
            )
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each ``text`` line by line and flag the documents that pass the quality checks.

    Adds these columns from the line rules:

    - ``clean_text``: the text with failing lines removed; unchanged if none fail.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: removed line counts.
    - ``lost_share``: the fraction of characters removed.

    Adds these from the original text, split into words on ASCII whitespace:

    - ``n_words``, ``word_chars``, and ``n_symbols`` (occurrences of any of ``#*$%&|<>``).
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in any trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.

    ``kept`` is true unless ``base_failed`` is true or ``lost_share`` exceeds its threshold. Null
    text is treated as empty: all counts are 0 and ``kept`` is false. Rows are processed
    independently, without a shuffle.
    """
    stats_df = with_text_columns(
        _clean_lines(docs, rules),
        _compute_word_statistics,
        "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_repeat_words BIGINT",
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passes_checks = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return stats_df.withColumns({"base_failed": base_failed, "kept": passes_checks})


def _clean_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    temp_col_name = unique_column_name(docs, "lines")
    lines = F.col(temp_col_name)
    classified_lines = F.transform(
        F.split(sanitised_text(), "\n"),
        lambda line: F.struct(
            line.alias("text"), rules.line_fault(line).alias("fault")
        ),
    )

    def count_failures(reason: str) -> Column:
        return F.size(F.filter(lines["fault"], lambda x: x == reason)).cast("long")

    valid_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike("\\S"))
    retained_fraction = F.try_divide(F.length("clean_text"), F.length(sanitised_text()))
    return (
        docs.withColumn(temp_col_name, classified_lines)
        .withColumns(
            {
                "clean_text": F.array_join(valid_lines, "\n"),
                **{
                    f"n_{reason}_lines": count_failures(reason)
                    for reason in LINE_FAILURE_REASONS
                },
                "n_dup_lines": (
                    F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
                ).cast("long"),
            }
        )
        .withColumn("lost_share", 1 - F.coalesce(retained_fraction, F.lit(1.0)))
        .drop(temp_col_name)
    )


def _compute_word_statistics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    symbol_offsets = np.flatnonzero(is_symbol[words.data])
    return {
        "n_words": words.sizes,
        "word_chars": words.sum_by_text(lengths[words.codes]),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_starts)),
        "n_repeat_words": words.sum_by_text(_in_repeated_trigram(words)),
    }


def _in_repeated_trigram(words: Words) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""

    def dictionary_encode(keys: np.ndarray) -> np.ndarray:
        return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

    word_ids = words.codes
    text_ids = words.owners
    radix = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids = dictionary_encode(
        (text_ids[starts] * radix + word_ids[starts]) * radix + word_ids[starts + 1]
    )
    trigram_ids = dictionary_encode(bigram_ids * radix + word_ids[starts + 2])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask
