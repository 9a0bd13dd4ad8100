"""Column expressions for cleaning and normalising free text."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

BLANKS = " " + NO_BREAK_SPACE
"""Padding characters found around ledger fields: space and no-break space."""

_LATIN_1_END = 0x100
_ALPHABETS_END = 0x3100


def clean(column: str) -> Column:
    """Trim leading and trailing :data:`BLANKS` and convert empty strings to null."""
    # Trimming a character set scans the whole value; trimming plain spaces doesn't.
    has_nbsp = f"contains({column}, '{NO_BREAK_SPACE}')"
    trimmed = f"IF({has_nbsp}, btrim({column}, '{BLANKS}'), trim({column}))"
    return F.expr(f"nullif({trimmed}, '')")


def fold_text(text: str) -> str:
    """Lowercase a Python string and strip its accents, as :func:`fold` does for a column."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    return unicodedata.normalize("NFC", unaccented)


@functools.cache
def _build_translate_args(end: int, lower_case_only: bool) -> str:
    """Build the from and to arguments of ``translate`` for folding code points below ``end``."""
    characters = (
        c for c in map(chr, range(end)) if c == c.lower() or not lower_case_only
    )
    char_map = {
        c: folded
        for c in characters
        if len(folded := fold_text(c)) == 1 and folded != c
    }
    return f"'{''.join(char_map)}', '{''.join(char_map.values())}'"


def fold(column: str) -> Column:
    """Lowercase text and strip accents, preserving the ordinal indicators U+00BA and U+00AA.

    Nearly all input is Latin-1, which takes a fast path: one pass with a small translation table.
    """
    latin_1 = f"translate({column}, {_build_translate_args(_LATIN_1_END, False)})"
    any_script = (
        f"translate(lower({column}), {_build_translate_args(_ALPHABETS_END, True)})"
    )
    return F.expr(
        rf"IF({column} RLIKE r'[^\x00-\xFF]', regexp_replace({any_script}, r'\pM', ''), {latin_1})"
    )


def name_key(column: str) -> Column:
    """Normalise a company name to a-z and 0-9 so that spelling variants share a match key."""
    return F.regexp_replace(fold(column), "[^a-z0-9]+", "")


def parse_number_if_matches(column: str, pattern: str) -> Column:
    """Cast a string to double if it fully matches the regex ``pattern``; otherwise return null."""
    return F.expr(
        rf"IF({column} RLIKE r'\A(?:{pattern})\z', try_cast({column} AS DOUBLE), NULL)"
    )
