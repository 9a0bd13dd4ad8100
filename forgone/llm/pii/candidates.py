"""Regex detection of high-confidence PII spans and a broader set of candidate spans.

Every pattern runs in linear time: it has a bounded length, starts only at the beginning of a run
of matching characters, or consumes the entire run. Secrets therefore need no length limit.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *HIGH_CONFIDENCE_KINDS,
    "iban",
    "ssn",
    "birthdate",
    "address",
    "name",
    "secret",
)


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int


class _CandidateGenerator(NamedTuple):
    """A candidate pattern, applied only to texts that match the prefilter regex ``needs``.

    The candidate span is the ``value`` group if the pattern has one, otherwise the whole match.
    """

    kind: str
    needs: str
    pattern: re.Pattern


_MAILBOX_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_MAILBOX = r"(?<![\w.%+-])[\w.%+-]{1,64}+"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| at | AT | @ )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| dot | DOT |\.)"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET = (
    r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Way|Court|Place)"
)
_TITLE = r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sra?)\.?|Herr|Frau|Dear|[Nn]ame(?::| is)) "
_PROPER_NOUN = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_TWO_DIGITS = "[0-9]{2}"
_MIXED_ALPHANUMERIC = "[0-9][A-Za-z]|[A-Za-z][0-9]"

_CANDIDATE_GENERATORS = [
    _CandidateGenerator(kind, prefilter, re.compile(pattern))
    for kind, prefilter, pattern in (
        ("email", "@", _MAILBOX + r"@[\w-]{1,63}(?:\.[\w-]{1,63}){0,5}"),
        (
            "email",
            rf"{_AT}[^ .]+{_DOT}[A-Za-z]",
            rf"{_MAILBOX}{_AT}(?:[\w-]{{1,63}}+{_DOT}){{1,4}}[A-Za-z]{{2,12}}\b",
        ),
        ("ip", r"[0-9]\.[0-9]", r"\b\d{1,3}(?:\.\d{1,3}){3}\b"),
        ("ip", r"\[\.\]", r"\b\d{1,3}(?:(?:\[\.\]|\.)\d{1,3}){3}\b"),
        (
            "ip",
            ":[0-9A-Fa-f]*:",
            r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b",
        ),
        ("card", _TWO_DIGITS, r"(?<!\d)\d(?:[ .-]?\d){12,18}(?!\d)"),
        (
            "card",
            _TWO_DIGITS,
            r"(?<!\d)(?=(?P<value>\d{4}([ .-]?)(?:\d{4}\2){2}\d{4})(?!\d))",
        ),
        ("phone", _TWO_DIGITS, r"(?<![\w+(])[+(]?\d(?:[ ()./-]{0,2}\d){6,14}(?!\d)"),
        (
            "phone",
            _TWO_DIGITS,
            r"(?<![\w(])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        ),
        (
            "iban",
            "[A-Z]{2}[0-9]{2}",
            r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b",
        ),
        ("ssn", _TWO_DIGITS, r"\b\d{3}([ -]?)\d\d\1\d{4}\b"),
        ("birthdate", _TWO_DIGITS, r"\b(?:\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4})\b"),
        (
            "birthdate",
            _MONTH + " [0-9]",
            rf"\b(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) \d{{4}}\b",
        ),
        (
            "address",
            "[0-9] [A-ZÀ-Þ]",
            rf"\b\d{{1,5}} (?:{_PROPER_NOUN} ){{1,3}}{_STREET}\b",
        ),
        (
            "name",
            _TITLE,
            rf"\b{_TITLE}(?P<value>{_PROPER_NOUN}(?:[ -]{_PROPER_NOUN})?)\b",
        ),
        ("name", _TITLE, rf"\b{_TITLE}(?P<value>{_PROPER_NOUN})\b"),
        ("secret", "[=:]", r"""[=:] ?["']?(?P<value>[^\s"',;]{5,}[^\s"',;.])"""),
        ("secret", "[A-Z]{16}|" + _MIXED_ALPHANUMERIC, r"(?a)(?<![\w-])[\w-]{20,}\b"),
        (
            "secret",
            _MIXED_ALPHANUMERIC,
            r"(?a)(?<![\w+/-])[A-Za-z0-9+/]{40,}+={0,2}+(?![\w-])",
        ),
    )
]


def extract_digits(value: str) -> list[int]:
    """Return the decimal digits in ``value``."""
    return [int(char) for char in value if char.isdecimal()]


def passes_luhn(digits: list[int]) -> bool:
    """Return whether ``digits`` pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def has_valid_octets(value: str) -> bool:
    """Return whether every number in ``value`` is at most 255."""
    octets = (octet.lstrip("0") for octet in re.findall("[0-9]+", value))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def certain_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's valid spans of :data:`HIGH_CONFIDENCE_KINDS`, by kind and then position.

    These are email addresses, IPv4 addresses, card numbers that pass the Luhn check, and
    international phone numbers. Matches of each kind are leftmost and non-overlapping. A match
    that fails validation is discarded entirely.
    """
    spans = [[] for _ in range(len(texts))]
    for row in _find_matching_rows(texts, "[0-9@]"):
        spans[row] = list(_find_high_confidence_spans(texts[row].as_py()))
    return spans


def find_candidate_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's matches for the high-recall patterns. Most may be false positives."""
    spans = [set() for _ in range(len(texts))]
    rows_by_prefilter = {
        prefilter: _find_matching_rows(texts, prefilter)
        for prefilter in {g.needs for g in _CANDIDATE_GENERATORS}
    }
    for kind, prefilter, pattern in _CANDIDATE_GENERATORS:
        group = pattern.groupindex.get("value", 0)
        for row in rows_by_prefilter[prefilter]:
            matches = pattern.finditer(texts[row].as_py())
            spans[row].update(Span(kind, *match.span(group)) for match in matches)
    return list(map(sorted, spans))


def _find_matching_rows(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _find_high_confidence_spans(text: str) -> Iterator[Span]:
    # Scan left from the @ for the local part to avoid retrying at each letter of a long word.
    min_start = 0
    for match in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_MAILBOX_CHARS))
        min_start = match.start()
        if start < match.start():
            min_start = match.end()
            yield Span("email", start, match.end())
    for match in _IP.finditer(text):
        if has_valid_octets(match[0]):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        digits = extract_digits(match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())
