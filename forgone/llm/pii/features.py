"""Feature extraction for candidate PII spans: kind, format and surrounding context."""

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from forgone.llm.pii.candidates import (
    KINDS,
    Span,
    extract_digits,
    has_valid_octets,
    passes_luhn,
)

_CONTEXT_CHARS = 32

# Context keywords that typically precede either PII or non-PII numbers and names.
_CONTEXT_PATTERNS = [
    re.compile(rf"(?<![a-z])(?:{keywords})(?![a-z])")
    for keywords in (
        "e-?mail|mail|contact|write|correo|courriel",
        "ip|ipv6|host|client|server|connected",
        "card|visa|mastercard|amex|credit|paid|karte|carte|tarjeta",
        "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
        "iban|account|bank|transfer|konto|compte|cuenta",
        "ssn|social security|taxpayer",
        "born|birth|birthday|dob|geboren|née?|nacid[oa]",
        "lives?|address|ship|resides?",
        "mrs?|ms|dr|prof|mme|sra?|herr|frau",
        "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|contraseña",
        "order|invoice|isbn|sku|serial|part|ticket|tracking|ref|id|total|price",
        "version|release|build|commit|sha|md5|checksum|hash|uuid|section",
        "published|updated|posted|due|since|until|time",
    )
]
_FORMAT_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}$",
        r"\d{4}-\d\d-\d\d|\d\d?[./-]\d\d?[./-]\d{4}$",
        r"[1-9]\d{0,2}([ .])\d{3}(?:\1\d{3})*$",
        r"0\d",
        r"[3-6]",
        r"(?:AKIA|ASIA|gh[pos]_|sk[-_]|xox[abp]-|AIza)",
        r"[0-9a-fA-F-]+$",
        r"(?i).*\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$",
        r"(?i).*(?:[\[({](?:at|\.)[\])}]| dot )",
    )
]
_PUNCTUATION_CHARS = " .-/:(+@_"


def extract_features(spans: Iterable[tuple[str, Span]]) -> np.ndarray:
    """Return a feature matrix with one row per ``(text, span)`` pair."""
    rows = [_extract_features(text, span) for text, span in spans]
    return np.array(rows, np.float32).reshape(len(rows), N_FEATURES)


def passes_mod_97(value: str) -> bool:
    """Return whether ``value`` passes the IBAN mod-97 checksum."""
    iban = value.replace(" ", "")
    if not (iban.isascii() and iban.isalnum() and 15 <= len(iban) <= 34):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_features(text: str, span: Span) -> list[float]:
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_extract_format_features(text[span.start : span.end]),
        *_extract_context_features(left_context, right_context),
    ]


def _extract_format_features(value: str) -> list[float]:
    digits, length = extract_digits(value), len(value)
    return [
        length,
        len(digits),
        len(digits) / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        max(map(len, re.findall(r"\d+", value)), default=0),
        len(digits) >= 13 and passes_luhn(digits),
        passes_mod_97(value),
        has_valid_octets(value),
        *map(value.count, _PUNCTUATION_CHARS),
        *(bool(pattern.match(value)) for pattern in _FORMAT_PATTERNS),
    ]


def _extract_context_features(left_context: str, right_context: str) -> list[float]:
    distances = (
        min(
            (
                len(left_context) - match.end()
                for match in pattern.finditer(left_context)
            ),
            default=_CONTEXT_CHARS,
        )
        for pattern in _CONTEXT_PATTERNS
    )
    return [
        *distances,
        bool(re.search(r"(?:\d[ ).:/-]{0,2}|[\w+(]|\w-)\Z", left_context)),
        bool(re.search(r"""[=:] ?["']?\Z""", left_context)),
        bool(re.match(r"[ .:/-]?\d|-?\w", right_context)),
        bool(re.match(r" [A-ZÀ-Þ]", right_context)),
    ]


N_FEATURES = len(_extract_features("x", Span(KINDS[0], 0, 1)))
