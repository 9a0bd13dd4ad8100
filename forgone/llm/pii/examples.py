"""Generate synthetic PII training examples from an unlabelled corpus.

Synthetic identifiers and non-PII hard negatives are inserted into passages sampled from the
corpus, so the model learns formats and context cues on in-domain text. All values are randomly
generated and do not represent real people.
"""

import random
import re
import string
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from forgone.llm.execution import ddl_to_arrow_schema, sanitised_text
from forgone.llm.learning import bounded_sample
from forgone.llm.pii.candidates import Span, extract_digits, passes_luhn
from forgone.llm.pii.detector import SPANS_TYPE
from forgone.llm.pii.features import passes_mod_97


class _ExampleTemplate(NamedTuple):
    """Value formats and preceding context cues for one PII ``kind`` (None for negative examples).

    Alternatives are separated by ``|``. The placeholder ``{d4}`` expands to four characters from
    alphabet ``d``, and ``{month}`` to an entry from the word list of that name. Runs of lowercase
    letters (``l``) simulate words and vary in length.
    """

    kind: str | None
    forms: str
    cues: str


_ALPHABETS = {
    "d": string.digits,
    "n": "2345678",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "b": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "s": string.ascii_letters + string.digits + "+/",
}
_WORDS = {
    "tld": ["com", "org", "net", "de", "fr", "es", "edu", "io"],
    "byte": list(map(str, range(256))),
    "day": list(map(str, range(10, 29))),
    "mm": [f"{month:02}" for month in range(1, 13)],
    "month": ["January", "March", "Apr", "May", "July", "Sep", "October", "December"],
    "year": list(map(str, range(1940, 2025))),
    "street": [
        "Street",
        "St",
        "Avenue",
        "Ave",
        "Road",
        "Lane",
        "Drive",
        "Boulevard",
        "Way",
    ],
    "noun": ["Customer", "Reader", "Friends", "Colleagues", "Team", "Editor", "Diary"],
}
_DATE_FORMATS = (
    "{year}-{mm}-{day}|{day}.{mm}.{year}|{mm}/{day}/{year}|{day} {month} {year}"
)
_DATE_FORMATS += "|{month} {day}, {year}"
_BARE_NUMBER_FORMATS = "{n1}{d6}|{n1}{d8}|{n1}{d9}|{n1}{d11}|{n1}{d13}|{n1}{d15}"
_PHONE_CUES = (
    "Phone: |Tel. |call |call me at |mobile |fax |Telefon |teléfono |téléphone : "
)
_HASH_FORMATS = "{x24}|{x32}|{x40}|{x64}|{x128}"
_LONG_KEY_FORMATS = "{a48}|{a90}|{a400}|{s43}=|{s86}==|{s344}"

_EXAMPLE_TEMPLATES = [
    _ExampleTemplate(*fields)
    for fields in (
        (
            "email",
            "{l6}@{l7}.{tld}|{l4}.{d2}@{l5}.{l6}.{tld}|{l3}é{l2}@{l4}ü.{tld}",
            "||Email: ",
        ),
        (
            "email",
            "{l6} [at] {l6} [dot] {tld}|{l5}(at){l7}.{tld}|{l4}.{l5} at {l6} dot {tld}",
            "||write to |contact ",
        ),
        (None, "{l5}@{d1}.{d1}.{d2}|{l4}@{l6}", "|install "),
        (None, "{l6} at {l7}.{tld}|{l4} at {l5}.{l4}|{l5} at {l3}.{u1}{l5}", "|"),
        (
            "ip",
            "{byte}.{byte}.{byte}.{byte}|{byte}.{byte}[.]{byte}[.]{byte}",
            "||IP |client ",
        ),
        (
            "ip",
            "2{x3}:{x4}:{x3}:{x4}:{x4}:{x2}:{x4}:{x4}|2{x3}:{x3}::{x4}:{x3}",
            "||IPv6 |host ",
        ),
        (
            None,
            "{n1}.{d2}.9{d2}.{d1}|{mm}:{day}:{day}|{d1}.{d1}.{d4}.{d2}",
            "|version |time ",
        ),
        (
            "card",
            "4{d15}|5{d3} {d4} {d4} {d4}|4{d3}.{d4}.{d4}.{d4}|37{d2} {d6} {d5}"
            "|6{d3}-{d4}-{d4}-{d4}",
            "||card |Visa |paid with |{d2} |{mm}/{day} ",
        ),
        (
            "phone",
            "({n3}) {n3}-{d4}|{n3}-{n3}-{d4}|{n3}.{n3}.{d4}|+1 ({n3}) {n3}-{d4}|+{n2} {d3} {d7}"
            "|0{n1} {d2} {d2} {d2} {d2}|0{n2} {d4} {d4}",
            "|||||" + _PHONE_CUES,
        ),
        (
            "phone",
            "{n1}{d9}|{n3}-{d4}|0{n3}/{d7}|{n3} {d3} {d3}|00{n2} {d3} {d6}",
            _PHONE_CUES,
        ),
        (
            "iban",
            "DE{d20}|DE{d2} {d4} {d4} {d4} {d4} {d2}|GB{d2}{u4}{d14}|FR{d25}",
            "|IBAN |account ",
        ),
        (
            None,
            "{u2}{d14}|{u2}{d2} {d4} {d4} {d4}|{u2}{d2}{u4}{d12}",
            "|serial |tracking ",
        ),
        ("ssn", "{n1}{d1}{n1}-{n2}-{d3}{n1}", "|SSN |SSN: |social security number "),
        (
            "ssn",
            "{n3}{d6}|{n3} {d2} {d4}",
            "SSN |SSN: |social security number |taxpayer number ",
        ),
        (
            None,
            _BARE_NUMBER_FORMATS,
            "|||order |invoice no. |ID: |tracking number |total |ref ",
        ),
        (
            None,
            "978-{d1}-{d4}-{d4}-{d1}|{year}-{year}|{n3} {d3} {d3}|{n1}.{d3}.{d3}|{n1}.{d8}"
            "|{year} {year} {year} {year}|{d5}-{d4}|{n2} {d2} {d2} {d2} {d2}",
            "||||ISBN |part |price ",
        ),
        (
            "birthdate",
            _DATE_FORMATS,
            "born |born on |Date of birth: |DOB |geboren am |née le |nacido el ",
        ),
        (None, _DATE_FORMATS, "|||on |published |updated: |due |since "),
        (
            "address",
            "{n3} {u1}{l5} {street}|{n2} {u1}{l4} {u1}{l6} {street}",
            "|lives at ",
        ),
        (None, "{year} {u1}{l6} Court|{year} {u1}{l3} {street}", "the |in |since "),
        (
            "name",
            "{u1}{l5} {u1}{l7}|{u1}{l3} {u1}{l4}|{u1}{l6}|{u1}{l4}",
            "Mr. |Mrs. |Ms |Dr. |Prof. |Herr |Frau |Mme |Sra. ",
        ),
        ("name", "{u1}{l5} {u1}{l7}|{u1}{l3} {u1}{l4}", "Dear |my name is |Name: "),
        (None, "{noun}", "Dear |Name: |its name is "),
        (
            "secret",
            "AKIA{b16}|ghp_{a36}|sk-{a32}|xoxb-{d11}-{a24}|AIza{a35}",
            "|||key |token: ",
        ),
        ("secret", _LONG_KEY_FORMATS, '||||key |Bearer |token = "|secret: '),
        (
            "secret",
            _HASH_FORMATS
            + "|{x300}|eyJ{a33}.eyJ{a120}.{a43}|{x18}|{a10}|{a24}|{l6}{d1}|{u1}{l5}{d2}!",
            'password=|password: |pwd=|token = "|api_key="|secret: |Passwort: |SECRET_KEY=',
        ),
        (
            None,
            _HASH_FORMATS + "|{x8}-{x4}-{x4}-{x4}-{x12}",
            '||commit |sha: |checksum=|uuid = "|id=',
        ),
        (
            None,
            "{l7}|{l12}|{u1}{l8}|{l5}_{l6}|{l6}.{l3}|{l4}{d2}|//{l8}.{tld}/{a8}|{d6}",
            'note: |{l5}: |mode=|{l4} = "|https:|type=',
        ),
        (
            None,
            "{u20}|{u24}|{l22}|{u1}{l21}|{u9}_{u12}|{l8}-{l6}-{l5}-{year}|{l9}_{l9}{d1}",
            "|",
        ),
        (None, "{l60}|{l300}|{u90}|{l9}/{l8}/{year}/{mm}/{l12}/{u1}{l9}{d1}", "|"),
    )
]


def planted_examples(
    docs: DataFrame, n_examples: int = 6000, seed: int = 0, passage_chars: int = 120
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` for training a :class:`PiiDetector`.

    Passages are hash-sampled, one per document. They are reused if the corpus is too small, and an
    empty corpus yields examples with no surrounding passage. Each passage has ``passage_chars``
    characters and starts at a uniformly sampled offset. Words that might be real PII are dropped.
    """
    n_offsets_expr = f"greatest(length(text) - {passage_chars:d}, 0) + 1"
    start_expr = f"int(pmod(xxhash64(text, {seed:d}), {n_offsets_expr})) + 1"
    texts_df = docs.select(sanitised_text().alias("text"))
    passages_df = texts_df.selectExpr(
        f"substring(text, {start_expr}, {passage_chars:d}) AS text"
    )
    sampled_rows = bounded_sample(passages_df, "text", n_examples).collect()
    contexts = [
        [w for w in text.split() if not re.search(r"[\d@=:]", w)]
        for (text,) in sampled_rows
    ]
    contexts = contexts or [[]]
    rng = random.Random(seed)
    rows = [
        _generate_example(
            _EXAMPLE_TEMPLATES[n % len(_EXAMPLE_TEMPLATES)],
            contexts[n % len(contexts)],
            rng,
        )
        for n in range(n_examples)
    ]
    schema = ddl_to_arrow_schema(f"text STRING, spans {SPANS_TYPE}")
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_example(
    template: _ExampleTemplate, words: list[str], rng: random.Random
) -> dict:
    value_format = rng.choice(template.forms.split("|"))
    value = _fill_placeholders(value_format, rng)
    while not _has_valid_check_digits(template.kind, value):
        value = _fill_placeholders(value_format, rng)
    insert_index = rng.randint(0, len(words))
    cue = _fill_placeholders(rng.choice(template.cues.split("|")), rng)
    prefix = " ".join([*words[:insert_index], cue])
    terminator = '"' if cue.endswith('"') else rng.choice(["", "", ".", ","])
    spans = (
        [Span(template.kind, len(prefix), len(prefix) + len(value))]
        if template.kind
        else []
    )
    return {
        "text": prefix + value + " ".join([terminator, *words[insert_index:]]),
        "spans": spans,
    }


def _fill_placeholders(format_string: str, rng: random.Random) -> str:
    def sample_replacement(match: re.Match) -> str:
        name, count = match.groups()
        if not count:
            return rng.choice(_WORDS[name])
        length = int(count) + (rng.randint(-2, 2) if name == "l" else 0)
        return "".join(rng.choices(_ALPHABETS[name], k=length))

    return re.sub(r"\{([a-z]+)(\d*)\}", sample_replacement, format_string)


def _has_valid_check_digits(kind: str | None, value: str) -> bool:
    if kind == "card":
        return passes_luhn(extract_digits(value))
    return kind != "iban" or passes_mod_97(value)
