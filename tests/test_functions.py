"""Test column expressions against hand-computed values and Python's standard library parsers."""

import csv
import io
import random
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forgone.functions import codes, documents, money, picks, text
from tests.support import make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on string column ``x`` as {input: result}."""

    def evaluate_expression(expression, inputs):
        df = make_df(spark, "x STRING", [(value,) for value in inputs])
        return dict(df.select("x", expression).collect())

    return evaluate_expression


def test_parse_amount_truncates_toward_zero(evaluate):
    expected = {
        "401617,00": "401617",
        "-0,01": "-0.01",
        "1,999": "1.99",
        "-1.999": "-1.99",
        "\xa0 7,5 ": "7.5",
        "007": "7",
        "999999999999999,99": "999999999999999.99",
        "0," + "9" * 60: "0.99",
    }
    assert evaluate(money.parse_amount("x"), expected) == {
        raw: Decimal(value) for raw, value in expected.items()
    }


def test_parse_amount_returns_null_for_malformed_input(evaluate):
    malformed = [
        None,
        "",
        "1.234,56",
        "n/a",
        "+1",
        "1,",
        ",5",
        "1e3",
        "1 0",
        "1\n",
        "9" * 16,
        "٣",
    ]
    assert set(evaluate(money.parse_amount("x"), malformed).values()) == {None}


def test_round_to_whole_units_rounds_half_to_even(evaluate):
    expected = {"2.50": 2, "3.50": 4, "-3.50": -4, "-0.50": 0, "2.51": 3}
    assert (
        evaluate(money.round_to_whole_units("CAST(x AS DECIMAL(30,2))"), expected)
        == expected
    )


def test_number_after_label_must_be_unsigned(evaluate):
    expected = {
        "EBITDA 253.8 | Net 1": 253.8e9,
        "EBITDA -1": None,
        "EBITDA n/a EBITDA 2.": 2e9,
    }
    assert (
        evaluate(money.extract_number_after("x", "EBITDA ", 10**9), expected)
        == expected
    )


def test_deterministic_sum_is_independent_of_row_order(spark):
    values = [(1e15,), (0.1,), (-1e15,), (0.2,)]
    sums = {
        make_df(spark, "x DOUBLE", order)
        .coalesce(1)
        .agg(money.deterministic_sum("x"))
        .first()[0]
        for order in (values, values[::-1], sorted(values))
    }
    assert sums == {0.3}


def test_clean_trims_only_leading_and_trailing_spaces(evaluate):
    expected = {
        " a  b ": "a  b",
        "\xa0 é\xa0x\xa0 ": "é\xa0x",
        " \xa0": None,
        "\ta\n": "\ta\n",
    }
    assert evaluate(text.clean("x"), expected) == expected


def test_fold_lowercases_and_strips_accents_but_keeps_ordinals(evaluate):
    expected = {
        "ISENÇÃO 9º 3ª": "isencao 9º 3ª",
        "Øß": "øß",
        "ŽİΆ": "ziα",
        "한": "한",
        None: None,
    }
    expected[unicodedata.normalize("NFD", "É")] = "e"
    assert evaluate(text.fold("x"), expected) == expected


def test_fold_expression_matches_python_fold_text(evaluate):
    letters = [
        c
        for c in map(chr, [*range(0x20, 0x530), *range(0x1E00, 0x2000)])
        if c.isalpha()
    ]
    assert evaluate(text.fold("x"), letters) == {c: text.fold_text(c) for c in letters}


def test_industry_section_compares_divisions_as_strings(evaluate):
    expected = {
        "03": "A",
        "04": "Z",
        "05000": "B",
        "00000": "Z",
        "6000": "J",
        "2": "C",
        " 1": "Z",
    }
    assert evaluate(codes.get_industry_section("x"), expected) == expected


def test_valid_id_requires_exactly_fourteen_digits(evaluate):
    valid_id = "01234567000189"
    expected = dict.fromkeys(
        ["-3", valid_id + "\n", valid_id[1:], valid_id + "0"], "invalid"
    )
    expected[valid_id] = "01234567"
    assert evaluate(codes.extract_valid_group_id("x"), expected) == expected


def test_median_of_even_length_array_averages_middle_values(evaluate):
    expected = {"[1]": 1, "[1, 2, 9]": 2, "[1, 2, 4, 9]": 3, "[]": None}
    assert (
        evaluate(picks.median_of_sorted("from_json(x, 'ARRAY<DOUBLE>')"), expected)
        == expected
    )


def _split_csv():
    records = documents.split_csv_records("x", ";")
    return F.posexplode(records).alias(
        "position", "record"
    ), documents.split_csv_fields("record", ";")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_splitting_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(1)
    expected = [
        [
            "".join(rng.choices('ab;"\n\\ é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 4))
        ]
        for _ in range(500)
    ]
    expected.append(['"a;' * 100_000, "a very long field"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(expected)
    records, fields = _split_csv()
    df = make_df(spark, "x STRING", [(buffer.getvalue(),)])
    parsed_rows = df.select(records).select("position", fields).collect()
    assert [values for _, values in sorted(parsed_rows)] == expected


def test_strict_json_rejects_malformed_input_and_schema_mismatches(evaluate):
    rejected = [
        '[{"a": 1}] x',
        '[{"a": 1}',
        '{"a": 1}',
        "[{'a': 1}]",
        '[{"a": 1}, 2]',
        "",
        None,
    ]
    rejected += [
        '[{"a": 1}],"x":1',
        '[],"closed":true}',
        '[],"body":[]',
        "[]] [",
        "[],[]",
    ]
    parsed = documents.parse_strict_json("x", "ARRAY<STRUCT<a: INT>>").a
    expected = {' [{"a": 1, "b": 2}, {}] ': [1, None], **dict.fromkeys(rejected)}
    assert evaluate(parsed, expected) == expected
