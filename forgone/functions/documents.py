"""Parsers for CSV and JSON documents stored in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def _field_pattern(separator: str) -> str:
    """Build a regex that matches one CSV field.

    Possessive quantifiers keep matching linear and avoid stack overflows.
    """
    return rf'(?:"(?:[^"]++|"")*+")?+[^{separator}\n]*+'


def split_csv_records(column: str, separator: str) -> Column:
    """Split a CSV document into an array of records, normalising CRLF to LF.

    A line break inside quotes doesn't end a record, and empty lines are skipped.
    """
    field_regex = _field_pattern(separator)
    record_regex = rf"(?=[^\n]){field_regex}(?:{separator}{field_regex})*+"
    return F.expr(
        rf"regexp_extract_all(replace({column}, '\r\n', '\n'), r'{record_regex}', 0)"
    )


def split_csv_fields(record: str, separator: str) -> Column:
    """Split a CSV record into an array of fields, unquoted but otherwise unchanged."""
    fields = (
        f"regexp_extract_all({record} || '{separator}',"
        f" r'({_field_pattern(separator)}){separator}', 1)"
    )
    unquoted = """
        IF(startswith(field, '"') AND endswith(field, '"'),
           replace(substring(field, 2, length(field) - 2), '""', '"'),
           field)"""
    return F.expr(f"""IF(contains({record}, '"'),
               transform({fields}, field -> {unquoted}),
               split({record}, '{separator}'))""")


def parse_strict_json(column: str, schema: str) -> Column:
    """Parse a JSON string, returning null if it is malformed or doesn't match ``schema``.

    On its own, ``from_json`` ignores trailing text, accepts an object in place of an array and
    returns partial results. Wrapping the input in an envelope object detects all three cases.
    Input that injects extra envelope fields is rejected by a second check, which requires it to
    parse as the only element of an array.
    """
    envelope = F.from_json(
        F.expr(f"""'{{"body":' || {column} || ',"closed":true}}'"""),
        f"body {schema}, closed BOOLEAN, rejected STRING",
        _STRICT_JSON_OPTIONS,
    )
    valid = F.filter(
        F.array(envelope), lambda parsed: parsed.closed & parsed.rejected.isNull()
    )
    return F.when(
        F.expr(f"json_array_length('[' || {column} || ']') = 1"), F.get(valid, 0).body
    )
