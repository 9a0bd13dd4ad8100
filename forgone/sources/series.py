"""Parse stored responses and bulletins from the statistics office."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgone.functions.documents import parse_strict_json
from forgone.functions.text import parse_number_if_matches

UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"

# Schemas of the two response formats. The first element of a flat response is a header.
FLAT_RESPONSE_SCHEMA = "ARRAY<STRUCT<D3C: STRING, V: STRING>>"
NESTED_RESPONSE_SCHEMA = """
    ARRAY<STRUCT<
        id: STRING,
        resultados: ARRAY<STRUCT<
            series: ARRAY<STRUCT<localidade: STRUCT<id: STRING>, serie: MAP<STRING, STRING>>>
        >>
    >>"""

# Month abbreviations used in the bulletins, in calendar order.
_MONTHS = (
    "JAN",
    "FEV",
    "MAR",
    "ABR",
    "MAI",
    "JUN",
    "JUL",
    "AGO",
    "SET",
    "OUT",
    "NOV",
    "DEZ",
)
_BULLETIN_LINE_PATTERN = (
    rf"\A[ \t\r]*(?:([0-9]{{4}})[ \t\r]+)?({'|'.join(_MONTHS)})[ \t\r]+([0-9]+,[0-9]+)"
)

_FLAT_ENTRIES_SQL = (
    "IF(exists(body, entry -> entry IS NULL), NULL, slice(body, 2, size(body)))"
)
_NESTED_ENTRIES_SQL = """
    flatten(transform(flatten(flatten(body.resultados).series), one -> map_entries(one.serie)))"""


def _parse_observations(
    documents: DataFrame, layout: str, schema: str, entries_sql: str
) -> DataFrame:
    return (
        documents.where(f"layout = '{layout}'")
        .withColumn("body", parse_strict_json("body_text", schema))
        .selectExpr(
            "doc_id",
            "region_code",
            "series_name",
            "layout",
            "fetched_at",
            f"inline({entries_sql}) AS (period_code, value_text)",
        )
        .withColumn(
            "obs_value", parse_number_if_matches("value_text", f"-?{UNSIGNED_NUMBER}")
        )
    )


def parse_flat_observations(documents: DataFrame) -> DataFrame:
    """Parse flat responses into one row per period. Placeholders such as ``...`` parse to null."""
    return _parse_observations(
        documents, "flat", FLAT_RESPONSE_SCHEMA, _FLAT_ENTRIES_SQL
    )


def parse_response_observations(documents: DataFrame) -> DataFrame:
    """Parse observations from flat and nested responses. Malformed responses produce no rows."""
    nested = _parse_observations(
        documents, "nested", NESTED_RESPONSE_SCHEMA, _NESTED_ENTRIES_SQL
    )
    return parse_flat_observations(documents).unionByName(nested)


def parse_bulletin_levels(documents: DataFrame) -> DataFrame:
    """Parse monthly index levels from bulletins, forward-filling the year."""

    def extract_group_sql(group: int) -> str:
        return f"regexp_extract(line, r'{_BULLETIN_LINE_PATTERN}', {group})"

    levels = (
        documents.where("layout = 'bulletin'")
        .selectExpr(
            "doc_id",
            "region_code",
            r"posexplode(split(body_text, '\n')) AS (pos, line)",
        )
        .where(f"line RLIKE r'{_BULLETIN_LINE_PATTERN}'")
        .selectExpr(
            "doc_id",
            "pos + 1 AS line_no",
            "region_code",
            f"int(nullif({extract_group_sql(1)}, '')) AS series_year",
            f"int(array_position(array{_MONTHS}, {extract_group_sql(2)})) AS month_no",
            f"double(replace({extract_group_sql(3)}, ',', '.')) AS index_value",
        )
    )
    forward_fill_window = Window.partitionBy("doc_id").orderBy("line_no")
    months_in_year = "count(series_year) OVER (PARTITION BY doc_id, series_year)"
    return levels.withColumn(
        "series_year", F.last("series_year", ignorenulls=True).over(forward_fill_window)
    ).withColumn("is_complete", F.expr(f"{months_in_year} = 12"))
