"""Schemas and readers for the input tables.

A data directory contains one Parquet file or folder per table, named ``<table>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_RECIPIENT_FIELDS = (
    "tax_year",
    "entity_id",
    "legal_name",
    "trade_name",
    "industry_code",
    "industry_desc",
    "city",
    "state_code",
)
TOTALS_FIELDS = (*_RECIPIENT_FIELDS, "amount")
DETAIL_FIELDS = (
    *_RECIPIENT_FIELDS,
    "waiver_kind",
    "benefit",
    "legal_basis",
    "benefit_desc",
    "tax",
    "tax_form",
    "amount",
)


def _string_schema_ddl(fields: Sequence[str]) -> str:
    """Build an all-string DDL schema, which preserves leading zeros and cents."""
    return ", ".join(f"{field} STRING" for field in fields)


SCHEMAS = {
    "waiver_detail": f"file_name STRING, record_no BIGINT, {_string_schema_ddl(DETAIL_FIELDS)}",
    "waiver_totals": f"file_name STRING, record_no BIGINT, {_string_schema_ddl(TOTALS_FIELDS)}",
    "ledger_files": (
        "download_id BIGINT, file_name STRING, modified_at TIMESTAMP_NTZ,"
        " fetched_at TIMESTAMP_NTZ, file_bytes BINARY"
    ),
    "group_overrides": (
        "group_id STRING, activity STRING, source_url STRING, evidence STRING, checked_on DATE"
    ),
    "series_documents": (
        "doc_id BIGINT, region_code STRING, series_name STRING, layout STRING,"
        " fetched_at TIMESTAMP_NTZ, body_text STRING"
    ),
    "issuer_snapshots": "ticker STRING, meta_json STRING, statement_csv STRING",
    "label_maps": "map_name STRING, map_key STRING, map_value STRING",
    "mechanism_rules": (
        "rule_no BIGINT, applies_to STRING, match_kind STRING, match_text STRING, mechanism STRING"
    ),
    "year_coverage": "tax_year BIGINT, first_month INT, last_month INT",
    "macro_series": "series_name STRING, period_code STRING, value_text STRING",
    "issuer_links": (
        "link_no BIGINT, name_text STRING, ticker STRING, link_kind STRING, scope_note STRING,"
        " is_excluded BOOLEAN, ebitda_shown STRING"
    ),
    "budget_cells": (
        "sheet_name STRING, row_no BIGINT, column_head STRING, line_label STRING,"
        " millions DECIMAL(20,8)"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with an input table's schema."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source ignores files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # The braces make the path a glob, which can match either a single file or a folder.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
