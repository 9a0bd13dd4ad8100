"""Validate parsed ledger files and split their records into accepted and rejected sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.functions.money import money_sum, parse_amount
from forgone.operators.staging import (
    STAGING_FUNCTIONS,
    rejection_reason,
    stage_detail,
    stage_totals,
)
from forgone.session import checkpoint
from forgone.sources.ledger_files import (
    LAYOUTS,
    REJECTED,
    VERSION_COLUMNS,
    drop_header_records,
    get_latest_per_key,
    parse_downloads,
)

RESTATED_KEY = ["entity_id", "tax_year"]


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Parse and checkpoint downloads, adding a ``reason`` to each rejected file or record.

    The reason is null for all other rows, and only rejected rows keep their ``record_text``.
    """
    header_error = "IF(record_text IS NULL, 'empty_file', 'wrong_header')"
    reason = (
        F.when(
            F.expr("record_no = 1"),
            F.expr(f"IF(layout = '{REJECTED}', {header_error}, NULL)"),
        )
        .when(F.expr("is_malformed"), "wrong_field_count")
        .otherwise(rejection_reason())
    )
    return checkpoint(
        parse_downloads(downloads)
        .withColumn("reason", reason)
        .withColumn("record_text", F.expr("IF(reason IS NULL, NULL, record_text)"))
    )


def build_intake_tables(validated: DataFrame) -> dict[str, DataFrame]:
    """Return the staging tables for both layouts and the quarantine table, keyed by name."""
    records = drop_header_records(validated)
    return {
        "stage_detail": stage_detail(records.where("layout = 'detail'"), "download_id"),
        "stage_totals": stage_totals(records.where("layout = 'totals'"), "download_id"),
        "quarantine": get_rejected_records(validated),
    }


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return rejected files and records with their source location, reason and original text."""
    return validated.where("reason IS NOT NULL").selectExpr(
        "file_name", "download_id", "record_no", "layout", "reason", "record_text"
    )


def build_load_report(validated: DataFrame) -> DataFrame:
    """Report each file's record counts by validation outcome and its total accepted amount."""
    is_accepted = "record_no > 1 AND reason IS NULL"
    is_unreadable = "record_no > 1 AND reason IS NOT NULL AND NOT is_malformed"
    return (
        validated.withColumn("amount", parse_amount("amount"))
        .groupBy("file_name", "layout")
        .agg(
            F.expr("count_if(record_no > 1) AS n_records"),
            F.expr("count_if(is_malformed) AS n_malformed"),
            F.expr(f"count_if({is_unreadable}) AS n_unreadable"),
            F.expr(f"count_if({is_accepted}) AS n_accepted"),
            money_sum(where=is_accepted).alias("amount"),
        )
    )


def extract_raw_ledgers(validated: DataFrame) -> dict[str, DataFrame]:
    """Split the records that have the expected field count into the two raw ledger tables."""
    records = drop_header_records(validated).where("NOT is_malformed")
    return {
        f"waiver_{layout}": records.where(F.col("layout") == layout).select(
            "file_name", "record_no", *fields
        )
        for layout, fields in LAYOUTS.items()
    }


def source_files(downloads: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the name, layout, modification time and SHA-256 of each download in ``validated``."""
    hashes = downloads.selectExpr("download_id", "sha2(file_bytes, 256) AS sha256")
    headers = validated.where("record_no = 1").join(hashes, "download_id")
    return headers.select("file_name", "layout", "modified_at", "sha256")


def build_restatable_fact(entity_year_sums: DataFrame) -> DataFrame:
    """Build the recipient-year fact table with audit columns for tracking restatements."""
    return entity_year_sums.selectExpr(
        *RESTATED_KEY, "amount", "amount AS prior_amount", "string(NULL) AS source_file"
    )


def get_restatement_records(validated: DataFrame, layout: str) -> DataFrame:
    """Return the accepted records of one layout with their download's version columns."""
    records = drop_header_records(validated).where(F.col("layout") == layout)
    return STAGING_FUNCTIONS[layout](records, *VERSION_COLUMNS)


def restated_sums(validated: DataFrame) -> DataFrame:
    """Sum the amounts in each totals download by recipient and year."""
    records = get_restatement_records(validated, "totals")
    grouped = records.groupBy(*RESTATED_KEY, "file_name", *VERSION_COLUMNS)
    return grouped.agg(money_sum().alias("amount"))


def compute_restated_rows(
    fact: DataFrame, restatements: DataFrame, keys: DataFrame
) -> DataFrame:
    """Recompute the :func:`build_restatable_fact` rows for ``keys``.

    ``restatements`` holds all current restated sums. The amount comes from the latest file, falls
    back to the original amount, and is null if neither exists. The result doesn't depend on
    earlier merges, so files can arrive in any order.
    """
    latest = get_latest_per_key(
        restatements.join(keys, RESTATED_KEY, "semi"), *RESTATED_KEY
    )
    return (
        keys.join(fact.select(*RESTATED_KEY, "prior_amount"), RESTATED_KEY, "left")
        .join(latest, RESTATED_KEY, "left")
        .selectExpr(
            *RESTATED_KEY,
            "coalesce(amount, prior_amount) AS amount",
            "prior_amount",
            "file_name AS source_file",
        )
    )


def _get_latest_downloads(restating: DataFrame) -> Lookup:
    versions = restating.select(*RESTATED_KEY, *VERSION_COLUMNS).distinct()
    return Lookup.measure(
        get_latest_per_key(versions, *RESTATED_KEY).drop("modified_at")
    )


def records_in_force(restating: DataFrame) -> DataFrame:
    """Return the records from the latest restatement file for each recipient and year."""
    latest = _get_latest_downloads(restating)
    current_records = restating.join(
        latest.side, [*RESTATED_KEY, "download_id"], "semi"
    )
    return current_records.drop(*VERSION_COLUMNS)


def apply_ledger_restatements(staged: DataFrame, restating: DataFrame) -> DataFrame:
    """Replace each restated recipient-year in ``staged`` with the records from its latest file."""
    latest = _get_latest_downloads(restating)
    replacements = restating.join(latest.side, [*RESTATED_KEY, "download_id"], "semi")
    return latest.others(staged, RESTATED_KEY).union(
        replacements.select(staged.columns)
    )


def with_merge_outcome(fact: DataFrame) -> DataFrame:
    """Add each row's restatement ``outcome`` to a :func:`build_restatable_fact` table."""
    return fact.selectExpr(
        "*",
        """CASE WHEN source_file IS NULL THEN 'untouched'
                WHEN prior_amount IS NULL THEN 'inserted'
                WHEN amount = prior_amount THEN 'confirmed'
                ELSE 'updated' END AS outcome""",
    )
