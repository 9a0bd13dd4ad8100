"""Parse raw ledger text into typed records. Every record is either staged or quarantined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.defaults import UNKNOWN
from forgone.functions.codes import NO_INDUSTRY_CODE
from forgone.functions.money import cast_amount, is_amount
from forgone.functions.text import BLANKS, NO_BREAK_SPACE, clean
from forgone.session import checkpoint

ITEM_FIELDS = ("waiver_kind", "benefit", "tax", "legal_basis")
"""Composite key of an item: the legal provision under which a waiver was granted."""

_HAS_ID = "entity_id <> ''"
_HAS_YEAR = rf"tax_year RLIKE r'\A[{BLANKS}]*+[0-9]{{4}}[{BLANKS}]*+\z'"
_COMMON_COLUMN_EXPRS = (
    "file_name",
    "record_no",
    f"try_cast(replace(tax_year, '{NO_BREAK_SPACE}') AS INT) AS tax_year",
    "entity_id",
)


def is_accepted() -> Column:
    """Check whether a raw record has an ID, a four-digit year and a parseable amount."""
    return F.expr(f"{_HAS_ID} AND {_HAS_YEAR}") & is_amount("amount")


def rejection_reason() -> Column:
    """Return the reason a raw record fails validation, or null if it passes."""
    return (
        F.when(F.expr(f"({_HAS_ID}) IS NOT TRUE"), "no_entity_id")
        .when(F.expr(f"({_HAS_YEAR}) IS NOT TRUE"), "unreadable_year")
        .when(~is_amount("amount").eqNullSafe(True), "unreadable_amount")
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Return the rejected records of either ledger, unchanged, with a ``reason`` column."""
    return raw.withColumn("reason", rejection_reason()).where("reason IS NOT NULL")


def stage_totals(raw: DataFrame, *keep: str) -> DataFrame:
    """Clean and cast the accepted totals records, passing through the columns in ``keep``.

    Duplicates, negative amounts and invalid IDs are retained so that totals always reconcile.
    IDs and industry codes are never trimmed or padded.
    """
    return raw.where(is_accepted()).select(
        *map(F.expr, _COMMON_COLUMN_EXPRS),
        clean("legal_name").alias("legal_name"),
        clean("trade_name").alias("trade_name"),
        F.expr(
            f"IF(industry_code <> '', industry_code, '{NO_INDUSTRY_CODE}') AS industry_code"
        ),
        F.coalesce(clean("industry_desc"), F.lit(UNKNOWN)).alias("industry_desc"),
        clean("city").alias("city"),
        clean("state_code").alias("state_code"),
        cast_amount("amount").alias("amount"),
        *keep,
    )


def stage_detail(raw: DataFrame, *keep: str) -> DataFrame:
    """Stage detail records (recipient, year, item and amount) as in :func:`stage_totals`."""
    return raw.where(is_accepted()).select(
        *map(F.expr, _COMMON_COLUMN_EXPRS),
        *(clean(field).alias(field) for field in ITEM_FIELDS),
        cast_amount("amount").alias("amount"),
        *keep,
    )


STAGING_FUNCTIONS = {"totals": stage_totals, "detail": stage_detail}


def sort_out(raw: DataFrame, layout: str) -> tuple[DataFrame, DataFrame]:
    """Split a ledger into staged and quarantined records in a single pass over ``raw``."""
    unused_fields = [
        field
        for field in raw.columns
        if field not in STAGING_FUNCTIONS[layout](raw).columns
    ]
    quarantine_only_cols = {
        field: F.when(F.col("is_rejected"), F.col(field)) for field in unused_fields
    }
    flagged = raw.withColumn("is_rejected", rejection_reason().isNotNull())
    checkpointed = checkpoint(flagged.withColumns(quarantine_only_cols))
    return STAGING_FUNCTIONS[layout](checkpointed), quarantine(
        checkpointed.where("is_rejected").drop("is_rejected")
    )
