"""Comparisons of waivers with external data: public spending and company earnings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgone.defaults import AS_OF_MONTH, REPORT_YEAR
from forgone.operators import budget, issuers
from forgone.plans.ledger import Ledger
from forgone.sources.statements import issuer_metadata, statement_cells
from forgone.sources.tables import read_table


def compare_to_budget(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    rows: Sequence[int] = budget.SPENDING_ROWS,
) -> DataFrame:
    """Compare one year's waivers with total public spending and selected spending lines."""
    ledger = Ledger(spark, data_dir)
    return budget.compare_to_budget(
        ledger.totals, ledger.table("budget_cells"), year, rows
    )


def match_name_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each legal name to a listed company using the first matching pattern."""
    ledger = Ledger(spark, data_dir)
    names_df = ledger.totals.select("legal_name").dropna().distinct()
    return issuers.with_issuer_link(names_df, ledger.table("issuer_links")).drop(
        "scope_note", "ebitda_shown"
    )


def top_names(
    spark: SparkSession, data_dir: str, count: int = 20, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Return the top legal names by inflation-adjusted amount, skipping excluded names."""
    ledger = Ledger(spark, data_dir, as_of)
    links_df = ledger.table("issuer_links")
    top_names_df = issuers.get_top_names(ledger.totals, ledger.factors, links_df, count)
    return issuers.with_entity_counts(top_names_df, ledger.totals, ledger.factors)


def pick_statement(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each listed company's EBITDA and revenue for ``year`` or the best available year."""
    snapshots_df = read_table(spark, data_dir, "issuer_snapshots")
    return issuers.select_statement(statement_cells(snapshots_df), year)


def convert_currency(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Convert each listed company's EBITDA for ``year`` to BRL at fixed exchange rates."""
    metadata_df = issuer_metadata(read_table(spark, data_dir, "issuer_snapshots"))
    return issuers.convert_currency(metadata_df, pick_statement(spark, data_dir, year))


def waiver_to_ebitda_by_ticker(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each listed company's EBITDA with one year's waivers across its linked names."""
    ledger = Ledger(spark, data_dir)
    earnings_df = convert_currency(spark, data_dir, year)
    return issuers.sum_waivers_by_ticker(
        ledger.totals, ledger.table("issuer_links"), earnings_df, year
    )
