"""Data quality checks for the input and derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import LEDGER_YEARS
from forgone.errors import require_empty
from forgone.operators import audits, budget, checks, explorer, facts, regional_series
from forgone.operators.shaping import union_all
from forgone.operators.staging import ITEM_FIELDS
from forgone.plans.ledger import Ledger
from forgone.session import run_concurrently
from forgone.sources.series import parse_bulletin_levels
from forgone.sources.tables import read_table


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the detail ledger with the totals ledger per recipient and file year."""
    return audits.reconcile_sources(
        read_table(spark, data_dir, "waiver_detail"),
        read_table(spark, data_dir, "waiver_totals"),
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate raw detail record with the position of its first occurrence."""
    return audits.duplicate_rows(read_table(spark, data_dir, "waiver_detail"))


def find_suspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw detail records that are negative or unparseable, lack a code or use the sentinel id."""
    return audits.find_suspect_rows(read_table(spark, data_dir, "waiver_detail"))


def duplicate_impact_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how deduplication would change group totals and ranks."""
    return audits.compute_duplicate_impact(read_table(spark, data_dir, "waiver_detail"))


def detail_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail records loaded into the item fact table or excluded, by file year and reason."""
    ledger = Ledger(spark, data_dir)
    return audits.summarize_load_outcomes(
        ledger.table("waiver_detail"), ledger.entities
    )


def reconcile_breakdowns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Reconcile published breakdowns with annual totals. If ``strict``, raise on a mismatch."""
    ledger = Ledger(spark, data_dir)
    ledger.condense_totals("industry_code")
    ledger.keep_entities("industry_code")
    reconciliation_df = checks.reconcile_breakdowns(
        ledger.totals,
        facts.with_entity(ledger.entity_year_sums, ledger.classes),
        ledger.item_amounts("kind_short", "item_key"),
    )
    if strict:
        require_empty(
            reconciliation_df.where("NOT ok"),
            "Breakdowns don't add up to the ledger total",
        )
    return reconciliation_df


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the expected staging, dimension and fact table keys for duplicates, nulls and gaps."""
    ledger = Ledger(spark, data_dir)
    run_concurrently(spark, ledger.condense_totals, ledger.condense_detail)
    ledger.keep("dim_entity", "items")
    fact_key = ["entity_key", "tax_year", "item_key"]
    return union_all(
        [
            checks.profile_key(
                ledger.totals, "stage_totals", ["entity_id", "tax_year"]
            ),
            checks.profile_key(
                ledger.detail, "stage_detail", ["entity_id", "tax_year", *ITEM_FIELDS]
            ),
            checks.profile_key(
                ledger.dim_entity, "dim_entity", ["entity_key"], dense=True
            ),
            checks.profile_key(ledger.items.rows, "dim_item", ["item_key"], dense=True),
            checks.profile_key(ledger.fact_item_year, "fact_item_year", fact_key),
        ]
    )


def rounding_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the totals of exports rounded to whole units with the exact totals."""
    ledger = Ledger(spark, data_dir)
    ledger.condense_totals("industry_code", "state_code")
    sums_df = facts.item_year_sums(ledger.detail, ledger.items)
    item_years_df = facts.with_entity(sums_df, ledger.entities)
    return explorer.compute_rounding_drift(
        {
            "entity_year": ledger.entity_year_sums,
            "item_year": item_years_df,
            "cube": explorer.aggregate_cube_cells(item_years_df),
        }
    )


def reconcile_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bulletin's monthly index levels with the region's annual index."""
    documents_df = read_table(spark, data_dir, "series_documents")
    annual_df = regional_series.get_regional_annual_values(documents_df)
    return regional_series.reconcile_bulletins(
        parse_bulletin_levels(documents_df), annual_df
    )


def find_missing_periods(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find the ledger years for which a region has no complete price or GDP series.

    If ``strict``, raise unless every series covers exactly the ledger years.
    """
    documents_df = read_table(spark, data_dir, "series_documents")
    annual_df = regional_series.get_regional_annual_values(documents_df)
    missing_df = regional_series.missing_years(documents_df, annual_df)
    if strict:
        out_of_range_df = annual_df.where(
            ~F.col("series_year").isin(*LEDGER_YEARS)
        ).select(missing_df.columns)
        require_empty(missing_df, "Series lack ledger years")
        require_empty(out_of_range_df, "Series have years that the ledgers lack")
    return missing_df


def reconcile_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly budget amounts with annual totals, and child lines with their parent."""
    return budget.reconcile_budget(read_table(spark, data_dir, "budget_cells"))
