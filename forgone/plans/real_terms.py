"""Waivers in real (inflation-adjusted) terms: deflation factors, annual series and breakdowns.

If ``warehouse_dir`` is given, a query reads the smallest stored aggregate that can answer it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH, EARLIER_AS_OF_MONTH, REPORT_YEAR
from forgone.functions.codes import IMPORT_DUTY
from forgone.operators import composition, prices
from forgone.operators.dimensions import RULE_INPUTS
from forgone.plans.ledger import Ledger
from forgone.plans.warehouse import open_layers


def annualize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual national price and GDP figures, flagging expected years with missing values."""
    return Ledger(spark, data_dir).annual_series


def coverage_factors(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Compute deflation factors to the latest price base, using the months each ledger covers."""
    return Ledger(spark, data_dir, as_of).factors


def annual_real_series(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF_MONTH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return nominal and real annual totals, flagging partial years."""
    ledger = open_layers(spark, data_dir, warehouse_dir, as_of)
    series_df = prices.annual_real_series(ledger.totals_by(), ledger.factors)
    return series_df.drop("base_period", "base_index")


def revision_diff(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF_MONTH,
    earlier_as_of: str = EARLIER_AS_OF_MONTH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute changes in real annual totals from revising the coverage rule, then the price base."""
    ledger = open_layers(spark, data_dir, warehouse_dir, as_of)
    macro_df = ledger.table("macro_series")
    coverage_df = ledger.table("year_coverage")
    return prices.compare_factor_revisions(
        ledger.totals_by(),
        before=prices.compute_deflation_factors(
            macro_df, prices.as_full_years(coverage_df), earlier_as_of
        ),
        revised=prices.compute_deflation_factors(macro_df, coverage_df, earlier_as_of),
        after=ledger.factors,
    )


def real_composition(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF_MONTH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute real totals, shares and ranks by waiver kind and by tax."""
    ledger = open_layers(spark, data_dir, warehouse_dir, as_of)
    return composition.real_composition(
        ledger.money_by("kind_short", "tax"), ledger.factors
    )


def composition_hierarchy(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF_MONTH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Roll up real totals by waiver kind, benefit and tax, with subtotals at each level."""
    ledger = open_layers(spark, data_dir, warehouse_dir, as_of)
    amounts_df = ledger.money_by(*composition.KIND_LEVELS)
    return composition.composition_hierarchy(amounts_df, ledger.factors)


def theme_breakdown(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    kind: str = IMPORT_DUTY,
    as_of: str = AS_OF_MONTH,
    price_year: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Break down the waivers for one year and kind by policy theme, mechanism and legal basis."""
    ledger = open_layers(spark, data_dir, warehouse_dir, as_of)
    matches_year_and_kind = (F.col("tax_year") == year) & (F.col("kind_short") == kind)
    amounts_df = ledger.money_by(*RULE_INPUTS).where(matches_year_and_kind)
    rules_df = ledger.table("mechanism_rules")
    themes_df = composition.theme_breakdown(
        amounts_df, rules_df, ledger.label_maps, ledger.factors
    )
    return prices.with_rebased_amount(themes_df, ledger.factors, price_year)


def sector_year_matrix(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Return real amounts per editorial sector and year, with each sector's total and share."""
    ledger = Ledger(spark, data_dir, as_of)
    ledger.keep_entities("industry_code")
    return composition.sector_year_matrix(
        ledger.entity_year_sums, ledger.classes, ledger.factors
    )


def section_year_matrix(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF_MONTH,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Pivot real amounts to one row per official section and one column per year."""
    ledger = open_layers(spark, data_dir, warehouse_dir, as_of)
    amounts_df = ledger.totals_by("section_code")
    return composition.section_year_matrix(
        amounts_df, ledger.label_maps, ledger.factors
    )
