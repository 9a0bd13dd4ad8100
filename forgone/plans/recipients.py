"""Recipient analysis: rankings, concentration, turnover and record linkage between groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgone.defaults import AS_OF_MONTH, FULL_YEARS
from forgone.operators import concentration, linkage, marts, outliers, prices
from forgone.plans.ledger import Ledger
from forgone.plans.warehouse import open_layers


def top_groups_nominal(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    first_year: int = FULL_YEARS[0],
    last_year: int = FULL_YEARS[-1],
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the top company groups by nominal amount, excluding the partial year by default."""
    ledger = open_layers(spark, data_dir, warehouse_dir)
    amounts = ledger.group_money.where(
        f"tax_year BETWEEN {first_year:d} AND {last_year:d}"
    )
    return concentration.top_groups_nominal(amounts, ledger.groups, count)


def group_real_totals(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Return inflation-adjusted lifetime totals per group, with invalid ids in one extra row."""
    ledger = Ledger(spark, data_dir, as_of)
    return concentration.compute_group_real_totals(ledger.totals, ledger.factors)


def top_groups_real(
    spark: SparkSession, data_dir: str, count: int = 20, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Return the top company groups by inflation-adjusted total."""
    ledger = Ledger(spark, data_dir, as_of)
    ledger.condense_totals("legal_name")
    return concentration.get_top_groups_by_real_total(
        ledger.totals, ledger.entities, ledger.factors, count
    )


def concentration_bands(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF_MONTH,
    excluded: Sequence[str] = (),
    price_year: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return totals for the top 0.1%, 1%, 5% and 10% of groups, with and without the largest one.

    If ``excluded`` is given, the second scenario excludes those groups instead.
    """
    ledger = open_layers(spark, data_dir, warehouse_dir, as_of)
    totals = concentration.compute_group_real_totals(ledger.totals, ledger.factors)
    ranked = concentration.rank_real_totals(totals)
    bands = concentration.compute_concentration_bands(ranked, excluded=excluded)
    return prices.with_rebased_amount(bands, ledger.factors, price_year)


def mechanism_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration and top group for each legal mechanism and year."""
    ledger = Ledger(spark, data_dir)
    ledger.keep_entities("legal_name", "total_amount")
    amounts = ledger.item_amounts("mechanism")
    return concentration.compute_yearly_concentration(
        amounts, ledger.group_names, "mechanism"
    )


def section_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concentration and top group for each official industry section and year."""
    ledger = Ledger(spark, data_dir)
    ledger.keep_entities("legal_name", "industry_code", "total_amount")
    amounts = ledger.entity_years
    return concentration.compute_yearly_concentration(
        amounts, ledger.group_names, "section_code"
    )


def yearly_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year change by new, returning, continuing and departed groups."""
    return marts.decompose_yearly_change(
        outliers.sum_by_group_year(Ledger(spark, data_dir).totals)
    )


def link_groups_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company groups into connected components linked by shared legal names."""
    return linkage.cluster_groups_by_name(Ledger(spark, data_dir).totals)


def similar_legal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of company groups whose names are within an edit distance of two."""
    return linkage.find_similar_names(Ledger(spark, data_dir).group_names)
