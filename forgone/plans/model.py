"""The dimensions, facts and marts of the star schema, built directly from the raw ledgers."""

from pyspark.sql import DataFrame, SparkSession

from forgone.operators import facts, marts
from forgone.operators.dimensions import build_entity_versions
from forgone.plans.ledger import Ledger


def dim_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry codes in use, with their division, official section and total."""
    return Ledger(spark, data_dir).industries


def dim_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per establishment with a dense key, latest attributes and lifetime total."""
    return Ledger(spark, data_dir).dim_entity


def dim_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company group, with the attributes of its largest establishment."""
    return Ledger(spark, data_dir).groups


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of kind, benefit, tax and legal basis, with its legal mechanism."""
    return Ledger(spark, data_dir).dim_item


def fact_entity_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts by establishment surrogate key and year."""
    return Ledger(spark, data_dir).fact_entity_year


def fact_item_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts at the finest grain (establishment, year, item), using surrogate keys."""
    return Ledger(spark, data_dir).fact_item_year


def entity_year_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual amounts per establishment, with its current attributes applied to all years."""
    ledger = Ledger(spark, data_dir)
    entity_years_df = facts.with_entity(ledger.entity_year_sums, ledger.dim_entity)
    return facts.entity_year_view(entity_years_df, ledger.label_maps)


def mart_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's total waived amount, share of GDP and concentration."""
    ledger = Ledger(spark, data_dir)
    return marts.mart_year(ledger.entity_year_sums, ledger.annual_series)


def mart_section_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual amounts and company group counts per official industry section."""
    ledger = Ledger(spark, data_dir)
    return marts.mart_section_year(ledger.entity_years, ledger.label_maps)


def mart_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual amounts and company group counts per state."""
    return marts.mart_state_year(Ledger(spark, data_dir).entity_years)


def mart_item_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual amounts and establishment counts per item."""
    ledger = Ledger(spark, data_dir)
    return marts.mart_item_year(ledger.item_year_sums, ledger.dim_item)


def mart_mechanism_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual amounts and company group counts per legal mechanism."""
    return marts.mart_mechanism_year(Ledger(spark, data_dir).item_amounts("mechanism"))


def mart_section_mechanism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual amounts per industry section and legal mechanism."""
    ledger = Ledger(spark, data_dir)
    amounts_df = ledger.item_amounts("mechanism", "section_code")
    return marts.mart_section_mechanism(amounts_df, ledger.label_maps)


def mart_group_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company group's annual amount with its rank, shares, change and outlier scores."""
    ledger = Ledger(spark, data_dir)
    return marts.mart_group_year(ledger.entity_years, ledger.label_maps)


def build_entity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each establishment's names, industry code and location."""
    return build_entity_versions(Ledger(spark, data_dir).totals)
