"""Dashboard filter cube, built from yearly aggregates without scanning recipient-level data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.functions.money import money_sum, percent, deterministic_sum
from forgone.operators.facts import sum_by_year
from forgone.operators.labels import with_theme
from forgone.operators.prices import deflate, with_macro

FILTER_SOURCES = {
    "section_code": "section_code",
    "state_code": "state_code",
    "kind_short": "kind_short",
    "theme": "mechanism",
}
"""Maps each filter to its source column in the item amounts."""

ALL_YEARS = "all"
FULL_YEARS = "default"
"""Multi-year periods. ``FULL_YEARS`` excludes partially covered years."""


def build_filter_cube(
    amounts: DataFrame, label_maps: DataFrame, factors: DataFrame, annual: DataFrame
) -> DataFrame:
    """Aggregate amounts for every period and non-empty filter combination. Null means no filter."""
    cells = sum_by_year(_with_filter_columns(amounts, label_maps), *FILTER_SOURCES)
    for name in FILTER_SOURCES:
        cells = cells.withColumn(name, F.explode(F.array(name, F.lit(None))))
    return _aggregate_by_period(cells, factors, annual)


def compute_cube_cell(
    amounts: DataFrame,
    label_maps: DataFrame,
    factors: DataFrame,
    annual: DataFrame,
    period: str,
    filters: Mapping[str, str],
) -> DataFrame:
    """Compute one :func:`build_filter_cube` row. Unused filters need no column in ``amounts``."""
    if period not in (ALL_YEARS, FULL_YEARS):
        amounts = amounts.where(F.col("tax_year") == int(period))
    cells = _with_filter_columns(amounts, label_maps)
    for name, value in filters.items():
        cells = cells.where(F.col(name) == value)
    filter_literals = {
        name: F.lit(filters.get(name)).cast("string") for name in FILTER_SOURCES
    }
    return _aggregate_by_period(
        cells.withColumns(filter_literals), factors, annual
    ).where(F.col("period") == period)


def _with_filter_columns(amounts: DataFrame, label_maps: DataFrame) -> DataFrame:
    sums = sum_by_year(
        amounts, *(c for c in FILTER_SOURCES.values() if c in amounts.columns)
    )
    enriched = with_theme(sums, label_maps) if "mechanism" in sums.columns else sums
    return enriched.fillna("")


def _aggregate_by_period(
    cells: DataFrame, factors: DataFrame, annual: DataFrame
) -> DataFrame:
    periods_sql = (
        f"array(string(tax_year), '{ALL_YEARS}', IF(is_partial, NULL, '{FULL_YEARS}'))"
    )
    return (
        with_macro(deflate(cells, factors, list(FILTER_SOURCES)), annual)
        .withColumn("period", F.expr(f"explode(array_compact({periods_sql}))"))
        .groupBy("period", *FILTER_SOURCES)
        .agg(
            money_sum("nominal_amount").alias("nominal_amount"),
            deterministic_sum("real_amount").alias("real_amount"),
            F.expr("max(IF(period = string(tax_year), gdp, NULL)) AS gdp"),
        )
        .withColumn("pct_gdp", percent("nominal_amount", "gdp"))
        .drop("gdp")
    )
