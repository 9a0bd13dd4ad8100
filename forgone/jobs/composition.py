"""Export the catalogue of legal provisions and compare their cost with public spending."""

from pyspark.sql import DataFrame, SparkSession

from forgone.defaults import REPORT_YEAR
from forgone.operators import budget, checks, composition, labels, prices
from forgone.operators.shaping import union_all
from forgone.plans.ledger import Ledger
from forgone.sources.store import Release, Store

_MEASURES = ("nominal_amount", "real_amount")


def write_composition_and_cost(
    ledger: Ledger, release: Release, year: int = REPORT_YEAR
) -> None:
    """Write each item's yearly series, the budget comparison for ``year`` and quality checks."""
    ledger.keep("dim_item", "years", "factors")
    dim_item = ledger.dim_item
    years = ledger.years
    factors = ledger.factors
    label_maps = ledger.label_maps
    budget_cells = ledger.table("budget_cells")
    themes = labels.get_label_map(label_maps, "mechanism_theme").toDF(
        "mechanism", "theme"
    )
    release.write_all(
        {
            "item_series": lambda: composition.item_year_series(
                ledger.item_amounts("item_key"), dim_item, label_maps, years, factors
            ),
            "budget_checks.json": budget.reconcile_budget(budget_cells).where(
                f"column_head = '{year}'"
            ),
            "budget_comparison.json": budget.compare_to_budget(
                years, budget_cells, year
            ),
            "themes.json": themes,
            "unthemed_mechanisms.json": labels.unthemed_mechanisms(
                dim_item, label_maps
            ),
            "factors.json": factors,
        }
    )
    series = release.read("item_series")
    annual_totals = prices.deflate(years, factors)
    release.write_all(
        {
            "items.json": composition.nest_item_series(series),
            "sum_checks.json": union_all(
                checks.reconcile_totals(
                    {"item": series},
                    annual_totals,
                    measure,
                    checks.ITEM_TOLERANCE,
                    by=["tax_year"],
                )
                for measure in _MEASURES
            ),
        }
    )
    budget_checks = release.read("budget_checks.json")
    failures = {
        "items_add_up": release.read("sum_checks.json").where("NOT ok"),
        "mechanisms_have_themes": release.read("unthemed_mechanisms.json"),
        "budget_months_add_up": budget_checks.where("NOT months_ok"),
        "budget_lines_add_up": budget_checks.where("NOT children_ok"),
    }
    release.write("check_outcomes.json", checks.summarize_checks(failures))


def export_composition_and_cost(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export each legal provision's theme and yearly series, plus the budget comparison."""
    with Store(spark, out_dir).publish() as release:
        write_composition_and_cost(Ledger(spark, data_dir), release, year)
    return release.read("item_series")
