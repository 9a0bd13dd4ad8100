"""Jobs that compare waivers with company earnings and reconcile the published figures."""

from pyspark.sql import DataFrame, SparkSession

from forgone.defaults import REPORT_YEAR
from forgone.operators import issuers
from forgone.plans.comparisons import convert_currency
from forgone.plans.ledger import Ledger
from forgone.session import checkpoint, run_concurrently
from forgone.sources.store import Store
from forgone.sources.tables import read_table


def export_earnings_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
    count: int = 20,
) -> DataFrame:
    """Compare each top recipient's waivers for ``year`` with the linked company's EBITDA.

    The exported files also include each figure's issuer, period, currency and exchange rate.
    """
    ledger = Ledger(spark, data_dir)
    totals, factors = ledger.totals, ledger.factors
    top_recipients, earnings = run_concurrently(
        spark,
        lambda: issuers.get_top_names(
            totals, factors, ledger.table("issuer_links"), count
        ),
        lambda: checkpoint(convert_currency(spark, data_dir, year)),
    )
    comparison = checkpoint(
        issuers.compare_to_earnings(top_recipients, totals, factors, earnings, year)
    )
    with Store(spark, out_dir).publish() as release:
        release.write_all(
            {
                "comparison.csv": comparison,
                "comparison.json": comparison,
                "checks.json": issuers.check_comparison(comparison, year),
            }
        )
    return release.read("comparison.json").drop(*issuers.PROVENANCE_COLUMNS)


def recheck_earnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Recompute published EBITDA figures from archived statements and report which match."""
    issuer_links = read_table(spark, data_dir, "issuer_links")
    audit = issuers.reconcile_earnings(
        issuer_links, convert_currency(spark, data_dir, year)
    )
    with Store(spark, out_dir).publish() as release:
        release.write("earnings_audit.csv", audit)
    return release.read("earnings_audit.csv").drop(
        "stated_currency", "used_currency", "rate"
    )
