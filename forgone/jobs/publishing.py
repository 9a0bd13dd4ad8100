"""Pre-publication validation that blocks outputs with stale inflation factors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from forgone.defaults import AS_OF_MONTH, EARLIER_AS_OF_MONTH
from forgone.operators import prices
from forgone.plans.ledger import Ledger
from forgone.session import run_concurrently
from forgone.sources.store import Store


def publish_editions(
    editions: Mapping[str, DataFrame], ledger: Ledger, store: Store
) -> DataFrame:
    """Write each edition of the factors, validate the stored copies, and return the results.

    Only the editions that pass are copied to the ``published`` child store of ``store``.
    """
    with store.publish() as submitted:
        run_concurrently(
            ledger.spark,
            lambda: submitted.write_all(
                {f"{name}.json": df for name, df in editions.items()}
            ),
            lambda: ledger.keep("factors", "years"),
        )
        stored = {name: submitted.read(f"{name}.json") for name in editions}
        submitted.write(
            "verdicts", prices.flag_stale_factors(stored, ledger.factors, ledger.years)
        )
    results = submitted.read("verdicts")
    passed = [
        name for (name,) in results.where("can_publish").select("edition").collect()
    ]
    with store.child("published").publish() as published:
        published.write_all({f"{name}.json": stored[name] for name in passed})
    return results


def check_before_publishing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF_MONTH,
    earlier_as_of: str = EARLIER_AS_OF_MONTH,
) -> DataFrame:
    """Validate the current factors, and those of the two previous methods, for publication."""
    ledger = Ledger(spark, data_dir, as_of)
    macro = ledger.table("macro_series")
    coverage = ledger.table("year_coverage")
    editions = {
        "current": ledger.factors,
        "full_year": prices.compute_deflation_factors(
            macro, prices.as_full_years(coverage), as_of
        ),
        "old_base": prices.compute_deflation_factors(macro, coverage, earlier_as_of),
    }
    return publish_editions(editions, ledger, Store(spark, out_dir))
