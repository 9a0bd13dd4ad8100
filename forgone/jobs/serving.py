"""Build the warehouse once and serve the dashboard queries from it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgone.defaults import EXCLUDED_GROUPS, REPORT_YEAR
from forgone.functions.money import TOTAL_TYPE
from forgone.jobs.warehouse import build_warehouse_if_empty
from forgone.operators.prices import with_rebased_amount
from forgone.operators.shaping import union_all
from forgone.plans import anomalies, dashboard, real_terms, recipients
from forgone.plans.ledger import Ledger
from forgone.plans.warehouse import RELEASE_KIND
from forgone.session import run_concurrently
from forgone.sources.store import Store

_KEYS_BY_REQUEST = {
    recipients.top_groups_nominal: ("rank_no", "group_id"),
    dashboard.search_groups: ("search_text", "group_id"),
    dashboard.search_legal_bases: ("search_text", "legal_basis"),
    dashboard.slice_measure: ("slice_name", "tax_year"),
    real_terms.theme_breakdown: ("depth", "theme", "mechanism", "legal_basis"),
    anomalies.flag_outliers: ("group_id", "tax_year"),
    dashboard.group_detail: ("group_id", "facet", "facet_value"),
    recipients.concentration_bands: ("scenario", "band_per_mille"),
}


def serve_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    price_year: int = REPORT_YEAR,
    excluded: Sequence[str] = EXCLUDED_GROUPS,
) -> DataFrame:
    """Run the eight standard requests on the warehouse and return one long-format DataFrame.

    The warehouse in ``out_dir`` is built first if the directory is empty. Real amounts are rebased
    to ``price_year``, and the concentration bands are also computed without the ``excluded``
    groups. For other filters, run a request directly with that directory as its ``warehouse_dir``.
    """
    ledger = Ledger(spark, data_dir)
    store = Store(spark, out_dir, RELEASE_KIND)
    build_warehouse_if_empty(store, ledger, with_index=True)
    options = {recipients.concentration_bands: {"excluded": excluded}}
    requests = (
        partial(
            request,
            spark,
            data_dir,
            warehouse_dir=store.root,
            **options.get(request, {}),
        )
        for request in _KEYS_BY_REQUEST
    )
    results = zip(
        _KEYS_BY_REQUEST.items(), run_concurrently(spark, *requests), strict=True
    )
    long_df = union_all(
        _to_long_format(request.__name__, keys, df) for (request, keys), df in results
    )
    return with_rebased_amount(long_df, ledger.factors, price_year).drop("real_amount")


def _to_long_format(request_name: str, keys: Sequence[str], df: DataFrame) -> DataFrame:
    def find_column(*names: str) -> str:
        return next((name for name in names if name in df.columns), "NULL")

    padded_keys = zip("abcd", [*keys, "''", "''"], strict=False)
    return df.selectExpr(
        f"'{request_name}' AS request",
        *(f"string({key}) AS key_{suffix}" for suffix, key in padded_keys),
        f"CAST({find_column('amount', 'total_amount', 'nominal_amount')} AS {TOTAL_TYPE}) nominal_amount",
        f"double({find_column('real_amount')}) AS real_amount",
    )
