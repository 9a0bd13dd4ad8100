"""National price index and GDP series, and inflation adjustment to a common base period.

Tables with one row per calendar year are broadcast, since the number of years bounds their size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH, LEDGER_YEARS
from forgone.functions.money import TOTAL_TYPE, money_sum, percent, deterministic_sum
from forgone.functions.text import parse_number_if_matches
from forgone.operators.shaping import union_all
from forgone.sources.series import UNSIGNED_NUMBER

SERIES = ("prices", "gdp")


def annual_value() -> Column:
    """Aggregate one series and year to its annual value, or null if the year is incomplete.

    Prices average twelve monthly index levels. GDP sums four quarters reported in millions.
    """
    return F.expr("""CASE
            WHEN series_name = 'prices' AND count(obs_value) = 12 THEN round(avg(obs_value), 6)
            WHEN series_name = 'gdp' AND count(obs_value) = 4 THEN round(sum(obs_value) * 1e6)
        END AS annual_value""")


def get_valid_observations(macro_series: DataFrame) -> DataFrame:
    """Return the observations that have a numeric value and a valid month or quarter."""
    return (
        macro_series.where(
            r"""series_name = 'prices' AND period_code RLIKE r'\A[0-9]{4}(0[1-9]|1[0-2])\z'
            OR series_name = 'gdp' AND period_code RLIKE r'\A[0-9]{4}0[1-4]\z'"""
        )
        .withColumn("obs_value", parse_number_if_matches("value_text", UNSIGNED_NUMBER))
        .where("obs_value IS NOT NULL")
        .selectExpr(
            "series_name",
            "period_code",
            "try_cast(left(period_code, 4) AS INT) AS series_year",
            "try_cast(right(period_code, 2) AS INT) AS period_no",
            "obs_value",
        )
    )


def annualize(
    macro_series: DataFrame, expected_years: range = LEDGER_YEARS
) -> DataFrame:
    """Aggregate both series by year, flagging expected years without a value as ``is_missing``."""
    expected = macro_series.sparkSession.range(
        expected_years.start, expected_years.stop, numPartitions=1
    ).selectExpr(
        f"explode(array{SERIES}) AS series_name",
        "int(id) AS series_year",
        "true AS is_expected",
    )
    return (
        union_all([get_valid_observations(macro_series), expected])
        .groupBy("series_name", "series_year")
        .agg(
            F.expr("int(count(obs_value)) AS n_periods"),
            annual_value(),
            F.expr("count(is_expected) > 0 AS is_expected"),
        )
        .selectExpr(
            "* EXCEPT (is_expected)",
            "is_expected AND annual_value IS NULL AS is_missing",
        )
    )


def with_macro(df: DataFrame, annual: DataFrame) -> DataFrame:
    """Add ``price_index`` and ``gdp`` for each row's year, or null where unavailable."""
    by_year = annual.groupBy(F.expr("series_year AS tax_year")).agg(
        F.expr(
            "max(annual_value) FILTER (WHERE series_name = 'prices') AS price_index"
        ),
        F.expr("max(annual_value) FILTER (WHERE series_name = 'gdp') AS gdp"),
    )
    return df.join(F.broadcast(by_year), "tax_year", "left")


def compute_deflation_factors(
    macro_series: DataFrame, coverage: DataFrame, as_of: str = AS_OF_MONTH
) -> DataFrame:
    """Compute each covered year's deflation factor. The base is the latest month up to ``as_of``.

    A partial year's origin index is the mean of its covered months, not the annual mean, because
    its amounts reflect those months' prices. The factor is null if a covered month has no index.
    """
    monthly_prices = get_valid_observations(macro_series).where(
        "series_name = 'prices'"
    )
    declared_coverage = coverage.selectExpr(
        "'prices' AS series_name",
        "int(tax_year) AS series_year",
        "first_month",
        "last_month",
    )
    is_base_candidate = (F.expr("period_code") <= as_of) & F.expr("obs_value > 0")
    yearly_prices = (
        union_all([monthly_prices, declared_coverage])
        .groupBy("series_name", "series_year")
        .agg(
            annual_value(),
            F.expr("max(first_month) AS first_month"),
            F.expr("max(last_month) AS last_month"),
            F.expr("sort_array(collect_list((period_no, obs_value))) AS months"),
            F.max(F.when(is_base_candidate, F.expr("(period_code, obs_value)"))).alias(
                "latest"
            ),
        )
        .selectExpr(
            "*",
            "max(latest) OVER () AS base",
            "filter(months, m -> m.period_no >= first_month AND m.period_no <= last_month) AS span",
        )
    )
    origin_index_expr = """CASE
        WHEN NOT is_partial THEN annual_value
        WHEN size(span) = 1L + last_month - first_month
        THEN try_divide(aggregate(span, 0D, (total, m) -> total + m.obs_value), size(span))
    END"""
    return yearly_prices.where("first_month IS NOT NULL").selectExpr(
        "series_year AS tax_year",
        "first_month",
        "last_month",
        "first_month <> 1 OR last_month <> 12 AS is_partial",
        "base.period_code AS base_period",
        "base.obs_value AS base_index",
        f"{origin_index_expr} AS origin_index",
        "try_divide(base_index, origin_index) AS factor",
        "try_divide(base_index, annual_value) AS rebase_ratio",
    )


def as_full_years(coverage: DataFrame) -> DataFrame:
    """Return the coverage under the legacy rule, which treats every year as twelve months."""
    return coverage.selectExpr("tax_year", "1 AS first_month", "12 AS last_month")


def with_real_amount(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Add the year's factor columns and ``real_amount``, null for a year without a factor."""
    joined = df.join(F.broadcast(factors), "tax_year", "left")
    return joined.withColumn("real_amount", F.expr("nominal_amount * factor"))


def with_measures(
    totals: DataFrame, factors: DataFrame, annual: DataFrame
) -> DataFrame:
    """Replace a yearly ``amount`` with ``nominal_amount``, ``real_amount`` and ``pct_gdp``."""
    amount_index = totals.columns.index("amount")
    nominal = totals.withColumnRenamed("amount", "nominal_amount")
    return with_macro(with_real_amount(nominal, factors), annual).select(
        *totals.columns[:amount_index],
        "nominal_amount",
        "real_amount",
        percent("nominal_amount", "gdp").alias("pct_gdp"),
        *totals.columns[amount_index + 1 :],
    )


def with_rebased_amount(
    df: DataFrame, factors: DataFrame, year: int | None
) -> DataFrame:
    """Add ``rebased_amount``: ``real_amount`` at the average prices of ``year``, if one is given.

    The column is null if that year isn't covered or its price index is incomplete.
    """
    if year is None:
        return df
    rebase_ratio = (
        factors.where(F.col("tax_year") == year).agg(F.max("rebase_ratio")).scalar()
    )
    return df.withColumn(
        "rebased_amount", F.try_divide(F.col("real_amount"), rebase_ratio)
    )


def deflate(
    amounts: DataFrame, factors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum the exact ``nominal_amount`` per year and ``by`` columns, and add ``real_amount``."""
    yearly = amounts.groupBy(*by, "tax_year").agg(money_sum().alias("nominal_amount"))
    return with_real_amount(yearly, factors)


def compute_real_totals(
    amounts: DataFrame, factors: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute nominal and real totals over all years, deflating each year before summing."""
    return (
        deflate(amounts, factors, by)
        .groupBy(*by)
        .agg(
            money_sum("nominal_amount").alias("nominal_amount"),
            deterministic_sum("real_amount").alias("real_amount"),
        )
    )


def filter_to_years_with_factors(df: DataFrame, factors: DataFrame) -> DataFrame:
    """Keep only the rows whose year has a deflation factor."""
    return df.join(F.broadcast(factors.where("factor IS NOT NULL")), "tax_year", "semi")


def annual_real_series(amounts: DataFrame, factors: DataFrame) -> DataFrame:
    """Return nominal and real totals per year. Partial years are flagged, never extrapolated."""
    return deflate(amounts, factors).selectExpr(
        "tax_year",
        "nominal_amount",
        "first_month",
        "last_month",
        "is_partial",
        "origin_index",
        "factor",
        "real_amount",
        f"CAST(sum(nominal_amount) OVER () AS {TOTAL_TYPE}) AS total_nominal",
        "coalesce(sum(real_amount) OVER (), 0D) AS total_real",
        "base_period",
        "base_index",
    )


def compare_factor_revisions(
    amounts: DataFrame, before: DataFrame, revised: DataFrame, after: DataFrame
) -> DataFrame:
    """Break down the change in yearly real totals between editions of the deflation factors.

    ``revised`` differs from ``before`` in its coverage, ``after`` from ``revised`` in its base.
    """
    yearly = amounts.groupBy("tax_year").agg(money_sum().alias("nominal_amount"))
    editions = {"before": before, "revised": revised, "after": after}
    for name, factors in editions.items():
        edition_factors = factors.selectExpr("tax_year", f"factor AS factor_{name}")
        yearly = yearly.join(F.broadcast(edition_factors), "tax_year", "left")
    return yearly.selectExpr(
        "tax_year",
        "nominal_amount",
        *(f"nominal_amount * factor_{name} AS real_{name}" for name in editions),
        "real_revised - real_before AS coverage_effect",
        "real_after - real_revised AS base_effect",
        "real_after - real_before AS difference",
    )


def unpriced_years(amounts: DataFrame, factors: DataFrame) -> DataFrame:
    """Return the ledger years excluded from real totals, with the nominal amount and reason."""
    reason = """CASE WHEN first_month IS NULL THEN 'no_coverage'
                     WHEN base_index IS NULL THEN 'no_price_base'
                     ELSE 'missing_index_months' END"""
    unpriced = deflate(amounts, factors).where("factor IS NULL")
    return unpriced.selectExpr("tax_year", "nominal_amount", f"{reason} AS reason")


def flag_stale_factors(
    editions: Mapping[str, DataFrame], current: DataFrame, years: DataFrame
) -> DataFrame:
    """Flag stored factors that no longer match ``current``, per edition and ledger year.

    ``years`` has one row per ``tax_year``. Any flag blocks publication of the whole edition.
    """

    def select_factor_inputs(factors: DataFrame, prefix: str) -> DataFrame:
        return factors.selectExpr(
            "tax_year",
            f"struct(first_month, last_month) AS {prefix}_coverage",
            f"struct(base_period, base_index) AS {prefix}_base",
            f"origin_index AS {prefix}_origin",
        )

    stored_inputs = union_all(
        select_factor_inputs(factors, "stored").withColumn("edition", F.lit(name))
        for name, factors in editions.items()
    )
    is_blocked = (
        "bool_or(stale_coverage OR stale_base OR no_origin) OVER (PARTITION BY edition)"
    )
    return (
        years.select(F.explode(F.lit(list(editions))).alias("edition"), "tax_year")
        .join(F.broadcast(stored_inputs), ["edition", "tax_year"], "left")
        .join(F.broadcast(select_factor_inputs(current, "current")), "tax_year", "left")
        .selectExpr(
            "edition",
            "tax_year",
            "coalesce(stored_coverage <> current_coverage, false) AS stale_coverage",
            "coalesce(stored_base <> current_base, false) AS stale_base",
            "coalesce(stored_origin, 0D) = 0 OR current_coverage IS NULL AS no_origin",
        )
        .selectExpr("*", f"NOT {is_blocked} AS can_publish")
    )
