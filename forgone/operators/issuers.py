"""Compare recipients' waivers with the earnings of listed companies.

Missing earnings figures stay null instead of defaulting to zero, and their rows are retained.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.matching import with_first_matching_rule
from forgone.distributed.ranking import top_rows, with_global_row_number
from forgone.functions.money import (
    TOTAL_TYPE,
    money_sum,
    extract_number_after,
    percent,
    ratio,
)
from forgone.functions.text import fold
from forgone.operators.prices import filter_to_years_with_factors, compute_real_totals
from forgone.session import checkpoint

# Fixed exchange rates, in BRL per unit of each currency.
EXCHANGE_RATES = {
    "BRL": 1.0,
    "EUR": 5.32,
    "JPY": 0.034,
    "KRW": 0.00375,
    "SEK": 0.47,
    "USD": 4.85,
}

MAX_VALUE_TO_REVENUE = 4
"""Market cap to revenue ratio above which a BRL statement is treated as mislabelled USD."""

DISPLAY_TOLERANCE = 50_000_000
"""Rounding tolerance for EBITDA figures, which are displayed to the nearest 0.1 billion."""

FACTOR_TOLERANCE = 1e-12
PROVENANCE_COLUMNS = ("issuer_name", "period_end", "used_currency", "rate")


def select_statement(cells: DataFrame, year: int) -> DataFrame:
    """Select each ticker's EBITDA and revenue for ``year``.

    Falls back to the prior year, then to the statement's first column.
    """
    sort_fields = f"""CASE year(period_end) WHEN {year} THEN 0 WHEN {year - 1} THEN 1 ELSE 2 END
        AS preference, column_no"""

    def get_metric_value(metric: str) -> Column:
        preferred_cell = f"min(struct({sort_fields}, metric_no, cell_value))"
        return F.expr(
            f"({preferred_cell} FILTER (WHERE metric = '{metric}')).cell_value"
        )

    return (
        cells.groupBy("ticker")
        .agg(
            F.expr(f"min(struct({sort_fields}, period_end)) AS chosen"),
            get_metric_value("EBITDA").alias("plain"),
            get_metric_value("Normalized EBITDA").alias("normalized"),
            get_metric_value("Total Revenue").alias("revenue"),
        )
        .selectExpr(
            "ticker",
            "chosen.period_end",
            "array('target', 'prior', 'first')[chosen.preference] AS choice",
            "coalesce(plain, normalized) AS ebitda",
            """CASE WHEN plain IS NOT NULL THEN 'EBITDA'
                    WHEN normalized IS NOT NULL THEN 'Normalized EBITDA' END AS ebitda_metric""",
            "revenue",
        )
    )


def convert_currency(
    metadata: DataFrame,
    statements: DataFrame,
    rates: Mapping[str, float] = EXCHANGE_RATES,
) -> DataFrame:
    """Convert each ticker's EBITDA to BRL, after correcting mislabelled statement currencies."""
    is_mislabelled_usd = f"""stated_currency = 'BRL' AND revenue > 0
        AND market_cap > {MAX_VALUE_TO_REVENUE} * revenue"""
    rate_map = F.map_from_arrays(
        F.lit(list(rates)), F.lit([float(r) for r in rates.values()])
    )
    return (
        metadata.join(statements, "ticker", "left")
        .selectExpr(
            *metadata.columns,
            "period_end",
            "ebitda",
            f"IF({is_mislabelled_usd}, 'USD', stated_currency) AS used_currency",
        )
        .withColumn("rate", F.try_element_at(rate_map, "used_currency"))
        .withColumn("ebitda_brl", F.expr("ebitda * rate"))
    )


def _parse_displayed_ebitda() -> Column:
    return extract_number_after("ebitda_shown", "EBITDA ", scale=10**9)


def reconcile_earnings(links: DataFrame, earnings: DataFrame) -> DataFrame:
    """Reconcile each published EBITDA against the value recomputed from the archived statement."""
    status = f"""CASE
        WHEN ticker IS NULL THEN 'no_ticker'
        WHEN ebitda_brl IS NULL THEN 'no_statement'
        WHEN shown_brl IS NULL THEN 'not_shown'
        WHEN abs(round(shown_brl) - round(ebitda_brl)) <= {DISPLAY_TOLERANCE} THEN 'match'
        ELSE 'differs'
    END"""
    return (
        links.withColumn("shown_brl", _parse_displayed_ebitda())
        .join(earnings, "ticker", "left")
        .selectExpr(
            "link_no",
            "ticker",
            "shown_brl",
            "ebitda_brl AS recomputed_brl",
            "period_end",
            f"{status} AS status",
            "stated_currency",
            "used_currency",
            "rate",
        )
    )


def with_issuer_link(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add the first issuer link whose pattern occurs in each row's ``legal_name``.

    Input rows must be distinct. Matching ignores case and accents. Unmatched names are kept, with
    ``is_excluded`` set to false.
    """
    matched = with_first_matching_rule(
        df, fold("legal_name"), links, fold("name_text"), "link_no"
    )
    return matched.selectExpr(
        *df.columns,
        "rule.link_no",
        "rule.ticker",
        "rule.link_kind",
        "coalesce(rule.is_excluded, false) AS is_excluded",
        "n_matches",
        "rule.scope_note",
        "rule.ebitda_shown",
    )


def get_top_names(
    totals: DataFrame, factors: DataFrame, links: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` non-excluded legal names by real amount, with their issuer links.

    ``line_no`` is the rank within the result, while ``fiscal_rank`` is the rank among all names.
    """
    named = filter_to_years_with_factors(
        totals.where("legal_name IS NOT NULL"), factors
    )
    name_sums = compute_real_totals(named, factors, ["legal_name"]).drop(
        "nominal_amount"
    )
    ranked = with_global_row_number(
        name_sums, [F.desc("real_amount"), "legal_name"], "fiscal_rank"
    )
    eligible = with_issuer_link(ranked, links).where("NOT is_excluded")
    return checkpoint(top_rows(eligible, ["fiscal_rank"], limit, "line_no"))


def with_entity_counts(
    top_names: DataFrame, totals: DataFrame, factors: DataFrame
) -> DataFrame:
    """Add the number of distinct establishments that used each name from :func:`get_top_names`."""
    return (
        filter_to_years_with_factors(totals, factors)
        .join(F.broadcast(top_names), "legal_name")
        .groupBy("line_no", "fiscal_rank", "legal_name", "real_amount")
        .agg(F.expr("count(DISTINCT entity_id) AS n_entities"))
        .selectExpr("line_no", "fiscal_rank", "legal_name", "n_entities", "real_amount")
    )


def compare_to_earnings(
    top_names: DataFrame,
    totals: DataFrame,
    factors: DataFrame,
    earnings: DataFrame,
    year: int,
) -> DataFrame:
    """Compute one year's waivers per name as a percentage of the linked company's EBITDA.

    ``top_names`` is the output of :func:`get_top_names`. The published EBITDA is used if available,
    and the archived statement otherwise. EBITDA isn't adjusted for inflation, so ``pct_real``
    overstates the ratio and ``pct_nominal`` doesn't.
    """
    name_sums = (
        totals.where(F.col("tax_year") == year)
        .join(F.broadcast(top_names), "legal_name", "semi")
        .groupBy("legal_name")
        .agg(money_sum().alias("amount"))
    )
    statements = earnings.drop("ebitda").join(F.broadcast(top_names), "ticker", "semi")
    joined = (
        top_names.join(F.broadcast(name_sums), "legal_name", "left")
        .join(F.broadcast(statements), "ticker", "left")
        .withColumns(
            {
                "factor": factors.where(F.col("tax_year") == year)
                .select("factor")
                .scalar(),
                "nominal_amount": F.expr(f"CAST(coalesce(amount, 0) AS {TOTAL_TYPE})"),
                "ebitda": F.nvl2(
                    "ebitda_shown", _parse_displayed_ebitda(), "ebitda_brl"
                ),
            }
        )
        .withColumn("real_amount", F.expr("nominal_amount * factor"))
    )
    origin = "IF(ebitda IS NULL, NULL, IF(ebitda_shown IS NULL, 'supplement', 'shown'))"
    scope = """CASE WHEN ebitda IS NOT NULL THEN coalesce(scope_note, link_kind)
                    WHEN ticker IS NULL THEN 'no_ticker'
                    ELSE 'no_statement' END"""
    return joined.select(
        "line_no",
        "fiscal_rank",
        "legal_name",
        "ticker",
        F.expr(f"nominal_amount AS nominal_{year}"),
        F.expr(f"real_amount AS real_{year}"),
        "ebitda",
        F.expr(f"{origin} AS origin"),
        _percent_of_earnings("real_amount", "ebitda").alias("pct_real"),
        _percent_of_earnings("nominal_amount", "ebitda").alias("pct_nominal"),
        F.expr(f"{scope} AS scope"),
        *PROVENANCE_COLUMNS,
    )


def _percent_of_earnings(amount_col: str, ebitda_col: str) -> Column:
    return percent(amount_col, f"IF({ebitda_col} > 0, {ebitda_col}, NULL)")


def check_comparison(comparison: DataFrame, year: int) -> DataFrame:
    """Check that names are unique and the inflation factor is constant. Returns one summary row."""
    return (
        comparison.withColumn("factor", ratio(f"real_{year}", f"nominal_{year}"))
        .selectExpr(
            "count(*) AS n_rows",
            "count(ebitda) AS n_with_denominator",
            "count(DISTINCT legal_name) = count(*) AS names_are_distinct",
            "min(factor) AS factor",
            f"coalesce(max(factor) - min(factor), 0D) < {FACTOR_TOLERANCE} AS factor_is_constant",
        )
        .withColumn("ok", F.expr("names_are_distinct AND factor_is_constant"))
    )


def sum_waivers_by_ticker(
    totals: DataFrame, links: DataFrame, earnings: DataFrame, year: int
) -> DataFrame:
    """Sum one year's waivers over the names linked to each ticker and compare with its EBITDA."""
    sums = (
        totals.where((F.col("tax_year") == year) & F.expr("legal_name IS NOT NULL"))
        .groupBy("legal_name", "entity_id")
        .agg(money_sum().alias("amount"))
    )
    return (
        with_issuer_link(sums, links)
        .where("ticker IS NOT NULL AND NOT is_excluded")
        .groupBy("ticker")
        .agg(
            F.expr("count(DISTINCT legal_name) AS n_names"),
            F.expr("count(DISTINCT entity_id) AS n_entities"),
            money_sum().alias("amount"),
            money_sum(where="link_kind = 'proxy'").alias("proxy_amount"),
        )
        .join(earnings.select("ticker", "ebitda_brl"), "ticker", "left")
        .withColumn("pct_ebitda", _percent_of_earnings("amount", "ebitda_brl"))
    )
