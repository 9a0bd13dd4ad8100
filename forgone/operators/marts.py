"""Data marts: yearly aggregates for reporting and analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.defaults import LEDGER_YEARS
from forgone.distributed.ranking import with_global_row_number
from forgone.functions.codes import extract_group_id
from forgone.functions.money import TOTAL_TYPE, money_sum, percent, ratio
from forgone.operators.concentration import compute_concentration
from forgone.operators.labels import with_section_name
from forgone.operators.outliers import (
    PEER_KEYS,
    sum_by_group_year_with_section,
    with_history_score,
    with_peer_score,
)
from forgone.operators.prices import with_macro

_GROUP_HISTORY_WINDOW = "OVER (PARTITION BY group_id ORDER BY tax_year)"
_YEARS_PER_ROW = 16


def aggregate_amounts_and_group_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Return the exact total amount and exact distinct count of company groups by ``keys``.

    ``keys`` must include ``tax_year``. Amounts are aggregated separately from groups, and each
    group's years are packed into a bitmask, so the shuffle has one narrow row per group and
    combination of the other keys.
    """
    non_year_keys = [key for key in keys if key != "tax_year"]
    bit_index = f"IF(is_money, 0, pmod(tax_year, {_YEARS_PER_ROW}))"
    return (
        df.selectExpr(
            *keys, "group_id", "amount", "explode(array(true, false)) AS is_money"
        )
        .withColumn("group_id", F.expr("IF(is_money, NULL, group_id)"))
        .groupBy(
            *non_year_keys, "group_id", F.expr(f"tax_year - {bit_index} AS first_year")
        )
        .agg(
            F.expr("sum(amount) FILTER (WHERE is_money) AS amount"),
            F.expr(f"bit_or(shiftleft(1, {bit_index})) AS years"),
        )
        .withColumn("place", F.expr(f"explode(sequence(0, {_YEARS_PER_ROW - 1}))"))
        .where("bit_get(years, place) = 1")
        .withColumn("tax_year", F.expr("first_year + place"))
        .groupBy(*keys)
        .agg(
            money_sum(where="group_id IS NULL").alias("amount"),
            F.expr("count(group_id) AS n_groups"),
        )
    )


def mart_year(entity_year_sums: DataFrame, annual_macro: DataFrame) -> DataFrame:
    """Compute each year's total, its share of GDP and its concentration among company groups."""
    return summarize_years(aggregate_group_years(entity_year_sums), annual_macro)


def aggregate_group_years(entity_year_sums: DataFrame) -> DataFrame:
    """Sum amounts and count establishments by company group and year."""
    return entity_year_sums.groupBy(
        "tax_year", extract_group_id().alias("group_id")
    ).agg(money_sum().alias("amount"), F.expr("count(*) AS n_entities"))


def summarize_years(group_sums: DataFrame, annual_macro: DataFrame) -> DataFrame:
    """Build :func:`mart_year` from the output of :func:`aggregate_group_years`."""
    year_stats = compute_concentration(
        group_sums,
        ["tax_year"],
        {"share_top_ten": 10, "share_top_hundred": 100},
        F.expr("sum(n_entities) AS n_entities"),
    )
    return (
        with_macro(year_stats, annual_macro)
        .withColumn("pct_gdp", percent("amount", "gdp"))
        .selectExpr(
            "tax_year",
            "amount",
            "n_entities",
            "n_groups",
            "price_index",
            "gdp",
            "pct_gdp",
            "hhi",
            "share_top_ten",
            "share_top_hundred",
        )
    )


def mart_section_year(entity_years: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Sum amounts and count groups by official section and year."""
    sums = aggregate_amounts_and_group_counts(entity_years, "section_code", "tax_year")
    return with_section_name(sums, label_maps).selectExpr(
        "section_code", "tax_year", "section_name", "amount", "n_groups"
    )


def mart_state_year(entity_years: DataFrame) -> DataFrame:
    """Sum amounts and count groups by state and year. Missing states are reported separately."""
    return aggregate_amounts_and_group_counts(entity_years, "state_code", "tax_year")


def mart_item_year(item_facts: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Sum amounts and count establishments by item and year.

    ``item_facts`` must have one row per establishment, year and item.
    """
    return (
        item_facts.groupBy("item_key", "tax_year")
        .agg(money_sum().alias("amount"), F.expr("count(*) AS n_entities"))
        .join(dim_item, "item_key")
        .selectExpr(
            "item_key",
            "tax_year",
            "kind_short",
            "benefit",
            "tax",
            "mechanism",
            "legal_basis",
            "amount",
            "n_entities",
        )
    )


def mart_mechanism_year(item_amounts: DataFrame) -> DataFrame:
    """Sum amounts and count groups by legal mechanism and year."""
    return aggregate_amounts_and_group_counts(item_amounts, "mechanism", "tax_year")


def mart_section_mechanism(item_amounts: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Sum amounts and count groups by official section, legal mechanism and year."""
    sums = aggregate_amounts_and_group_counts(
        item_amounts, "section_code", "mechanism", "tax_year"
    )
    return with_section_name(sums, label_maps).selectExpr(
        "section_code", "mechanism", "tax_year", "section_name", "amount", "n_groups"
    )


def with_change(group_years: DataFrame, start_year: int = LEDGER_YEARS[0]) -> DataFrame:
    """Add the change since the group's previous observed year, regardless of any gap.

    A group's first year sets ``is_debut`` only if it is after ``start_year``, since there is no
    data before ``start_year``.
    """
    return (
        group_years.withColumn(
            "prev_amount", F.expr(f"lag(amount) {_GROUP_HISTORY_WINDOW}")
        )
        .withColumn("delta", F.expr(f"CAST(amount - prev_amount AS {TOTAL_TYPE})"))
        .withColumns(
            {
                "pct_change": ratio("delta", "IF(prev_amount > 0, prev_amount, NULL)"),
                "is_debut": F.expr(f"prev_amount IS NULL AND tax_year > {start_year}"),
            }
        )
    )


def mart_group_year(entity_years: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Compute each group's yearly amount with its rank, shares, change and outlier scores."""
    return with_cross_group_metrics(build_group_histories(entity_years), label_maps)


def build_group_histories(entity_years: DataFrame) -> DataFrame:
    """Compute the :func:`mart_group_year` columns that don't depend on other groups."""
    return with_history_score(with_change(sum_by_group_year_with_section(entity_years)))


def with_cross_group_metrics(
    histories: DataFrame, label_maps: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the remaining :func:`mart_group_year` columns, which don't depend on other years.

    ``extra_cols`` are passed through as the last columns of the output.
    """
    ranked = with_global_row_number(
        histories, ["tax_year", F.desc("amount"), "group_id"], "position"
    )
    section_stats = (
        ranked.groupBy(*PEER_KEYS)
        .agg(
            money_sum().alias("section_total"),
            F.expr("min(position) AS first_position"),
        )
        .selectExpr(
            *PEER_KEYS,
            "section_total",
            "sum(section_total) OVER (PARTITION BY tax_year) AS year_total",
            "min(first_position) OVER (PARTITION BY tax_year) AS year_start",
        )
    )
    scored = with_peer_score(ranked).join(F.broadcast(section_stats), list(PEER_KEYS))
    shares = {
        "share_year": ratio("amount", "year_total"),
        "share_section_year": ratio("amount", "section_total"),
    }
    return with_section_name(scored.withColumns(shares), label_maps).selectExpr(
        "group_id",
        "tax_year",
        "amount",
        "section_code",
        "section_name",
        "position - year_start + 1 AS rank_year",
        *shares,
        "prev_amount",
        "delta",
        "pct_change",
        "is_debut",
        "n_years",
        "z_history",
        "z_peer",
        *extra_cols,
    )


def decompose_yearly_change(group_years: DataFrame) -> DataFrame:
    """Break down the year-over-year change by new, continuing, returning and departed groups."""
    movements = f"""array(
        struct(
            tax_year,
            CASE WHEN previous IS NULL THEN 'debut'
                 WHEN previous.tax_year = tax_year - 1 THEN 'continuing'
                 ELSE 'returning' END AS movement,
            amount,
            IF(previous.tax_year = tax_year - 1, previous.amount, NULL) AS prior_amount),
        struct(
            tax_year + 1 AS tax_year,
            IF(next_year = tax_year + 1, NULL, 'departed') AS movement,
            CAST(NULL AS {TOTAL_TYPE}) AS amount,
            amount AS prior_amount))"""
    return (
        group_years.selectExpr(
            "*",
            f"lag(struct(tax_year, amount)) {_GROUP_HISTORY_WINDOW} AS previous",
            f"lead(tax_year) {_GROUP_HISTORY_WINDOW} AS next_year",
        )
        .selectExpr(f"inline({movements})")
        .where("movement IS NOT NULL")
        .groupBy("tax_year", "movement")
        .agg(
            F.expr("count(*) AS n_groups"),
            money_sum().alias("amount"),
            money_sum("prior_amount").alias("prior_amount"),
        )
        .selectExpr(
            "*",
            f"CAST(amount - prior_amount AS {TOTAL_TYPE}) AS delta",
            "collect_set(IF(movement = 'departed', NULL, tax_year)) OVER () AS ledger_years",
        )
        .where(
            "array_contains(ledger_years, tax_year) AND tax_year > array_min(ledger_years)"
        )
        .drop("ledger_years")
    )


def compute_restatement_impact(merged: DataFrame) -> DataFrame:
    """Compare each group's yearly amount and rank before and after restatements were merged."""
    group_years = merged.groupBy(extract_group_id().alias("group_id"), "tax_year").agg(
        F.expr(f"CAST(sum(prior_amount) AS {TOTAL_TYPE}) AS amount_before"),
        money_sum().alias("amount_after"),
        F.expr("count_if(outcome IN ('updated', 'inserted')) AS n_changed"),
    )
    suffixes = ("before", "after")
    for suffix in suffixes:
        order_by = ["tax_year", F.desc_nulls_last(f"amount_{suffix}"), "group_id"]
        group_years = with_global_row_number(
            group_years, order_by, f"position_{suffix}"
        )
    year_stats = group_years.groupBy("tax_year").agg(
        F.expr("min(position_after) - 1 AS n_earlier"),
        *(money_sum(f"amount_{suffix}").alias(f"year_{suffix}") for suffix in suffixes),
    )
    return group_years.join(F.broadcast(year_stats), "tax_year").selectExpr(
        "group_id",
        "tax_year",
        "amount_before",
        "amount_after",
        f"CAST(amount_after - nvl(amount_before, 0) AS {TOTAL_TYPE}) AS delta",
        "n_changed",
        "IF(amount_before IS NULL, NULL, position_before - n_earlier) AS rank_before",
        "position_after - n_earlier AS rank_after",
        "rank_before - rank_after AS rank_gain",
        "year_before",
        "year_after",
    )
