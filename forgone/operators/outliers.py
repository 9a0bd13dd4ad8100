"""Robust outlier detection for group-years.

Amounts are heavy-tailed, so all scores use a log scale and median-based estimates of centre and
spread. Windows partitioned by group are safe here, since each group has only one row per year.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.medians import exact_medians
from forgone.functions.codes import extract_group_id
from forgone.functions.money import money_sum
from forgone.functions.picks import median_of_sorted, max_by_with_tiebreak
from forgone.session import checkpoint, checkpoint_and_measure

# Scales a median absolute deviation to the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826
MIN_HISTORY_YEARS = 4
MIN_PEERS = 20

PEER_KEYS = ("section_code", "tax_year")
"""There are 22 sections, so a table with one row per peer group can always be broadcast."""


def sum_by_group_year(amounts: DataFrame) -> DataFrame:
    """Return the exact total amount per company group and year."""
    grouped = amounts.groupBy(extract_group_id().alias("group_id"), "tax_year")
    return grouped.agg(money_sum().alias("amount"))


def sum_by_group_year_with_section(entity_years: DataFrame) -> DataFrame:
    """Aggregate like :func:`sum_by_group_year`, adding the section of the year's largest member."""
    return entity_years.groupBy("group_id", "tax_year").agg(
        max_by_with_tiebreak("section_code", "amount", "entity_id").alias(
            "section_code"
        ),
        money_sum().alias("amount"),
    )


def _robust_z(has_enough_values: str) -> str:
    return f"IF({has_enough_values}, try_divide(ln(amount) - centre, {MAD_TO_SIGMA}D * mad), NULL)"


def with_history_score(
    group_years: DataFrame, min_years: int = MIN_HISTORY_YEARS
) -> DataFrame:
    """Add ``n_years`` and ``z_history``, a robust z-score against the group's positive amounts."""
    log_amounts = "sort_array(collect_list(ln(amount)) OVER (PARTITION BY group_id))"
    return (
        group_years.withColumn("logs", F.expr(log_amounts))
        .withColumn("centre", median_of_sorted("logs"))
        .withColumn(
            "distances", F.expr("sort_array(transform(logs, x -> abs(x - centre)))")
        )
        .withColumn("mad", median_of_sorted("distances"))
        .selectExpr(
            *group_years.columns,
            "nullif(size(logs), 0) AS n_years",
            f"{_robust_z(f'size(logs) >= {min_years}')} AS z_history",
        )
    )


def with_peer_score(group_years: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Add ``n_peers`` and ``z_peer``, a robust z-score against groups in the same section and year.

    ``group_years`` is read several times, so it should be materialized or checkpointed.
    """
    keys = list(PEER_KEYS)
    n_rows = group_years.count()
    log_amounts = group_years.where("amount > 0").selectExpr(
        *keys, "ln(amount) AS value"
    )
    medians = checkpoint(exact_medians(log_amounts, keys, "value", n_rows))
    centres = F.broadcast(medians.withColumnRenamed("median", "centre"))
    mads = exact_medians(
        log_amounts.join(centres, keys), keys, "abs(value - centre)", n_rows
    )
    return (
        group_years.join(centres, keys, "left")
        .join(F.broadcast(mads.selectExpr(*keys, "median AS mad")), keys, "left")
        .selectExpr(
            *group_years.columns,
            "coalesce(n, 0) AS n_peers",
            f"{_robust_z(f'n >= {min_peers}')} AS z_peer",
        )
    )


def score_group_years(entity_years: DataFrame) -> DataFrame:
    """Return every group-year with its section, history score and peer score."""
    return with_peer_score(
        checkpoint(with_history_score(sum_by_group_year_with_section(entity_years)))
    )


def flag_outliers(scored: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Return the group-years where either absolute z-score is at least ``threshold``."""
    by_history, by_peers = (
        F.abs(score) >= threshold for score in ("z_history", "z_peer")
    )
    reason = (
        F.when(by_history & by_peers, "both")
        .when(by_history, "history")
        .otherwise("peer")
    )
    return (
        scored.where(by_history | by_peers)
        .withColumn("reason", reason)
        .join(groups.select("group_id", "group_name"), "group_id")
        .selectExpr(
            "group_id",
            "tax_year",
            "group_name",
            "section_code",
            "amount",
            "z_history",
            "z_peer",
            "reason",
        )
    )


def median_polish(
    group_years: DataFrame,
    n_iterations: int = 5,
    min_years: int = MIN_HISTORY_YEARS,
    outlier_ratio: float = 10,
) -> DataFrame:
    """Compare each positive group-year amount with the value fitted from group and year effects.

    Applies Tukey's median polish to log amounts. Each group's few years are collected into one row,
    so its median needs no shuffle. Only the year effects are carried over between iterations.
    """
    if n_iterations < 1:
        raise ValueError("Median polish needs at least one sweep")
    histories, n_cells = checkpoint_and_measure(
        group_years.where("amount > 0")
        .groupBy("group_id")
        .agg(
            F.expr(
                "collect_list(struct(tax_year, amount, ln(amount) AS log_amount)) AS cells"
            )
        )
        .where(f"size(cells) >= {min_years}"),
        F.expr("coalesce(sum(size(cells)), 0)"),
    )
    year_effects: dict[int, float] = {}
    for _ in range(n_iterations):
        adjusted = f"transform(cells, c -> c.log_amount - {_year_effect_expr('c.tax_year', year_effects)})"
        cells = (
            histories.withColumn("levelled", F.expr(f"sort_array({adjusted})"))
            .select("group_id", median_of_sorted("levelled").alias("size"), "cells")
            .selectExpr("group_id", "size", "inline(cells)")
            .withColumn("excess", F.expr("log_amount - size"))
        )
        medians = exact_medians(cells, ["tax_year"], "excess", n_cells).collect()
        year_effects = {row["tax_year"]: row["median"] for row in medians}
    return cells.withColumn(
        "ratio", F.expr(f"exp(excess - {_year_effect_expr('tax_year', year_effects)})")
    ).selectExpr(
        "group_id",
        "tax_year",
        "amount",
        "amount / ratio AS expected_amount",
        "ratio",
        f"round(ratio, 6) NOT BETWEEN {1 / outlier_ratio}D AND {outlier_ratio}D AS is_outlier",
    )


def _year_effect_expr(year_col: str, year_effects: dict[int, float]) -> str:
    entries = ", ".join(
        f"{year}, {effect!r}D" for year, effect in sorted(year_effects.items())
    )
    return f"map({entries})[{year_col}]" if year_effects else "0D"
