"""Reshape aggregates for reports: subtotals, shares, ranks and filling in missing years.

These helpers expect one row per label or year, never recipient-level or record-level data.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.functions.money import money_sum, ratio


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(single_row_dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))


def share_of(value: str, partition_by: str | None = None) -> Column:
    """Return a label's share of the total ``value``, overall or per ``partition_by``."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return ratio(value, f"sum({value}) OVER ({partition_clause})")


def explode_breakdowns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Explode each row into one row per ``breakdown``, with the corresponding ``label``."""
    pairs = ", ".join(
        f"'{breakdown}', string({label})" for breakdown, label in labels.items()
    )
    return df.selectExpr("*", f"stack({len(labels)}, {pairs}) AS (breakdown, label)")


def rank_in_breakdown(value: str) -> Column:
    """Rank labels in each breakdown by descending ``value``, breaking ties by ascending label."""
    return F.expr(
        f"row_number() OVER (PARTITION BY breakdown ORDER BY {value} DESC, label)"
    )


def roll_up_by_year(amounts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute exact yearly totals for every node of a hierarchy. Level columns must be non-null.

    ``depth`` is 0 for the grand total. Levels below a node's depth are set to ''.
    """
    leaves = amounts.groupBy("tax_year", *levels).agg(money_sum().alias("amount"))
    nodes = leaves.rollup("tax_year", *levels).agg(money_sum().alias("amount"))
    return nodes.where("tax_year IS NOT NULL").selectExpr(
        " + ".join(f"int({level} IS NOT NULL)" for level in levels) + " AS depth",
        *(f"coalesce({level}, '') AS {level}" for level in levels),
        "tax_year",
        "amount",
    )


def cross_join_years(df: DataFrame, years: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct ``tax_year`` values in ``years``."""
    with_years = df.withColumn(
        "tax_year", years.agg(F.collect_set("tax_year")).scalar()
    )
    return with_years.withColumn("tax_year", F.explode("tax_year"))
