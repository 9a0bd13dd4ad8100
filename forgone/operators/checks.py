"""Data quality checks on derived tables. Most return an ``ok`` column instead of raising."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.errors import require_empty
from forgone.functions.codes import extract_valid_group_id
from forgone.functions.money import TOTAL_TYPE, money_sum
from forgone.operators.facts import sum_by_year
from forgone.operators.shaping import explode_breakdowns, union_all

BREAKDOWN_TOLERANCE = Decimal("0.05")
ITEM_TOLERANCE = Decimal("0.01")

_BREAKDOWNS = ("kind", "item", "sector", "section", "group")


def profile_key(
    df: DataFrame, table_name: str, key: Sequence[str], dense: bool = False
) -> DataFrame:
    """Return a one-row profile checking that ``key`` is unique and non-null.

    If ``dense`` is set, also check that its values are 0..n-1. If ``df`` has an ``n_records``
    column, each row counts as that many records.
    """
    count_sql = "sum(n_records)" if "n_records" in df.columns else "count(*)"
    has_null = " OR ".join(f"{column} IS NULL" for column in key)
    is_contiguous = "boolean(NULL)"
    if dense:
        (column,) = key
        is_contiguous = f"""count(*) = 0 OR count({column}) = sum(n_copies)
            AND min({column}) = 0 AND max({column}) = count(*) - 1"""
    return (
        df.groupBy(*key)
        .agg(F.expr(f"{count_sql} AS n_copies"))
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(n_copies), 0) AS n_rows",
            "count(*) AS n_keys",
            "count_if(n_copies > 1) AS n_repeated_keys",
            "coalesce(max(n_copies), 0) AS max_rows_per_key",
            f"coalesce(sum(n_copies) FILTER (WHERE {has_null}), 0) AS n_null_rows",
            f"{is_contiguous} AS is_contiguous",
        )
        .withColumn(
            "ok",
            F.expr(
                "n_repeated_keys = 0 AND n_null_rows = 0 AND is_contiguous IS NOT FALSE"
            ),
        )
    )


def require_dense_key(dimension: DataFrame, key: str) -> None:
    """Raise :class:`forgone.errors.DataCheckError` unless ``key`` is unique and covers 0..n-1."""
    profile = profile_key(dimension, key, [key], dense=True)
    require_empty(profile.where("NOT ok"), f"{key} isn't unique and contiguous")


def summarize_checks(failures: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named check, with its failure count and pass status."""
    return union_all(
        failed_rows.selectExpr(
            f"'{name}' AS check", "count(*) AS n_failures", "count(*) = 0 AS ok"
        )
        for name, failed_rows in failures.items()
    )


def reconcile_breakdowns(
    totals: DataFrame, classified_years: DataFrame, item_amounts: DataFrame
) -> DataFrame:
    """Reconcile each published breakdown with the totals ledger, per tax year.

    ``classified_years`` holds entity-years with an additional ``sector`` column.
    """

    def aggregate_breakdowns(df: DataFrame, **label_columns: str) -> DataFrame:
        sums = sum_by_year(df, *label_columns.values())
        return explode_breakdowns(sums, label_columns).selectExpr(
            "breakdown", "label", "tax_year", "amount"
        )

    by_group = totals.withColumn("label", extract_valid_group_id())
    breakdown_amounts = union_all(
        [
            aggregate_breakdowns(item_amounts, kind="kind_short", item="item_key"),
            aggregate_breakdowns(
                classified_years, sector="sector", section="section_code"
            ),
            by_group.selectExpr("'group' AS breakdown", "label", "tax_year", "amount"),
            totals.selectExpr("'all' AS breakdown", "tax_year", "amount"),
        ]
    )
    yearly_totals = (
        breakdown_amounts.groupBy("breakdown", "tax_year")
        .agg(F.expr("count(DISTINCT label) AS n_parts"), money_sum().alias("amount"))
        .groupBy("tax_year")
        .agg(
            F.expr(
                "map_from_entries(collect_list((breakdown, (n_parts, amount)))) AS found"
            )
        )
    )
    tolerance = f"IF(breakdown = 'item', {ITEM_TOLERANCE}, {BREAKDOWN_TOLERANCE})"
    return yearly_totals.selectExpr(
        "*", f"explode(array{_BREAKDOWNS}) AS breakdown"
    ).selectExpr(
        "breakdown",
        "tax_year",
        "coalesce(found[breakdown].n_parts, 0) AS n_parts",
        f"CAST(coalesce(found[breakdown].amount, 0) AS {TOTAL_TYPE}) AS parts_amount",
        f"CAST(coalesce(found['all'].amount, 0) AS {TOTAL_TYPE}) AS total_amount",
        f"CAST(parts_amount - total_amount AS {TOTAL_TYPE}) AS difference",
        f"abs(difference) < {tolerance} AS ok",
    )


def reconcile_totals(
    breakdowns: Mapping[str, DataFrame],
    expected: DataFrame,
    measure: str,
    tolerance: Decimal,
    by: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the sum of ``measure`` in each breakdown with ``expected``, grouped on ``by``."""
    breakdown_dfs = (
        df.select(F.lit(name).alias("breakdown"), *by, F.expr(f"{measure} AS part"))
        for name, df in breakdowns.items()
    )
    names = F.explode(F.lit(list(breakdowns))).alias("breakdown")
    return (
        union_all(
            [*breakdown_dfs, expected.select(names, *by, F.expr(f"{measure} AS whole"))]
        )
        .groupBy("breakdown", F.lit(measure).alias("measure"), *by)
        .agg(
            F.expr("coalesce(sum(part), 0) AS parts_total"),
            F.expr("coalesce(sum(whole), 0) AS expected_total"),
        )
        .selectExpr(
            "*",
            "parts_total - expected_total AS difference",
            f"abs(difference) < {tolerance} AS ok",
        )
    )


def find_mismatched_rows(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values of ``columns`` whose row counts differ between ``left`` and ``right``."""
    return (
        left.selectExpr(*columns, "1 AS surplus")
        .union(right.selectExpr(*columns, "-1 AS surplus"))
        .groupBy(*columns)
        .agg(F.expr("sum(surplus) AS surplus"))
        .where("surplus <> 0")
    )
