"""Validate the treasury's spending workbook and compare waivers with it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.functions.money import TOTAL_TYPE, money_sum, percent, ratio

# Workbook row numbers: total spending, then the six social programmes used in report comparisons.
SPENDING_ROWS = (63, 64, 72, 79, 85, 141, 175)

_MILLIONS_TYPE = "DECIMAL(30,8)"
_OUTLINE_NUMBER_PATTERN = r"\A *([0-9]++(?:\.[0-9]++)*+)\.?(?: |\z)"


def reconcile_budget(cells: DataFrame) -> DataFrame:
    """Reconcile each annual cell with the sum of its months and the sum of its direct child lines.

    Blank cells count as zero.
    """
    annual = cells.where("sheet_name = 'annual'").selectExpr(
        "row_no",
        "column_head",
        f"nullif(regexp_extract(line_label, r'{_OUTLINE_NUMBER_PATTERN}', 1), '') AS outline",
        f"CAST(coalesce(millions, 0) AS {_MILLIONS_TYPE}) AS annual_millions",
    )
    # A month rolls up to every header that is a hyphen-delimited prefix of its own header.
    prefixes_sql = """transform(
        slice(pieces, 2, size(pieces)), (piece, i) -> array_join(slice(pieces, 1, i + 1), '-'))"""
    month_sums = (
        cells.where("sheet_name = 'monthly'")
        .withColumn("pieces", F.split("column_head", "-"))
        .selectExpr("row_no", f"explode({prefixes_sql}) AS column_head", "millions")
        .groupBy("row_no", "column_head")
        .agg(F.expr("count(*) AS month_count"), F.expr("sum(millions) AS month_sum"))
    )
    parent_outline_sql = (
        r"nullif(regexp_extract(outline, r'\A(.*)\.', 1), '') AS outline"
    )
    child_sums = annual.groupBy("column_head", F.expr(parent_outline_sql)).agg(
        F.expr("count(*) AS child_count"), F.expr("sum(annual_millions) AS child_sum")
    )
    return (
        annual.join(month_sums, ["row_no", "column_head"], "left")
        .join(child_sums, ["column_head", "outline"], "left")
        .selectExpr(
            *annual.columns,
            "int(coalesce(month_count, 0)) AS n_months",
            f"CAST(coalesce(month_sum, 0) AS {_MILLIONS_TYPE}) AS months_millions",
            "int(coalesce(child_count, 0)) AS n_children",
            f"CAST(coalesce(child_sum, 0) AS {_MILLIONS_TYPE}) AS children_millions",
            "n_months = 12 AND months_millions = annual_millions AS months_ok",
            "child_sum = annual_millions AS children_ok",
        )
    )


def compare_to_budget(
    amounts: DataFrame,
    cells: DataFrame,
    year: int,
    row_numbers: Sequence[int] = SPENDING_ROWS,
) -> DataFrame:
    """Compute the ratio of a year's nominal waivers to each selected spending line of that year."""
    waiver_total = amounts.where(F.col("tax_year") == year).agg(money_sum())
    is_selected = (F.col("column_head") == str(year)) & F.col("row_no").isin(
        list(row_numbers)
    )
    return (
        cells.where(F.expr("sheet_name = 'annual'") & is_selected)
        .selectExpr(
            "row_no",
            "trim(line_label) AS line_label",
            f"CAST(millions * 1000000 AS {TOTAL_TYPE}) AS spending",
        )
        .withColumn("waiver_amount", waiver_total.scalar())
        .withColumn("ratio", ratio("waiver_amount", "spending"))
        .withColumn("pct", percent("waiver_amount", "spending"))
    )
