"""Column expressions for exact monetary amounts and derived ratios.

Amounts are decimals so that sums don't depend on partitioning. They are cast to double only
for ratios, logarithms and price adjustment.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgone.functions.text import BLANKS, NO_BREAK_SPACE

AMOUNT_TYPE = "DECIMAL(20,2)"
TOTAL_TYPE = "DECIMAL(30,2)"

_AMOUNT_PATTERN = rf"\A[{BLANKS}]*+-?[0-9]{{1,15}}+(?:[.,][0-9]++)?+[{BLANKS}]*+\z"


def is_amount(column: str) -> Column:
    """Check for a valid amount: up to 15 integer digits and at most one decimal comma or point."""
    return F.expr(f"{column} RLIKE r'{_AMOUNT_PATTERN}'")


def cast_amount(column: str) -> Column:
    """Cast a string that passed :func:`is_amount` to decimal, truncating toward zero to cents."""
    number = f"replace(replace({column}, ',', '.'), '{NO_BREAK_SPACE}')"
    # Truncate first because the cast would round. Most amounts have two decimals and skip this.
    truncated = f"substring({number}, 1, instr({number} || '.', '.') + 2)"
    return F.expr(
        f"try_cast(IF(substring({column}, -3, 1) = ',', {number}, {truncated}) AS {AMOUNT_TYPE})"
    )


def parse_amount(column: str) -> Column:
    """Parse a string such as ``-61,35`` to exact cents, or null if invalid (e.g. ``1.234,56``)."""
    return F.when(is_amount(column), cast_amount(column))


def money_sum(column: str = "amount", where: str | None = None) -> Column:
    """Aggregate: return the exact sum over rows matching ``where``, or 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return F.expr(f"CAST(coalesce(sum({column}){filter_clause}, 0) AS {TOTAL_TYPE})")


def deterministic_sum(column: str) -> Column:
    """Aggregate: sum doubles so that the result is independent of row order.

    Rankings depend on this: a retried task must send each row to the same partition as before,
    and identical histories must tie.
    """
    return F.expr(f"double(sum(CAST({column} AS DECIMAL(38,14))))")


def round_to_whole_units(column: str) -> Column:
    """Round an amount to an integer using half-even rounding."""
    return F.expr(f"bigint(bround({column}, 0))")


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null when the denominator is zero or null."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def percent(numerator: str, denominator: str) -> Column:
    """Return :func:`ratio` as a percentage."""
    return ratio(f"100 * double({numerator})", denominator)


def extract_number_after(column: str, label: str, scale: int) -> Column:
    """Extract the first unsigned number directly after ``label`` and multiply it by ``scale``."""
    number = F.regexp_extract(column, re.escape(label) + r"([0-9]+(?:\.[0-9]+)?)", 1)
    return (number.try_cast("decimal(38,18)") * scale).cast("double")
