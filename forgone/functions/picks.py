"""Column expressions that select a single value with deterministic tie-breaking."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_by_with_tiebreak(
    value: str, order_by: str, tiebreaker: str, skip_nulls: bool = False
) -> Column:
    """Aggregate: return ``value`` from the row with the largest ``order_by``.

    Ties are broken by the lowest ``tiebreaker``.
    """
    filter_clause = f" FILTER (WHERE {value} IS NOT NULL)" if skip_nulls else ""
    return F.expr(
        f"(min(struct(-{order_by}, {tiebreaker}, {value} AS picked)){filter_clause}).picked"
    )


def median_of_sorted(sorted_array: str) -> Column:
    """Return the median of a pre-sorted array, or null if the array is empty."""
    lower = f"get({sorted_array}, int((size({sorted_array}) - 1) DIV 2))"
    upper = f"get({sorted_array}, int(size({sorted_array}) DIV 2))"
    return F.expr(f"({lower} + {upper}) / 2")
