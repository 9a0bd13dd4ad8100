"""Exact medians for a small number of very large groups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.session import checkpoint_and_measure

MAX_ROWS_PER_TASK = 100_000
"""Maximum number of distinct values per group to hold in a single task."""

_INITIAL_BINS_PER_UNIT = 32
_BINS_PER_RANGE = 1024


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n_rows: int,
    limit: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return the count ``n`` and exact ``median`` per key.

    Values must be doubles of small magnitude, such as logarithms.

    Spark's built-in median holds all distinct values of a group in one task. This function uses
    a histogram to locate each group's median bin, then subdivides that bin until it has at most
    ``limit`` rows and can be sorted. ``df`` is read twice for millions of rows per group and three
    times for billions, or only once if ``n_rows``, an upper bound on its row count, is within
    the limit.

    One row per key is broadcast, so keys must have bounded cardinality, such as years.
    """
    keys = list(keys)
    values = df.selectExpr(*keys, f"{value_col} AS x")
    candidates = values.selectExpr("*", "bigint(NULL) AS n", "0L AS n_below")
    bin_expr = f"floor(x * {_INITIAL_BINS_PER_UNIT})"
    max_candidates, results = n_rows, []
    while max_candidates > limit:
        ranges, max_candidates = checkpoint_and_measure(
            _find_median_ranges(candidates.selectExpr("*", f"{bin_expr} AS bin"), keys),
            F.expr("nvl(max(n_candidates), 0)"),
        )
        results.append(ranges.where("n_candidates = 0"))
        unresolved = F.broadcast(ranges.where("n_candidates > 0"))
        candidates = values.join(unresolved, keys).where("x >= low AND x <= high")
        bin_expr = f"floor({_BINS_PER_RANGE} * ((x - low) / (high - low)))"
    results.append(
        _find_median_ranges(
            candidates.repartition(*keys).selectExpr("*", "x AS bin"), keys
        )
    )
    return reduce(DataFrame.union, results).selectExpr(
        *keys, "n", "(low + high) / 2 AS median"
    )


def _find_median_ranges(binned: DataFrame, keys: list[str]) -> DataFrame:
    """Return each key's median range, ``low`` to ``high``, and the number of rows below it.

    When ``n_candidates`` is 0, the bounds are the middle values themselves. This happens when
    their bin has a single distinct value, or when the median falls exactly between two bins.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    median_bins = (
        binned.groupBy(*keys, "n", "n_below", "bin")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("min(x) AS low"),
            F.expr("max(x) AS high"),
        )
        .selectExpr(
            "* EXCEPT (n, n_below)",
            f"nvl(n, sum(size) OVER ({partition_by})) AS n",
            f"n_below + sum(size) OVER ({partition_by} ORDER BY bin) - size AS n_below",
        )
        .where("2 * n_below <= n AND n <= 2 * (n_below + size)")
        .selectExpr(
            "*",
            "2 * (n_below + size) = n AS ends_half",
            "2 * n_below = n AS starts_half",
        )
    )
    return median_bins.groupBy(*keys, "n").agg(
        F.expr("min(n_below) AS n_below"),
        F.expr("min(IF(ends_half, high, low)) AS low"),
        F.expr("max(IF(starts_half, low, high)) AS high"),
        F.expr(
            "sum(IF(low = high OR ends_half OR starts_half, 0, size)) AS n_candidates"
        ),
    )
