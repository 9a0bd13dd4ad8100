"""Approximate distinct counts and quantiles using small, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.functions.money import money_sum
from forgone.operators.outliers import PEER_KEYS

SKETCH_DIMENSIONS = ("year_label", "mechanism", "section_code")
ROLLED_UP = "*"
PERCENTILES = (25, 50, 75, 90, 99)

# The theta sketch keeps the 2**13 lowest hashes. It is exact up to that many groups, has about
# 1.1% relative error beyond that, and unlike HyperLogLog is independent of row order.
_LOG2_HASHES = 13
_QUANTILE_ACCURACY = 4000


def group_sketches(item_amounts: DataFrame) -> DataFrame:
    """Compute the exact total and a theta sketch of group IDs per year, mechanism and section."""
    # Spark sorts the rows by these keys, which is fastest with the highest-cardinality key first.
    return (
        item_amounts.groupBy("mechanism", "tax_year", "section_code")
        .agg(
            money_sum().alias("amount"),
            F.theta_sketch_agg("group_id", _LOG2_HASHES).alias("group_sketch"),
        )
        .selectExpr("string(tax_year) AS year_label", "* EXCEPT (tax_year)")
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Sum amounts and estimate distinct groups for every rollup of :func:`group_sketches`."""
    return (
        sketches.cube(*SKETCH_DIMENSIONS)
        .agg(
            money_sum().alias("amount"),
            F.theta_union_agg("group_sketch", _LOG2_HASHES).alias("merged"),
        )
        .selectExpr(
            "* EXCEPT (merged)", "theta_sketch_estimate(merged) AS approx_groups"
        )
        .fillna(ROLLED_UP, list(SKETCH_DIMENSIONS))
    )


def estimate_peer_quantiles(
    group_years: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the positive group amounts in each section and year.

    The sketch uses doubles, which lose cent precision on very large amounts, so a second pass
    maps each estimate back to an exact amount in the data.
    """
    positive_amounts = group_years.where("amount > 0")
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates = positive_amounts.groupBy(*PEER_KEYS).agg(
        F.expr(
            f"percentile_approx(double(amount), array({fractions}), {_QUANTILE_ACCURACY})"
        ).alias("estimates")
    )
    return (
        positive_amounts.join(F.broadcast(estimates), list(PEER_KEYS))
        .groupBy(*PEER_KEYS)
        .agg(
            F.expr("count(*) AS n_groups"),
            F.expr("max(amount) AS max_amount"),
            *(
                F.expr(
                    f"min(IF(double(amount) = estimates[{i}], amount, NULL)) AS p{percentile}"
                )
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
