"""Top-recipient rankings and concentration metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.ranking import (
    top_rows,
    top_rows_per_key,
    with_global_row_number,
)
from forgone.distributed.skew import hint_no_broadcast
from forgone.functions.codes import INVALID_GROUP, is_valid_id, extract_valid_group_id
from forgone.functions.money import money_sum, percent, ratio
from forgone.functions.picks import max_by_with_tiebreak
from forgone.operators.prices import (
    deflate,
    filter_to_years_with_factors,
    compute_real_totals,
)
from forgone.session import checkpoint

BANDS_PER_MILLE = (1, 10, 50, 100)

_IS_VALID_GROUP = f"group_id <> '{INVALID_GROUP}'"


def compute_concentration(
    group_sums: DataFrame,
    group_cols: Sequence[str],
    top_shares: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute the total, group count, largest group and HHI per ``group_cols`` key.

    ``top_shares`` maps additional column names to N; each holds the share of the top N groups.
    ``group_sums`` must have one row per company group and key. Negative sums are included.
    """
    totals = group_sums.groupBy(*group_cols).agg(
        money_sum().alias("amount"),
        F.expr("count(*) AS n_groups"),
        F.expr("sum(pow(amount, 2)) AS sum_of_squares"),
        *aggregates,
    )
    order_by = [F.desc("amount"), "group_id"]
    top_group_totals = (
        top_rows_per_key(
            group_sums, group_cols, order_by, max(top_shares.values()), "place"
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("min_by(group_id, place) AS lead_group_id"),
            *(
                money_sum(where=f"place <= {n}").alias(name)
                for name, n in top_shares.items()
            ),
        )
    )
    measures = {
        "hhi": ratio("10000 * sum_of_squares", "pow(amount, 2)"),
        **{name: ratio(name, "amount") for name in top_shares},
    }
    return (
        totals.join(top_group_totals, list(group_cols))
        .withColumns(measures)
        .drop("sum_of_squares")
    )


def compute_yearly_concentration(
    amounts: DataFrame, groups: DataFrame, label_col: str
) -> DataFrame:
    """Compute concentration metrics and the largest group per ``label_col`` value and year."""
    group_cols = [label_col, "tax_year"]
    group_sums = amounts.groupBy(*group_cols, "group_id").agg(
        money_sum().alias("amount")
    )
    group_names = groups.selectExpr(
        "group_id AS lead_group_id", "group_name AS lead_name"
    )
    return (
        compute_concentration(
            group_sums, group_cols, {"share_top_ten": 10, "lead_share": 1}
        )
        .join(group_names, "lead_group_id")
        .selectExpr(
            *group_cols,
            "amount",
            "n_groups",
            "hhi",
            "share_top_ten",
            "lead_group_id",
            "lead_name",
            "lead_share",
        )
    )


def _filter_to_top_groups(top_groups: DataFrame, df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``top_groups``. Spark pushes this filter below any aggregation."""
    return df.join(F.broadcast(top_groups.select("group_id")), "group_id", "semi")


def top_groups_nominal(amounts: DataFrame, groups: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` groups by total nominal amount."""
    group_sums = amounts.groupBy("group_id").agg(money_sum().alias("amount"))
    top_groups = checkpoint(
        top_rows(group_sums, [F.desc("amount"), "group_id"], top_n, "rank_no")
        .withColumn("total", group_sums.agg(money_sum()).scalar())
        .withColumn("share", ratio("amount", "total"))
    )
    return (
        _filter_to_top_groups(top_groups, groups)
        .join(F.broadcast(top_groups), "group_id")
        .selectExpr(
            "rank_no", "group_id", "group_name", "n_entities", "amount", "share"
        )
    )


def _prepare_group_amounts(amounts: DataFrame, factors: DataFrame) -> DataFrame:
    return filter_to_years_with_factors(amounts, factors).withColumn(
        "group_id", extract_valid_group_id()
    )


def _count_group_members(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("group_id").agg(
        F.expr("count(DISTINCT entity_id) AS n_entities")
    )


def compute_group_real_totals(amounts: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute lifetime totals per valid company group, with all invalid ids in one extra row."""
    group_amounts = _prepare_group_amounts(amounts, factors)
    return (
        compute_real_totals(group_amounts, factors, ["group_id"])
        .join(
            hint_no_broadcast(_count_group_members(group_amounts)), "group_id", "left"
        )
        .selectExpr("group_id", "n_entities", "nominal_amount", "real_amount")
    )


def get_top_groups_by_real_total(
    amounts: DataFrame, entities: DataFrame, factors: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` valid groups by real total, each named after its largest member."""
    group_amounts = _prepare_group_amounts(amounts, factors)
    group_totals = compute_real_totals(group_amounts, factors, ["group_id"]).where(
        _IS_VALID_GROUP
    )
    top_groups = checkpoint(
        top_rows(group_totals, [F.desc("real_amount"), "group_id"], top_n, "rank_no")
    )
    group_names = (
        _filter_to_top_groups(top_groups, entities.where(is_valid_id()))
        .groupBy("group_id")
        .agg(
            max_by_with_tiebreak("legal_name", "total_amount", "entity_id").alias(
                "group_name"
            )
        )
    )
    return (
        group_names.join(
            _count_group_members(_filter_to_top_groups(top_groups, group_amounts)),
            "group_id",
        )
        .join(F.broadcast(top_groups), "group_id")
        .withColumn(
            "total", deflate(amounts, factors).agg(F.sum("real_amount")).scalar()
        )
        .withColumn("share", ratio("real_amount", "total"))
        .selectExpr(
            "rank_no", "group_id", "group_name", "n_entities", "real_amount", "share"
        )
    )


def rank_real_totals(group_totals: DataFrame) -> DataFrame:
    """Add rank (``place``) and ``population`` to the output of :func:`compute_group_real_totals`.

    The invalid-id row is neither ranked nor counted, but is kept so that totals include it.
    """
    flagged = group_totals.selectExpr(
        "group_id", "nominal_amount", "real_amount", f"{_IS_VALID_GROUP} AS is_group"
    )
    ranked = with_global_row_number(
        flagged, [F.desc("is_group"), F.desc("real_amount"), "group_id"], "place"
    )
    return ranked.withColumns(
        {
            "place": F.expr("IF(is_group, place, NULL)"),
            "population": ranked.selectExpr("count_if(is_group)").scalar(),
        }
    )


def _real_sum(condition: str) -> str:
    return f"coalesce(sum(real_amount) FILTER (WHERE {condition}), 0D)"


def _band_size(population: str, per_mille: int | str) -> str:
    """Build band-size SQL with integer ceiling division, since 7% of 100 exceeds 7 in doubles."""
    return f"(({population}) * {per_mille} + 999) DIV 1000"


def compute_concentration_bands(
    ranked: DataFrame,
    per_mille: Sequence[int] = BANDS_PER_MILLE,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """Compute the amount and share of each top band, with and without the ``excluded`` groups.

    Excluded groups are removed from both the population and the total. Defaults to the largest.
    """
    if not excluded:
        return _compute_scenario_bands(
            ranked, per_mille, {"all": 0, "without_largest": 1}
        )
    reranked = rank_real_totals(
        ranked.where(~(F.col("is_group") & F.col("group_id").isin(*excluded)))
    )
    bands_without_excluded = _compute_scenario_bands(
        reranked, per_mille, {"without_chosen": 0}
    )
    return _compute_scenario_bands(ranked, per_mille, {"all": 0}).union(
        bands_without_excluded
    )


def _compute_scenario_bands(
    ranked: DataFrame, per_mille: Sequence[int], rank_offsets: Mapping[str, int]
) -> DataFrame:
    """Compute bands per scenario. ``rank_offsets`` gives the number of top groups each excludes."""

    def build_band_sql(scenario: str, offset: int, band_per_mille: int) -> str:
        size = _band_size(f"population - {offset}", band_per_mille)
        return f"""struct(
            '{scenario}' AS scenario,
            {band_per_mille} AS band_per_mille,
            count_if(place > {offset}) AS n_groups,
            {_real_sum(f"place IS NULL OR place > {offset}")} AS total_real,
            {_real_sum(f"place > {offset} AND place <= {offset} + {size}")} AS real_amount)"""

    bands_sql = ", ".join(
        build_band_sql(scenario, offset, band_per_mille)
        for scenario, offset in rank_offsets.items()
        for band_per_mille in per_mille
    )
    return (
        ranked.selectExpr(f"array({bands_sql}) AS bands")
        .selectExpr("inline(bands)")
        .selectExpr(
            "* EXCEPT (real_amount)",
            f"{_band_size('n_groups', 'band_per_mille')} AS n_top",
            "real_amount",
        )
        .withColumns(
            {
                "pct_groups": percent("n_top", "n_groups"),
                "pct_amount": percent("real_amount", "total_real"),
            }
        )
    )


def compute_summary_metrics(ranked: DataFrame) -> DataFrame:
    """Return one row of totals, negative-group metrics, and shares of the top 10, 100 and 1%."""
    rank_cutoffs = {
        "pct_top_ten": 10,
        "pct_top_hundred": 100,
        "pct_top_percent": _band_size("population", 10),
    }
    is_negative = "is_group AND real_amount < 0"
    return ranked.agg(
        money_sum("nominal_amount").alias("total_nominal"),
        F.expr(f"{_real_sum('true')} AS total_real"),
        F.expr(f"{_real_sum('NOT is_group')} AS invalid_real"),
        F.expr("count(place) AS n_groups"),
        F.expr(f"count_if({is_negative}) AS n_negative"),
        F.expr(f"{_real_sum(is_negative)} AS negative_real"),
        F.expr(f"{_band_size('count(place)', 10)} AS n_top_percent"),
        *(
            percent(_real_sum(f"place <= {cutoff}"), _real_sum("true")).alias(name)
            for name, cutoff in rank_cutoffs.items()
        ),
    )
