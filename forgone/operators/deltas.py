"""Incremental updates that apply changes for a subset of recipients to the full tables."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.distributed.ranking import with_global_row_number
from forgone.distributed.skew import hint_no_broadcast
from forgone.functions.money import money_sum
from forgone.operators import marts
from forgone.operators.dimensions import with_section
from forgone.operators.shaping import union_all
from forgone.session import checkpoint
from forgone.sources.layouts import KeyRanges

GROUP_YEAR_KEY = ["group_id", "tax_year"]


def in_years(years: Collection[int]) -> Column:
    """Return a predicate that matches rows whose ``tax_year`` is in ``years``."""
    return F.col("tax_year").isin(sorted(years))


def years_of(rows: DataFrame) -> set[int]:
    """Collect the distinct tax years. Years have four digits, so the result size is bounded."""
    return {year for (year,) in rows.select("tax_year").distinct().collect()}


def filter_by_keys(rows: DataFrame, keys: Lookup) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``."""
    join_cols = keys.rows.columns
    return (
        keys.near(rows, join_cols)
        .join(keys.side, join_cols, "semi")
        .select(rows.columns)
    )


def seek(keys: Lookup, *tables: DataFrame) -> list[DataFrame]:
    """Apply :func:`filter_by_keys` to stored tables sorted by the single column of ``keys``.

    A key-range predicate enables data skipping: the fewer the keys, the fewer pages are read.
    """
    in_key_ranges = KeyRanges.covering(keys.rows, *keys.rows.columns).condition()
    return [filter_by_keys(table.where(in_key_ranges), keys) for table in tables]


def compute_table_digests(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Compute a checksum of each table's contents that is independent of row order."""
    row_hash = "CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28))"
    hashes = union_all(
        df.selectExpr(f"{row_hash} AS {name}") for name, df in tables.items()
    )
    digests = hashes.selectExpr(
        *(f"string(nvl(sum({name}), 0)) AS {name}" for name in tables)
    )
    return digests.first().asDict()


def apply_aggregate_delta(
    totals: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Update an aggregate by subtracting ``before`` and adding ``after``, both for whole groups.

    The measures are ``amount`` and one exact count of groups, establishments or records. The count
    may not be additive across years or labels, but it is across disjoint sets of groups. A row is
    dropped when its count reaches zero, and kept if only its amount nets to zero.
    """
    (count_col,) = {"n_groups", "n_entities", "n_records"}.intersection(totals.columns)
    retractions = before.withColumns(
        {name: -F.col(name) for name in ("amount", count_col)}
    )
    return (
        union_all([totals, retractions, after])
        .groupBy(totals.drop("amount", count_col).columns)
        .agg(money_sum().alias("amount"), F.sum(count_col).alias(count_col))
        .where(F.col(count_col) != 0)
        .select(totals.columns)
    )


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two tables."""
    signed = before.selectExpr("*", "-1 AS sign").unionByName(
        after.selectExpr("*", "1 AS sign")
    )
    net_counts = signed.groupBy(before.columns).agg(F.sum("sign").alias("balance"))
    return net_counts.where("balance <> 0").drop("balance")


def replace_rows(target: DataFrame, keys: Lookup, updates: DataFrame) -> DataFrame:
    """Replace all rows of ``target`` that match ``keys`` with ``updates``."""
    return (
        keys.others(target, keys.rows.columns)
        .unionByName(updates)
        .select(target.columns)
    )


def replace_years(
    target: DataFrame, years: Collection[int], updates: DataFrame
) -> DataFrame:
    """Replace the rows of ``target`` in ``years`` with the rows of ``updates`` in those years."""
    return target.where(~in_years(years)).unionByName(updates.where(in_years(years)))


def get_next_surrogate_key(dimension: DataFrame, key_col: str) -> int:
    """Return the highest surrogate key plus one, or 0 if the dimension is empty."""
    return dimension.selectExpr(f"nvl(max({key_col}) + 1, 0)").first()[0]


def with_stable_keys(
    rows: DataFrame,
    existing: DataFrame,
    natural_key: Sequence[str],
    key_col: str,
    next_key: int,
) -> DataFrame:
    """Assign surrogate keys, reusing those in ``existing`` and numbering new rows from ``next_key``.

    This keeps stored facts valid. Deleted rows leave gaps. The natural key join is null-safe.
    """
    key_map = existing.select(
        F.struct(*natural_key).alias("natural_key"), F.col(key_col).alias("known_key")
    )
    joined = checkpoint(
        rows.join(
            hint_no_broadcast(key_map),
            F.struct(*natural_key) == F.col("natural_key"),
            "left",
        )
    )
    matched_rows = joined.where("known_key IS NOT NULL").withColumn(
        key_col, F.col("known_key")
    )
    order_by = list(map(F.asc_nulls_last, natural_key))
    new_rows = with_global_row_number(
        joined.where("known_key IS NULL"), order_by, key_col, next_key
    )
    return matched_rows.unionByName(new_rows).select(key_col, *rows.columns)


def detect_entity_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flag changes to each establishment between two versions of the dimension.

    ``came_or_went`` flags inserts and deletes; ``changed_section`` and ``changed_state``, updates.
    """
    snapshots = (
        with_section(df).selectExpr(
            "entity_key",
            "entity_id",
            "group_id",
            f"struct(section_code, state_code) AS {name}",
        )
        for name, df in (("was", before), ("now", after))
    )
    return (
        next(snapshots)
        .join(next(snapshots), ["entity_key", "entity_id", "group_id"], "full")
        .selectExpr(
            "* EXCEPT (was, now)",
            "was IS NULL OR now IS NULL AS came_or_went",
            "NOT (came_or_went OR was.section_code <=> now.section_code) AS changed_section",
            "NOT (came_or_went OR was.state_code <=> now.state_code) AS changed_state",
        )
    )


def update_year_mart(
    mart: DataFrame,
    unchanged: DataFrame,
    before: DataFrame,
    after: DataFrame,
    annual: DataFrame,
) -> DataFrame:
    """Update the year ``mart`` from changed groups' ``before`` and ``after`` entity-year sums.

    ``unchanged`` holds the group mart's rows for all other groups. These rows have no
    establishment counts, so their counts are derived from the stored ``mart``.
    """
    retractions = before.selectExpr("tax_year", "-1L AS n_entities")
    unchanged_counts = (
        union_all([mart, retractions])
        .groupBy("tax_year")
        .agg(F.sum("n_entities").alias("n_others"))
    )
    unchanged_amounts = unchanged.selectExpr(
        *GROUP_YEAR_KEY, "amount", "0L AS n_entities"
    )
    return (
        marts.summarize_years(
            unchanged_amounts.unionByName(marts.aggregate_group_years(after)), annual
        )
        .join(F.broadcast(unchanged_counts), "tax_year", "left")
        .withColumn("n_entities", F.expr("n_entities + nvl(n_others, 0)"))
        .drop("n_others")
    )


def compute_group_year_changes(
    mart: DataFrame,
    entity_years: DataFrame,
    groups: Lookup,
    years: Collection[int],
    label_maps: DataFrame,
) -> DataFrame:
    """Compute the upserts and deletes for the group mart after ``groups`` changed in ``years``.

    Ranks, shares and peer scores are recomputed for all groups, but only in those years. Changes
    and history scores are recomputed for all years, but only for those groups. Deleted group-years
    have a null amount, and unchanged ones are omitted. To detect unchanged rows, each row carries
    its stored cross-group metrics through the ranking, which avoids a join back to the mart.
    """
    histories = marts.build_group_histories(filter_by_keys(entity_years, groups))
    columns = histories.columns
    history_metrics = F.struct(*histories.drop(*GROUP_YEAR_KEY).columns)
    cross_group_metrics = F.struct(*mart.drop(*columns).columns)
    stored = mart.select(*columns, cross_group_metrics.alias("standing"))
    previous = filter_by_keys(stored, groups).select(
        *GROUP_YEAR_KEY, history_metrics.alias("history"), "standing"
    )
    joined = checkpoint(
        histories.join(hint_no_broadcast(previous), GROUP_YEAR_KEY, "full")
    )
    current = joined.where("amount IS NOT NULL")
    metrics_if_unchanged = F.when(
        history_metrics.eqNullSafe(F.col("history")), F.col("standing")
    )
    ranking_input = replace_rows(
        stored, groups, current.select(*columns, metrics_if_unchanged.alias("standing"))
    )
    ranked = marts.with_cross_group_metrics(
        ranking_input.where(in_years(years)), label_maps, "standing"
    )
    other_year_rows = current.where(~in_years(years) & F.isnotnull("standing"))
    return union_all(
        [
            ranked.where(~cross_group_metrics.eqNullSafe(F.col("standing"))).drop(
                "standing"
            ),
            other_year_rows.select(*columns, "standing.*"),
            joined.where("amount IS NULL").select(GROUP_YEAR_KEY),
        ]
    )
