"""Fact tables of the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import HotKeys, hint_no_broadcast
from forgone.functions.codes import extract_group_id
from forgone.functions.money import money_sum
from forgone.operators.dimensions import ENTITY_ATTRIBUTES, with_section
from forgone.operators.labels import with_section_name
from forgone.operators.staging import ITEM_FIELDS

ENTITY_COLUMNS = (*ENTITY_ATTRIBUTES, "section_code")
"""Establishment attributes that are denormalized onto fact rows."""


def sum_by_year(amounts: DataFrame, *keys: str) -> DataFrame:
    """Return the exact total amount grouped by ``keys`` and year."""
    return amounts.groupBy(*keys, "tax_year").agg(money_sum().alias("amount"))


def entity_year_sums(
    amounts: DataFrame, extra_keys: Sequence[str] = (), crowds: HotKeys | None = None
) -> DataFrame:
    """Return the exact total amount grouped by establishment, year and ``extra_keys``.

    Aggregating before a join on the id reduces even the most frequent recipient to a few rows.
    If hot keys are passed as ``crowds``, the result is partitioned by id, so such a join doesn't
    reshuffle it.
    """
    if crowds:
        projected = amounts.select("entity_id", "tax_year", *extra_keys, "amount")
        amounts = crowds.gather(projected, ["entity_id"], "amount")
    return amounts.groupBy("entity_id", "tax_year", *extra_keys).agg(
        money_sum().alias("amount")
    )


def aggregate_entity_years(records: DataFrame, extra_keys: Sequence[str]) -> DataFrame:
    """Aggregate like :func:`entity_year_sums`, adding a record count."""
    return records.groupBy("entity_id", "tax_year", *extra_keys).agg(
        money_sum().alias("amount"), F.expr("count(*) AS n_records")
    )


def sum_and_count_by_year(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate like :func:`sum_by_year`, adding a record count."""
    return records.groupBy(*keys, "tax_year").agg(
        money_sum().alias("amount"), F.expr("count(*) AS n_records")
    )


def with_entity(sums: DataFrame, entities: DataFrame) -> DataFrame:
    """Join each establishment's latest attributes and section onto all of its rows.

    Rows whose id is missing from ``entities`` are dropped.
    """
    return sums.join(hint_no_broadcast(with_section(entities)), "entity_id")


def with_entity_by_key(fact: DataFrame, dim_entity: DataFrame) -> DataFrame:
    """Join like :func:`with_entity`, but on the surrogate key and to a dimension of known size."""
    return fact.join(with_section(dim_entity), "entity_key")


def entity_year_view(entity_years: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Build the analyst-facing view of ``entity_years``, which must have the surrogate key."""
    return with_section_name(entity_years, label_maps).selectExpr(
        "entity_key",
        "tax_year",
        "amount",
        "entity_id",
        "group_id",
        *ENTITY_COLUMNS,
        "section_name"
    )


def fact_entity_year(sums: DataFrame, dim_entity: DataFrame) -> DataFrame:
    """Replace ``entity_id`` with the surrogate key in the output of :func:`entity_year_sums`."""
    joined = sums.join(hint_no_broadcast(dim_entity), "entity_id")
    return joined.selectExpr("entity_key", "tax_year", "amount")


def with_item(detail: DataFrame, items: Lookup, columns: Sequence[str]) -> DataFrame:
    """Add item ``columns`` to each detail record. Records may be heavily skewed to one item."""
    return items.attach(
        detail, ITEM_FIELDS, columns, spread_by="entity_id, tax_year, amount"
    )


def item_year_sums(
    detail: DataFrame, items: Lookup, crowds: HotKeys | None = None
) -> DataFrame:
    """Return the exact total per id, year and ``item_key`` without shuffling the long item text."""
    return entity_year_sums(
        with_item(detail, items, ["item_key"]), ["item_key"], crowds
    )


def fact_item_year(
    detail: DataFrame,
    items: Lookup,
    dim_entity: DataFrame,
    crowds: HotKeys | None = None,
) -> DataFrame:
    """Return :func:`item_year_sums` by surrogate key, for ids present in the totals ledger."""
    joined = item_year_sums(detail, items, crowds).join(dim_entity, "entity_id")
    return joined.selectExpr("entity_key", "tax_year", "item_key", "amount")


def join_known_entities(
    records: DataFrame, entities: Lookup, extra_keys: Sequence[str]
) -> DataFrame:
    """Inner join the amounts to ``entities`` and add ``group_id``.

    If the join needs a shuffle, records are pre-aggregated by id, year and ``extra_keys``.
    """
    if entities.is_small:
        amounts = records.selectExpr("entity_id", "tax_year", *extra_keys, "amount")
    else:
        amounts = entity_year_sums(records, extra_keys)
    return amounts.join(entities.side, "entity_id").withColumn(
        "group_id", extract_group_id()
    )
