"""The layers of the data model, read from a stored star schema."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH
from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import HotKeys
from forgone.errors import WrongStoreError
from forgone.operators import facts
from forgone.operators.deltas import compute_table_digests, in_years, seek
from forgone.operators.dimensions import list_industries, list_items
from forgone.operators.explorer import (
    FACET_KEY,
    GROUP_SEARCH_FIELDS,
    group_detail,
    with_year_span,
)
from forgone.operators.prices import SERIES
from forgone.operators.shaping import union_all
from forgone.operators.staging import ITEM_FIELDS
from forgone.plans.indexed import IndexedTable
from forgone.plans.ledger import Ledger
from forgone.session import checkpoint, run_concurrently
from forgone.sources.layouts import KeyRanges
from forgone.sources.side_files import SIDE_INPUTS
from forgone.sources.store import Release, Store

RELEASE_KIND = "a warehouse"

TABLES = (
    "stage_totals",
    "stage_detail",
    "macro_prices",
    "macro_gdp",
    "dim_industry",
    "dim_entity",
    "dim_group",
    "dim_item",
    "fact_entity_year",
    "fact_item_year",
    "mart_year",
    "mart_section_year",
    "mart_state_year",
    "mart_item_year",
    "mart_mechanism_year",
    "mart_section_mechanism",
    "mart_group_year",
)

CUBE_TABLE = "cube"
"""Unrounded amounts and establishments by year, item, section and state."""

LEGAL_BASES_TABLE = "legal_bases"
"""Amounts and establishments by legal basis, across all years."""

GROUP_DIRECTORY = IndexedTable(
    "group_directory", "group_index", "group_id", GROUP_SEARCH_FIELDS
)
"""The group directory and its search index, built only on request."""

SECTOR_RULES = ("label_maps", "group_overrides")
"""The side inputs that the group directory depends on."""

SUBTOTALS = {
    "totals": ("industry_years", ("industry_code", "industry_desc")),
    "detail": ("item_years", ITEM_FIELDS),
}
"""Per ledger, the name and grain of the yearly subtotals used to derive its small dimension."""

_ITEM_LABELS = {"item_key", "kind_short", "benefit", "tax", "legal_basis", "mechanism"}
# Stored aggregates of the item fact and the columns each can be grouped by. When two can serve
# the same query, the earlier one is a rollup of the later one and therefore no larger.
_AGGREGATES = {
    "mart_mechanism_year": {"mechanism"},
    "mart_section_mechanism": {"mechanism", "section_code"},
    "mart_item_year": _ITEM_LABELS,
    CUBE_TABLE: {*_ITEM_LABELS, "waiver_kind", "section_code", "state_code"},
}
# Stored aggregates of the recipient-by-year fact, keyed by their grouping columns.
_TOTALS_MARTS_BY_GRAIN = {
    (): "mart_year",
    ("section_code",): "mart_section_year",
    ("state_code",): "mart_state_year",
}


def sector_rule_digests(ledger: Ledger) -> dict[str, str]:
    """Return a content digest for each table in :data:`SECTOR_RULES`."""
    return compute_table_digests({name: ledger.table(name) for name in SECTOR_RULES})


class _StoredLayer:
    """Descriptor that lazily reads a layer if ``table`` is stored, and otherwise derives it.

    Opening a large table requires listing its files, so a query opens only the tables it uses.
    """

    def __init__(
        self, table: str, reader: Callable[["Warehouse"], DataFrame] | None = None
    ):
        self.table = table
        self._read = reader or (lambda warehouse: warehouse.read(table))

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(
        self, warehouse: "Warehouse | None", owner: type
    ) -> "DataFrame | _Stored":
        if warehouse is None:
            return self
        if self.table not in warehouse.release:
            return getattr(super(Warehouse, warehouse), self._name)
        return vars(warehouse).setdefault(self._name, self._read(warehouse))


class Warehouse(Ledger):
    """A :class:`Ledger` that reads its layers from the tables already in ``release`` if possible.

    Side inputs, such as dictionaries and coverage, come from ``data_dir`` unless they are also
    stored. If ``years`` is given, yearly tables are filtered to those years; dimensions are not.
    """

    totals = _StoredLayer("stage_totals")
    detail = _StoredLayer("stage_detail")
    annual_series = _StoredLayer(
        "macro_gdp", lambda w: union_all(w.read(f"macro_{n}") for n in SERIES)
    )
    dim_entity = _StoredLayer("dim_entity")
    entities = _StoredLayer("dim_entity", lambda w: w.dim_entity.drop("entity_key"))
    groups = _StoredLayer("dim_group")
    group_names = _StoredLayer(
        "dim_group", lambda w: w.groups.select("group_id", "group_name")
    )
    industries = _StoredLayer("dim_industry")
    dim_item = _StoredLayer("dim_item")
    fact_entity_year = _StoredLayer("fact_entity_year")
    fact_item_year = _StoredLayer("fact_item_year")
    entity_years = _StoredLayer(
        "fact_entity_year",
        lambda w: facts.with_entity_by_key(w.fact_entity_year, w.dim_entity),
    )
    entity_year_sums = _StoredLayer(
        "fact_entity_year",
        lambda w: w.entity_years.select("entity_id", "tax_year", "amount"),
    )
    years = _StoredLayer("mart_year")
    scored_group_years = _StoredLayer("mart_group_year")
    group_money = _StoredLayer("mart_group_year")
    legal_bases = _StoredLayer(
        LEGAL_BASES_TABLE,
        lambda w: with_year_span(w.read(LEGAL_BASES_TABLE), w.read("mart_item_year")),
    )

    def __init__(
        self,
        release: Release,
        data_dir: str,
        as_of: str = AS_OF_MONTH,
        years: Collection[int] | None = None,
    ):
        super().__init__(release.spark, data_dir, as_of)
        self.release = replace(release, tables=dict(release.tables))
        self._only_years = years
        self._tables = {
            name: release.read(name) for name in SIDE_INPUTS if name in release
        }
        self._computed.update(
            name
            for name, layer in vars(Warehouse).items()
            if isinstance(layer, _StoredLayer) and layer.table in self.release
        )

    @classmethod
    def beside(
        cls, ledger: Ledger, release: Release, years: Collection[int] | None = None
    ) -> "Warehouse":
        """Create a warehouse over ``release`` that reuses the side inputs of ``ledger``."""
        warehouse = cls(release, ledger.data_dir, ledger.as_of, years)
        warehouse._tables = ledger._tables | warehouse._tables
        return warehouse

    def of_groups(self, groups: Lookup) -> "Warehouse | None":
        """Return a warehouse with establishments and facts filtered to ``groups`` and read once.

        Return None if there are too many members to broadcast, as a bucketed join is then cheaper.
        """
        if not groups.is_small:
            return None
        members = Lookup.measure(*seek(groups, self.dim_entity))
        if not members.is_small:
            return None
        keys = replace(members, rows=members.rows.select("entity_key"))
        member_facts = seek(keys, self.fact_entity_year, self.fact_item_year)
        entity_fact, item_fact = run_concurrently(
            self.spark, *(partial(checkpoint, fact) for fact in member_facts)
        )
        filtered = Warehouse.beside(self, self.release)
        filtered.provide(
            dim_entity=members.side,
            entities=members.rows.drop("entity_key"),
            fact_entity_year=entity_fact,
            fact_item_year=item_fact,
            items=self.items,
        )
        return filtered

    def groups_to_search(self, queries: Sequence[str]) -> DataFrame:
        """Return candidate groups, using the stored index unless the sector rules have changed."""
        if GROUP_DIRECTORY.name in self.release:
            indexed_digests = self.release.notes["side_inputs"]
            if sector_rule_digests(self).items() <= indexed_digests.items():
                return GROUP_DIRECTORY.candidates(self.release, queries)
        return self.group_directory()

    def read(self, name: str) -> DataFrame:
        """Read a stored table, applying the year filter where relevant."""
        table = self.release.read(name)
        if self._only_years is None or "tax_year" not in table.columns:
            return table
        return table.where(in_years(self._only_years))

    def keep_entities(self, *columns: str) -> None:
        """Materialize establishments only if they are derived; stored ones are cheap to reread."""
        if "dim_entity" not in self.release:
            super().keep_entities(*columns)

    def crowds_in(self, records: DataFrame) -> HotKeys:
        """Detect hot ``entity_id`` keys. Counting stored records scans only the id column."""
        return HotKeys.of(records, "entity_id")

    @cached_property
    def items(self) -> Lookup:
        """The item lookup, sized for joins. Derived from subtotals until ``dim_item`` is stored."""
        if "dim_item" not in self.release:
            return list_items(self.release.read("item_years"))
        return Lookup.measure(self.dim_item.drop("mechanism"))

    def derive_industries(self) -> DataFrame:
        """Derive the industry dimension from the stored subtotals."""
        return list_industries(self.release.read("industry_years"), self.label_maps)

    @cached_property
    def entity_year_view(self) -> DataFrame:
        """The recipient-by-year fact with current attributes and section names."""
        return facts.entity_year_view(self.entity_years, self.label_maps)

    def item_amounts(self, *columns: str) -> DataFrame:
        """Return item amounts by joining the stored item fact to its dimensions.

        Labels are added last so that the entity join sorts narrow rows.
        """
        rows = facts.with_entity_by_key(self.fact_item_year, self.dim_entity)
        return self._labelled(rows, columns)

    def source_of(self, *columns: str) -> str:
        """Return the name of the smallest table with detail amounts by year and ``columns``."""
        candidates = (
            name for name, dims in _AGGREGATES.items() if dims.issuperset(columns)
        )
        return next(
            (name for name in candidates if name in self.release), "fact_item_year"
        )

    def money_by(self, *columns: str) -> DataFrame:
        """Return detail amounts by year and ``columns`` from the table :meth:`source_of` picks."""
        source = self.source_of(*columns)
        if source not in _AGGREGATES:
            return super().money_by(*columns)
        aggregate = self.read(source)
        if source == CUBE_TABLE:
            aggregate = self._labelled(
                aggregate.replace("", None, "state_code"), columns
            )
        return aggregate.select("tax_year", *columns, "amount")

    def totals_by(self, *columns: str) -> DataFrame:
        """Return totals by year and ``columns``, using the mart at that grain if there is one."""
        if _TOTALS_MARTS_BY_GRAIN.get(columns) not in self.release:
            return super().totals_by(*columns)
        return self.read(_TOTALS_MARTS_BY_GRAIN[columns]).select(
            "tax_year", *columns, "amount"
        )

    def group_amounts(
        self, group_ids: Sequence[str], *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the groups' yearly and item amounts, using bucket pruning and page skipping.

        Surrogate keys are assigned in id order, so a group's rows are contiguous in sorted files.
        """
        if not group_ids:
            return self.entity_year_sums, self.item_amounts(*columns)
        in_group_range = KeyRanges.of_values("group_id", group_ids).condition()
        is_member = in_group_range & F.col("group_id").isin(list(group_ids))
        members = Lookup.measure(self.dim_entity.where(is_member))
        in_key_range = KeyRanges.covering(members.rows, "entity_key").condition()
        item_fact = self._labelled(self.fact_item_year.where(in_key_range), columns)
        return (
            facts.with_entity_by_key(
                self.fact_entity_year.where(in_key_range), members.side
            ),
            facts.with_entity_by_key(item_fact, members.side),
        )

    def group_facets(self, group_ids: Sequence[str]) -> DataFrame:
        """Return group facets. Computing them for all groups takes one shuffle of narrow rows."""
        if group_ids:
            return super().group_facets(group_ids)
        hot_keys = HotKeys.of(
            union_all([self.entity_years, self.item_amounts()]), "group_id"
        )
        return group_detail(
            *self.group_amounts(group_ids, "legal_basis"),
            self.factors,
            deal=lambda amounts: hot_keys.gather(amounts, FACET_KEY, "amount"),
            bases=self.dim_item,
        )

    def _labelled(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Join the item attributes listed in ``columns`` onto ``rows``."""
        labels = [
            name for name in columns if name not in ("item_key", *facts.ENTITY_COLUMNS)
        ]
        if not labels:
            return rows
        salt_column = "entity_key" if "entity_key" in rows.columns else None
        return self.described_items.attach(rows, ["item_key"], labels, salt_column)

    def register_views(self) -> None:
        """Register all tables and ``entity_year_view`` as temporary views for ``spark.sql``."""
        for name in (*TABLES, CUBE_TABLE):
            self.release.read(name).createOrReplaceTempView(name)
        self.entity_year_view.createOrReplaceTempView("entity_year_view")


def open_layers(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str | None,
    as_of: str = AS_OF_MONTH,
) -> Ledger:
    """Open the latest complete warehouse in ``warehouse_dir``, or the raw ledgers if it is None."""
    if warehouse_dir is None:
        return Ledger(spark, tables_dir, as_of)
    release = Store(spark, warehouse_dir, RELEASE_KIND).latest()
    if not release.version:
        raise WrongStoreError(f"No warehouse has been finished in {warehouse_dir}")
    return Warehouse(release, tables_dir, as_of)
