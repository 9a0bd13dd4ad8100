"""The layers of the data model, derived on demand from the input tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH
from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import HotKeys
from forgone.functions.codes import (
    extract_group_id,
    get_industry_section,
    normalise_waiver_kind,
)
from forgone.operators import (
    dimensions,
    facts,
    intake,
    outliers,
    prices,
    sectors,
    staging,
)
from forgone.operators.explorer import (
    GROUP_SEARCH_FIELDS,
    group_detail,
    compute_legal_basis_totals,
)
from forgone.session import checkpoint, run_concurrently
from forgone.sources.publisher import PublisherFiles
from forgone.sources.tables import empty_table, read_table, table_path

LEDGER_TABLES = ("waiver_totals", "waiver_detail")


class Ledger:
    """Exposes the data model's layers as DataFrames over a data directory.

    Most layers are lazy, so a query computes only the columns it uses. They join on natural
    keys; surrogate keys need a global sort and are generated only when the output includes them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of: str = AS_OF_MONTH):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.files: PublisherFiles | None = None
        self.sources: DataFrame | None = None
        self._tables: dict[str, DataFrame] = {}
        self._computed = {"dim_entity", "items"}
        self._locks: dict[str, Lock] = {}

    def table(self, name: str) -> DataFrame:
        """Return the input table ``name``."""
        if name in self._tables:
            return self._tables[name]
        return read_table(self.spark, self.data_dir, name)

    def location(self, name: str) -> str:
        """Return the source file or directory of an input table."""
        if self.files and name in LEDGER_TABLES:
            return self.files.folder
        return table_path(self.data_dir, name)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Ledger":
        """Return a ledger in which ``tables`` override the input tables of the same name."""
        ledger = Ledger(self.spark, self.data_dir, self.as_of)
        ledger._tables = {**self._tables, **tables}
        return ledger

    def where(self, condition: Column) -> "Ledger":
        """Return a ledger with its raw records filtered by ``condition``."""
        return self.with_tables(
            {name: self.table(name).where(condition) for name in LEDGER_TABLES}
        )

    def without_records(self) -> "Ledger":
        """Return a ledger with only downloads and side inputs. The raw tables need not exist."""
        return self.with_tables(
            {name: empty_table(self.spark, name) for name in LEDGER_TABLES}
        )

    def of_downloads(
        self, downloads_df: DataFrame, validated_df: DataFrame
    ) -> "Ledger":
        """Build a ledger from the well-formed records of validated downloads and set ``sources``."""
        ledger = self.with_tables(intake.extract_raw_ledgers(validated_df))
        ledger.sources = checkpoint(intake.source_files(downloads_df, validated_df))
        return ledger

    def of_files(self, files: PublisherFiles) -> "Ledger":
        """Build a ledger from CSV files and record them as its ``sources``."""
        tables, sources_df = files.read(self.spark)
        ledger = self.with_tables(tables)
        ledger.files, ledger.sources = files, sources_df
        return ledger

    def sort_out(self, layout: str) -> tuple[DataFrame, DataFrame]:
        """Split one raw ledger into staged and quarantined records.

        Neither is checkpointed: rescanning a stored table is faster than reading a copy of its
        rows, and records parsed from ``sources`` are already checkpointed.
        """
        raw_df = self.table(f"waiver_{layout}")
        return staging.STAGING_FUNCTIONS[layout](raw_df), staging.quarantine(raw_df)

    def provide(self, **layers: DataFrame | Lookup) -> None:
        """Register precomputed layers to use instead of deriving them."""
        for name, layer in layers.items():
            setattr(self, name, layer)
        self._computed.update(layers)

    def keep(self, *layers: str) -> None:
        """Materialise ``layers`` concurrently so that downstream steps don't recompute them."""

        def materialise(name: str) -> None:
            with self._locks.setdefault(name, Lock()):
                layer = getattr(self, name)
                if name not in self._computed:
                    self.provide(**{name: checkpoint(layer)})

        run_concurrently(self.spark, *(partial(materialise, name) for name in layers))

    def keep_entities(self, *columns: str) -> None:
        """Replace :attr:`entities` with a checkpointed projection of its ids and ``columns``."""
        projected_df = self.entities.selectExpr("entity_id", "group_id", *columns)
        self.provide(entities=checkpoint(projected_df))

    def condense_totals(self, *attributes: str) -> None:
        """Pre-aggregate and checkpoint the totals ledger to avoid repeated scans.

        Afterwards :attr:`totals` has one row per id, year and combination of ``attributes``, with
        the summed amount and ``n_records``. The other attributes are null.
        """
        null_cols = [
            name for name in dimensions.ENTITY_ATTRIBUTES if name not in attributes
        ]
        sums_df = checkpoint(facts.aggregate_entity_years(self.totals, attributes))
        self.provide(
            totals=sums_df.withColumns(
                {name: F.expr("string(NULL)") for name in null_cols}
            )
        )

    def condense_detail(self) -> None:
        """Pre-aggregate :attr:`detail` by id, year and item, like :meth:`condense_totals`."""
        self.provide(
            detail=checkpoint(
                facts.aggregate_entity_years(self.detail, staging.ITEM_FIELDS)
            )
        )

    def crowds_in(self, staged_df: DataFrame) -> HotKeys | None:
        """Return hot recipient keys if ``staged_df`` is cheap to rescan. Defaults to None."""
        return None

    @cached_property
    def label_maps(self) -> DataFrame:
        """The editorial label mappings."""
        return self.table("label_maps")

    @cached_property
    def annual_series(self) -> DataFrame:
        """The national price index and GDP by year."""
        return prices.annualize(self.table("macro_series"))

    @cached_property
    def factors(self) -> DataFrame:
        """The deflation factor from each covered year to the current price base."""
        return prices.compute_deflation_factors(
            self.table("macro_series"), self.table("year_coverage"), self.as_of
        )

    @cached_property
    def totals(self) -> DataFrame:
        """The staged totals ledger."""
        return staging.stage_totals(self.table("waiver_totals"))

    @cached_property
    def detail(self) -> DataFrame:
        """The staged detail ledger."""
        return staging.stage_detail(self.table("waiver_detail"))

    @cached_property
    def years(self) -> DataFrame:
        """The total amount per tax year."""
        return facts.sum_by_year(self.totals)

    @cached_property
    def entities(self) -> DataFrame:
        """One row per establishment."""
        return dimensions.list_entities(self.totals)

    @cached_property
    def dim_entity(self) -> DataFrame:
        """:attr:`entities` with their surrogate key."""
        return dimensions.with_entity_key(self.entities)

    @cached_property
    def groups(self) -> DataFrame:
        """One row per company group."""
        return dimensions.list_groups(self.entities)

    @cached_property
    def group_names(self) -> DataFrame:
        """The id and name columns of :attr:`groups`."""
        return dimensions.get_group_names(self.entities)

    @cached_property
    def group_money(self) -> DataFrame:
        """Amounts by ``group_id`` and year. The grain is unspecified, so callers must aggregate."""
        return self.totals.select(
            extract_group_id().alias("group_id"), "tax_year", "amount"
        )

    def group_directory(self) -> DataFrame:
        """Return each group with its total amount and searchable fields."""
        self.keep_entities("legal_name", "industry_code", "total_amount")
        return sectors.group_profiles(self.classes).select(
            *GROUP_SEARCH_FIELDS, "total_amount"
        )

    def groups_to_search(self, search_terms: Sequence[str]) -> DataFrame:
        """Return a superset of the :meth:`group_directory` rows containing any search term."""
        return self.group_directory()

    @cached_property
    def industries(self) -> DataFrame:
        """One row per industry code."""
        return dimensions.list_industries(self.totals, self.label_maps)

    @cached_property
    def classes(self) -> DataFrame:
        """:attr:`entities` with their activity and sector under the current rules."""
        return self.classified(sectors.CURRENT_RULES)

    def classified(self, rules_version: str) -> DataFrame:
        """Return :attr:`entities` with their activity and sector under ``rules_version``."""
        overrides_df = self.table("group_overrides")
        return sectors.classify_entities(
            self.entities, self.label_maps, overrides_df, rules_version
        )

    @cached_property
    def items(self) -> Lookup:
        """One row per item, with its surrogate key."""
        return dimensions.list_items(self.detail)

    @cached_property
    def dim_item(self) -> DataFrame:
        """:attr:`items` with their legal mechanism."""
        return dimensions.build_item_dimension(
            self.items.rows, self.table("mechanism_rules")
        )

    @property
    def described_items(self) -> Lookup:
        """:attr:`dim_item` as a lookup for joins."""
        return replace(self.items, rows=self.dim_item)

    @cached_property
    def entity_year_sums(self) -> DataFrame:
        """The total amount per ``entity_id`` and year."""
        return facts.entity_year_sums(self.totals, crowds=self.crowds_in(self.totals))

    @cached_property
    def entity_years(self) -> DataFrame:
        """:attr:`entity_year_sums` with each establishment's attributes and section."""
        return facts.with_entity(self.entity_year_sums, self.entities)

    @cached_property
    def scored_group_years(self) -> DataFrame:
        """The total amount per ``group_id`` and year, with the section and both outlier scores."""
        return outliers.score_group_years(self.entity_years)

    @cached_property
    def fact_entity_year(self) -> DataFrame:
        """The total amount per ``entity_key`` and year."""
        return facts.fact_entity_year(self.entity_year_sums, self.dim_entity)

    @cached_property
    def fact_item_year(self) -> DataFrame:
        """The total amount per ``entity_key``, year and ``item_key``."""
        self.keep("items", "dim_entity")
        hot_keys = self.crowds_in(self.detail)
        return facts.fact_item_year(self.detail, self.items, self.dim_entity, hot_keys)

    @cached_property
    def item_year_sums(self) -> DataFrame:
        """The total amount per known ``entity_id``, year and ``item_key``."""
        sums_df = facts.item_year_sums(self.detail, self.items)
        return sums_df.join(self.entities, "entity_id", "semi")

    @cached_property
    def legal_bases(self) -> DataFrame:
        """The total amount and establishment count per legal basis, across all years."""
        return compute_legal_basis_totals(self.item_amounts("legal_basis"))

    def item_amounts(self, *columns: str) -> DataFrame:
        """Return detail amounts of known establishments by ``entity_id``, ``group_id`` and year.

        ``columns`` selects additional item or establishment attributes. The grain is
        unspecified, so callers must aggregate.
        """
        entity_cols = [name for name in columns if name in facts.ENTITY_COLUMNS]
        item_cols = [name for name in columns if name not in entity_cols]
        attributes = (
            get_industry_section().alias(c) if c == "section_code" else c
            for c in entity_cols
        )
        entities_df = self.entities.select("entity_id", *attributes)
        entity_lookup, detail_df = run_concurrently(
            self.spark,
            partial(Lookup.measure, entities_df),
            partial(self._detail_with, item_cols),
        )
        return facts.join_known_entities(detail_df, entity_lookup, item_cols)

    def money_by(self, *columns: str) -> DataFrame:
        """Return :meth:`item_amounts` without the recipient ids."""
        return self.item_amounts(*columns).select("tax_year", *columns, "amount")

    def totals_by(self, *columns: str) -> DataFrame:
        """Return totals ledger amounts by year and each establishment's latest ``columns``.

        The grain is unspecified, so callers must aggregate.
        """
        amounts_df = self.entity_years if columns else self.totals
        return amounts_df.select("tax_year", *columns, "amount")

    def group_amounts(
        self, group_ids: Sequence[str], *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return totals and :meth:`item_amounts` covering at least ``group_ids``, or all groups."""
        return self.totals, self.item_amounts(*columns)

    def group_facets(self, group_ids: Sequence[str]) -> DataFrame:
        """Break down amounts by member, by year and by legal basis for ``group_ids`` or all groups."""
        return group_detail(
            *self.group_amounts(group_ids, "legal_basis"), self.factors, group_ids
        )

    def _detail_with(self, item_cols: list[str]) -> DataFrame:
        detail_df = self.detail.withColumn("kind_short", normalise_waiver_kind())
        lookup_cols = [name for name in ("item_key", "mechanism") if name in item_cols]
        if not lookup_cols:
            return detail_df
        item_lookup = self.described_items if "mechanism" in lookup_cols else self.items
        return facts.with_item(detail_df, item_lookup, lookup_cols)
