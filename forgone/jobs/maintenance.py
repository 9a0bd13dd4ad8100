"""Incremental maintenance of a stored warehouse, with cost proportional to the changes.

An update finds the recipients and years affected by new or withdrawn records, and propagates the
changes through each layer:

| Layer | What is rewritten |
|---|---|
| Staging | Records of the affected recipients and years |
| Dimensions | Rows of the affected recipients and their groups; surrogate keys are preserved |
| Facts | Rows of the affected recipients and years; all item facts of added or removed recipients |
| Marts and cube | Years with changed facts, or with recipients whose section or state changed |
| Search index | Entries of the affected groups, and postings for those whose text changed |

Changes to staging, facts and the group mart are stored as patches, and a year partition is fully
rewritten only once many of its rows have changed. :func:`compact_warehouse` compacts on demand.

Additive marts are updated by delta: the changed groups' old contributions are subtracted and their
new ones added, which requires only those groups' facts. Ranks and concentration use the other
groups' sums from the group mart. This reads the changed groups twice, so for a bulk update, such as
loading a new year, the marts are fully recomputed for the affected years instead.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH, LEDGER_YEARS
from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import hint_no_broadcast
from forgone.errors import WrongStoreError
from forgone.functions.codes import extract_group_id
from forgone.jobs import warehouse
from forgone.jobs.downloads import judge_new_downloads, store_downloads
from forgone.operators import cube, deltas, dimensions, facts, intake, staging
from forgone.operators.deltas import (
    in_years,
    filter_by_keys,
    replace_rows,
    seek,
    years_of,
)
from forgone.operators.shaping import union_all
from forgone.plans import dashboard
from forgone.plans.ledger import Ledger
from forgone.plans.warehouse import (
    LEGAL_BASES_TABLE,
    CUBE_TABLE,
    GROUP_DIRECTORY,
    RELEASE_KIND,
    SECTOR_RULES,
    SUBTOTALS,
    Warehouse,
)
from forgone.session import checkpoint, run_concurrently
from forgone.sources import patches
from forgone.sources.layouts import KeyRanges
from forgone.sources.ledger_files import LAYOUTS
from forgone.sources.side_files import SIDE_INPUTS
from forgone.sources.store import Release, Store

_DEPENDENT_MARTS = {
    "macro_series": ("mart_year",),
    "mechanism_rules": (
        "mart_item_year",
        "mart_mechanism_year",
        "mart_section_mechanism",
    ),
    "section_names": ("mart_section_year", "mart_section_mechanism", "mart_group_year"),
}
# Filtering on more recipients or groups than this no longer benefits from page skipping.
_SMALL_KEY_SET_LIMIT = 10_000
_BULK_UPDATE_FRACTION = 1 / 8


@dataclass(frozen=True)
class AffectedKeys:
    """A ledger's possibly changed (``entity_id``, year) keys, and their entities and years."""

    keys: Lookup
    entities: Lookup
    years: set[int]

    @classmethod
    def by(cls, *records: DataFrame) -> Self:
        """Build the affected keys from the distinct recipients and years in ``records``."""
        keys = Lookup.measure(union_all(records).select(intake.RESTATED_KEY).distinct())
        entities = Lookup.measure(keys.rows.select("entity_id").distinct())
        return cls(keys, entities, years_of(keys.rows))

    def records_in(self, *tables: DataFrame) -> list[DataFrame]:
        """Filter staging tables to the affected keys, excluding the recipients' other years."""
        in_key_range = KeyRanges.covering(self.entities.rows, "entity_id").condition()
        return [
            filter_by_keys(table.where(in_key_range & in_years(self.years)), self.keys)
            for table in tables
        ]


def apply_updates(store: Store, raw: Ledger, with_index: bool = False) -> Release:
    """Load new ledger files and merge new downloads from ``raw`` into the warehouse.

    If the rules or series in ``raw`` have changed, the dependent marts are recomputed for all
    years. The release notes record which years of each table were ``rewritten`` or ``patched``.
    Nothing is published if nothing changed. An existing search index is updated, and
    ``with_index`` creates one if it is missing.
    """
    latest = store.latest()
    if (
        LEGAL_BASES_TABLE not in latest
        or not latest.layout("mart_group_year").partition_by
    ):
        raise WrongStoreError(
            f"{store.root} lacks tables that updates need; build it again"
        )
    validated, digests, *new_batches = run_concurrently(
        raw.spark,
        partial(judge_new_downloads, latest, raw.table("ledger_files")),
        partial(
            warehouse.side_input_digests,
            raw,
            with_index or GROUP_DIRECTORY.name in latest,
        ),
        *(partial(_stage_new_files, latest, raw, layout) for layout in LAYOUTS),
    )
    changed_inputs = {
        name for name, _ in digests.items() - latest.notes["side_inputs"].items()
    }
    if not (changed_inputs or any(new_batches)) and validated.isEmpty():
        return latest
    download_tables = {
        f"restating_{name}": intake.get_restatement_records(validated, name)
        for name in LAYOUTS
    }
    download_tables["quarantine_downloads"] = intake.get_rejected_records(validated)
    with store.publish(carry_over=True) as release:
        release.notes.update(side_inputs=digests, rewritten={}, patched={})
        release.discard("manifest", *SIDE_INPUTS)
        store_downloads(release, validated, download_tables)
        update = _IncrementalUpdate(latest, release, raw)
        batch_by_layout = dict(zip(LAYOUTS, new_batches, strict=True))
        totals, detail = run_concurrently(
            raw.spark,
            partial(update.restage, validated, "totals", batch_by_layout["totals"]),
            partial(update.restage, validated, "detail", batch_by_layout["detail"]),
        )
        if "macro_series" in changed_inputs:
            warehouse.write_macro_tables(raw, release)
        update.propagate(totals, detail, changed_inputs)
    return release


def _stage_new_files(
    latest: Release, raw: Ledger, layout: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return the staged and quarantined records of files not yet loaded, if there are any."""
    loaded = Lookup.measure(latest.read(f"loaded_{layout}"))
    records = raw.table(f"waiver_{layout}").join(loaded.side, "file_name", "anti")
    return None if records.isEmpty() else staging.sort_out(records, layout)


class _IncrementalUpdate:
    """An incremental update of ``release``, which starts with all the tables of ``earlier``."""

    def __init__(self, earlier: Release, release: Release, raw: Ledger):
        self.earlier = earlier
        self.release = release
        self.raw = raw

    def layers(self, years: Collection[int] | None = None) -> Warehouse:
        """Return a view of the warehouse with the updates applied so far."""
        return Warehouse.beside(self.raw, self.release, years)

    def replace_years(
        self, name: str, updated: DataFrame, years: Collection[int]
    ) -> None:
        """Overwrite ``years`` with ``updated``. Unpartitioned tables are small, so are copied."""
        if not years:
            return
        self.release.notes["rewritten"][name] = sorted(years)
        if self.release.layout(name).partition_by:
            self.release.replace_partitions(name, updated, years)
        else:
            self.release.write(
                name, deltas.replace_years(self.earlier.read(name), years, updated)
            )

    def refresh(self, name: str, updated: DataFrame, keys: DataFrame) -> None:
        """Write the ``updated`` rows for ``keys``, and record the years patched or rewritten."""
        for write_mode, years in (
            patches.refresh(self.release, name, updated, keys)._asdict().items()
        ):
            if years:
                self.release.notes[write_mode][name] = sorted(years)

    def restage(
        self,
        validated: DataFrame,
        layout: str,
        new_batch: tuple[DataFrame, DataFrame] | None,
    ) -> AffectedKeys:
        """Apply new records and restatements to staging, and return the affected keys.

        The originally published records are retained so that a restatement can be withdrawn.
        """
        release = self.release
        staging_table = f"stage_{layout}"
        published_table = f"published_{layout}"
        restatement_table = f"restating_{layout}"
        if published_table not in release:
            release.alias(published_table, staging_table)
        changed_records = [self._restated(validated, layout)]
        if new_batch:
            staged, rejected = new_batch
            changed_records.append(staged)
            release.append(published_table, staged)
            release.append(f"quarantine_{layout}", rejected)
            release.append(
                f"loaded_{layout}", warehouse.get_source_file_names(staged, rejected)
            )

        affected = AffectedKeys.by(*changed_records)
        if years := affected.years:
            sources = (
                release.read(name).where(in_years(years))
                for name in (published_table, restatement_table)
            )
            self.refresh(
                staging_table,
                intake.apply_ledger_restatements(*sources),
                affected.keys.rows,
            )
            self._update_subtotals(layout, affected)
        return affected

    def _update_subtotals(self, layout: str, affected: AffectedKeys) -> None:
        """Update subtotals by delta for a small key set; otherwise recompute the affected years."""
        (name, group_cols), staging_table = SUBTOTALS[layout], f"stage_{layout}"
        if (
            affected.keys.is_small
            and affected.entities.rows.count() <= _SMALL_KEY_SET_LIMIT
        ):
            versions = affected.records_in(
                self.earlier.read(staging_table), self.release.read(staging_table)
            )
            contributions = (
                facts.sum_and_count_by_year(records, group_cols) for records in versions
            )
            updated = deltas.apply_aggregate_delta(
                self.earlier.read(name), *contributions
            )
        else:
            updated = facts.sum_and_count_by_year(
                self.release.read(staging_table), group_cols
            )
        self.replace_years(name, updated, affected.years)

    def _restated(self, validated: DataFrame, layout: str) -> DataFrame:
        """Return the restatement records that became active or inactive.

        A file that is re-downloaded unchanged, or superseded by a newer one, contributes none.
        """
        name = f"restating_{layout}"
        incoming = intake.get_restatement_records(validated, layout)
        if name not in self.earlier:
            return incoming
        file_names = Lookup.measure(
            validated.where("record_no = 1").select("file_name")
        )
        candidates = incoming.unionByName(
            filter_by_keys(self.earlier.read(name), file_names)
        )
        keys = Lookup.measure(candidates.select(intake.RESTATED_KEY).distinct())
        versions = (
            filter_by_keys(release.read(name), keys)
            for release in (self.earlier, self.release)
        )
        return deltas.find_changed_rows(*map(intake.records_in_force, versions))

    def propagate(
        self, totals: AffectedKeys, detail: AffectedKeys, changed_inputs: set[str]
    ) -> None:
        """Propagate changes in staging and side inputs to the dimensions, facts and marts."""
        spark = self.raw.spark
        changes, _, _ = run_concurrently(
            spark,
            partial(self._update_entities, totals),
            partial(
                self._update_items,
                "mechanism_rules" in changed_inputs or bool(detail.years),
            ),
            partial(
                self._update_industries,
                "section_names" in changed_inputs or bool(totals.years),
            ),
        )
        groups = Lookup.measure(changes.select("group_id").distinct())
        find_fact_years = partial(self._years_with_facts, totals.years, detail.years)
        (
            item_years,
            _,
            _,
            (section_years, section_item_years),
            (state_years, state_item_years),
        ) = run_concurrently(
            spark,
            partial(self._update_item_fact, detail, changes),
            partial(self._update_entity_fact, totals),
            partial(self._update_groups, groups, totals),
            partial(find_fact_years, changes.where("changed_section")),
            partial(find_fact_years, changes.where("changed_state")),
        )
        stale_years = {
            "mart_year": totals.years,
            "mart_section_year": totals.years | section_years,
            "mart_state_year": totals.years | state_years,
            "mart_group_year": totals.years | section_years,
            "mart_item_year": item_years,
            "mart_mechanism_year": item_years,
            "mart_section_mechanism": item_years | section_item_years,
            CUBE_TABLE: item_years | section_item_years | state_item_years,
            LEGAL_BASES_TABLE: item_years,
        }
        affected_entities = totals.entities.rows.union(detail.entities.rows)
        affected_groups = Lookup.measure(
            affected_entities.select(extract_group_id().alias("group_id")).distinct()
        )
        self._update_aggregates(affected_groups, stale_years, changed_inputs)

    def _years_with_facts(
        self, total_years: set[int], detail_years: set[int], entities: DataFrame
    ) -> list[set[int]]:
        """Return the additional years in which ``entities`` had facts, for totals and detail."""
        stale_years = {"fact_entity_year": total_years, "fact_item_year": detail_years}
        other_years = {
            name: self.earlier.partition_values(name) - stale_years[name]
            for name in stale_years
        }
        if not any(other_years.values()):
            return list(other_years.values())
        fact_tables = (
            self.earlier.read(name).where(in_years(years))
            for name, years in other_years.items()
        )
        return list(
            map(
                years_of,
                seek(Lookup.measure(entities.select("entity_key")), *fact_tables),
            )
        )

    def _are_widespread(self, groups: Lookup) -> bool:
        """Return whether reading two versions of ``groups`` would cost more than one full scan."""
        n_groups = groups.rows.count()
        if n_groups <= _SMALL_KEY_SET_LIMIT:
            return False
        return n_groups > _BULK_UPDATE_FRACTION * self.release.read("dim_group").count()

    def _update_aggregates(
        self, groups: Lookup, stale_years: dict[str, set[int]], changed_inputs: set[str]
    ) -> None:
        """Update stale aggregates, fully recomputing marts that depend on a changed side input."""
        spark = self.raw.spark
        invalidated_marts = {
            mart for name in changed_inputs for mart in _DEPENDENT_MARTS.get(name, ())
        }
        if invalidated_marts:
            subtotals = (self.release.read(name) for name, _ in SUBTOTALS.values())
            all_years = years_of(union_all(subtotals))
            stale_years |= {
                mart: stale_years[mart] | all_years for mart in invalidated_marts
            }
        before = after = None
        if not (is_bulk_update := self._are_widespread(groups)):
            snapshots = Warehouse.beside(self.raw, self.earlier), self.layers()
            before, after = run_concurrently(
                spark, *(partial(snapshot.of_groups, groups) for snapshot in snapshots)
            )
        versions = (before, after) if before and after else ()
        group_years, total_years = map(
            stale_years.pop, ("mart_group_year", "mart_year")
        )
        # When every year is re-ranked, diffing the rows costs more than it saves.
        if is_bulk_update and group_years >= self.earlier.partition_values(
            "mart_group_year"
        ):
            stale_years, group_years = {
                "mart_group_year": group_years,
                **stale_years,
            }, set()
        run_concurrently(
            spark,
            partial(self._update_years, groups, total_years, versions),
            partial(
                self._update_group_years, after or self.layers(), groups, group_years
            ),
            partial(
                self._update_directory,
                after,
                groups,
                not changed_inputs.isdisjoint(SECTOR_RULES),
            ),
            *(
                partial(
                    self._update_mart,
                    name,
                    years,
                    () if name in invalidated_marts else versions,
                )
                for name, years in stale_years.items()
                if years
            ),
        )

    def _update_entities(self, totals: AffectedKeys) -> DataFrame:
        """Upsert the affected recipients into ``dim_entity`` and return their change flags."""
        existing = self.earlier.read("dim_entity")
        before, records = seek(
            totals.entities, existing, self.release.read("stage_totals")
        )
        before = checkpoint(before)
        next_key = deltas.get_next_surrogate_key(existing, "entity_key")
        entities = dimensions.list_entities(records)
        updated = deltas.with_stable_keys(
            entities, before, ["entity_id"], "entity_key", next_key
        )
        if totals.years:
            changes = updated.join(before.select("entity_key"), "entity_key", "full")
            self.release.upsert("dim_entity", changes, ["entity_key"])
            self.release.withdraw_where("dim_entity", "entity_id IS NULL")
        return checkpoint(deltas.detect_entity_changes(before, updated))

    def _update_industries(self, is_stale: bool) -> None:
        if is_stale:
            self.release.write("dim_industry", self.layers().derive_industries())

    def _update_items(self, is_stale: bool) -> None:
        if not is_stale:
            return
        items = dimensions.compute_item_totals(self.release.read("item_years")).drop(
            "n_rows"
        )
        existing = self.earlier.read("dim_item")
        next_key = deltas.get_next_surrogate_key(existing, "item_key")
        keyed = deltas.with_stable_keys(
            items, existing, staging.ITEM_FIELDS, "item_key", next_key
        )
        rules = self.raw.table("mechanism_rules")
        self.release.write("dim_item", dimensions.build_item_dimension(keyed, rules))

    def _update_groups(self, groups: Lookup, totals: AffectedKeys) -> None:
        if totals.years:
            updated = dimensions.list_groups(
                *seek(groups, self.release.read("dim_entity"))
            )
            changes = groups.rows.join(updated, "group_id", "left")
            self.release.upsert("dim_group", changes, ["group_id"])
            self.release.withdraw_where("dim_group", "n_entities IS NULL")

    def _update_entity_fact(self, totals: AffectedKeys) -> None:
        if totals.years:
            stored = self.layers(totals.years)
            sums = facts.entity_year_sums(*totals.records_in(stored.totals))
            updated = facts.fact_entity_year(
                sums, *seek(totals.entities, stored.dim_entity)
            )
            self._patch_fact("fact_entity_year", totals, updated)

    def _update_item_fact(self, detail: AffectedKeys, changes: DataFrame) -> set[int]:
        """Update ``fact_item_year`` and return the affected years.

        Detail records are included only while their recipient exists in the totals ledger.
        """
        added_or_removed = Lookup.measure(
            changes.where("came_or_went").select("entity_id")
        )
        if not added_or_removed.rows.isEmpty():
            (records,) = seek(added_or_removed, self.release.read("stage_detail"))
            detail = AffectedKeys.by(detail.keys.rows, records)
        if detail.years:
            stored = self.layers(detail.years)
            (records,) = detail.records_in(stored.detail)
            (entities,) = seek(detail.entities, stored.dim_entity)
            updated = facts.fact_item_year(records, stored.items, entities)
            self._patch_fact("fact_item_year", detail, updated)
        return detail.years

    def _patch_fact(
        self, name: str, affected: AffectedKeys, updated: DataFrame
    ) -> None:
        """Replace the affected rows of a fact table with ``updated``.

        Surrogate keys are looked up in both versions of the dimension, because removed recipients
        exist only in the old one and added recipients only in the new one.
        """
        versions = (
            release.read("dim_entity") for release in (self.earlier, self.release)
        )
        previous, current = seek(affected.entities, *versions)
        keyed = affected.keys.rows.join(
            hint_no_broadcast(previous.unionByName(current)), "entity_id"
        )
        keys = Lookup.measure(keyed.select("entity_key", "tax_year").distinct())
        self.refresh(
            name, replace_rows(self.earlier.read(name), keys, updated), keys.rows
        )

    def _update_mart(
        self, name: str, years: set[int], versions: Sequence[Warehouse]
    ) -> None:
        """Update an aggregate whose measures are all additive across company groups.

        Falls back to reading all groups without the old and new ``versions`` of the changed ones.
        """
        if versions:
            contributions = (
                warehouse.derive_mart(version, name) for version in versions
            )
            updated = deltas.apply_aggregate_delta(
                self.earlier.read(name), *contributions
            )
        else:
            updated = warehouse.derive_mart(
                self.layers(None if name == LEGAL_BASES_TABLE else years), name
            )
        if name == LEGAL_BASES_TABLE:
            self.release.write(name, updated)
        else:
            self.replace_years(name, updated, years)

    def _update_years(
        self, groups: Lookup, years: set[int], versions: Sequence[Warehouse]
    ) -> None:
        if not years:
            return
        name, stored = "mart_year", self.layers(years)
        if versions:
            unchanged_groups = self.earlier.read("mart_group_year").join(
                groups.side, "group_id", "anti"
            )
            mart = self.earlier.read(name)
            sums = (version.entity_year_sums for version in versions)
            updated = deltas.update_year_mart(
                mart, unchanged_groups, *sums, stored.annual_series
            )
        else:
            updated = warehouse.derive_mart(stored, name)
        self.replace_years(name, updated, years)

    def _update_directory(
        self, changed: Warehouse | None, groups: Lookup, rules_changed: bool
    ) -> None:
        """Update the search index.

        Each group's entry is independent of other groups, but a rule change can affect any entry.
        """
        if GROUP_DIRECTORY.name not in self.release:
            if rules_changed:
                GROUP_DIRECTORY.write(self.release, self.layers().group_directory())
        elif changed and not rules_changed:
            GROUP_DIRECTORY.update(self.release, changed.group_directory(), groups)
        else:
            GROUP_DIRECTORY.update(self.release, self.layers().group_directory())

    def _update_group_years(
        self, stored: Warehouse, groups: Lookup, years: set[int]
    ) -> None:
        if years:
            mart = self.earlier.read("mart_group_year")
            label_maps = stored.label_maps
            changes = checkpoint(
                deltas.compute_group_year_changes(
                    mart, stored.entity_years, groups, years, label_maps
                )
            )
            keys = Lookup.measure(changes.select(deltas.GROUP_YEAR_KEY))
            updated = replace_rows(mart, keys, changes.where("amount IS NOT NULL"))
            self.refresh("mart_group_year", updated, keys.rows)


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = LEDGER_YEARS[-1],
) -> DataFrame:
    """Add a year's files and all restatements to a stored warehouse, and return its yearly marts.

    An empty directory is first initialized from the other years' files; one that contains anything
    but a warehouse is rejected. Repeating, splitting or reordering updates yields the same tables
    as a full build, except that recipients and items keep their surrogate keys and new keys are
    assigned after the existing ones.
    """
    raw = Ledger(spark, data_dir)
    store = Store(spark, out_dir, RELEASE_KIND)
    is_new = F.col("file_name").startswith(str(year))
    warehouse.build_warehouse_if_empty(store, raw.where(~is_new))
    release = apply_updates(store, raw.where(is_new))
    labels = {
        "mart_year": "NULL",
        "mart_section_year": "section_code",
        "mart_state_year": "state_code",
        "mart_mechanism_year": "mechanism",
        "mart_group_year": "group_id",
    }
    return union_all(
        release.read(mart).selectExpr(
            "*", f"'{mart}' AS mart", f"nvl({label}, '') AS label"
        )
        for mart, label in labels.items()
    ).select("mart", "label", "tax_year", "amount", "n_groups", "rank_year")


def merge_changes(store: Store) -> Release:
    """Compact patches and change sets into a new release with the same rows, if there are any."""
    latest = store.latest()
    changed_tables = sorted(filter(latest.has_changes, latest.tables))
    if not changed_tables:
        return latest
    with store.publish(carry_over=True) as release:
        release.notes.update(
            side_inputs=latest.notes["side_inputs"], merged=changed_tables
        )
        run_concurrently(
            store.spark,
            *(partial(release.merge_changes, name) for name in changed_tables),
        )
    return release


def compact_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all restatements to a warehouse, and compact the changes into its base files.

    Queries then read only base files, as after a full build. Only patched years and tables with
    upserts are rewritten. Returns each table's row count and total amount. An empty directory is
    first initialized from the ledgers.
    """
    raw = Ledger(spark, data_dir)
    store = Store(spark, out_dir, RELEASE_KIND)
    warehouse.build_warehouse_if_empty(store, raw)
    apply_updates(store, raw.without_records())
    return warehouse.compute_table_totals(merge_changes(store))


def maintain_dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF_MONTH,
) -> DataFrame:
    """Apply all restatements to a warehouse, and query its cube for every filter combination.

    Each row is keyed by period, section, state, kind and theme. The period is a year, ``all`` or
    ``default`` (the complete years); null in any other dimension means no filter. An empty
    directory is first initialized from the ledgers.
    """
    raw = Ledger(spark, data_dir, as_of)
    store = Store(spark, out_dir, RELEASE_KIND)
    warehouse.build_warehouse_if_empty(store, raw)
    stored = Warehouse(apply_updates(store, raw.without_records()), data_dir, as_of)
    amounts = stored.money_by(*cube.FILTER_SOURCES.values())
    return cube.build_filter_cube(
        amounts, stored.label_maps, stored.factors, stored.annual_series
    )


def maintain_search_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    queries: Sequence[str] = dashboard.GROUP_SEARCHES,
) -> DataFrame:
    """Apply restatements and new sector rules to a warehouse's search index, and run ``queries``.

    A group then matches its restated name, sector and activity instead of the previous values.
    An empty directory is first initialized from the ledgers, and the index is created if missing.
    """
    raw = Ledger(spark, data_dir)
    store = Store(spark, out_dir, RELEASE_KIND)
    warehouse.build_warehouse_if_empty(store, raw, with_index=True)
    apply_updates(store, raw.without_records(), with_index=True)
    return dashboard.search_groups(spark, data_dir, queries, store.root)
