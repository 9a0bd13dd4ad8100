"""Publish one dossier per company group, stored for search and point lookups.

Apart from its rank, a dossier is independent of other groups' records. Incremental updates
therefore recompute only the dossiers affected by a restatement, using just the store and the new
downloads.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH
from forgone.distributed.codebook import DictionaryEncoder
from forgone.distributed.lookup import Lookup
from forgone.distributed.skew import HotKeys
from forgone.errors import WrongStoreError
from forgone.jobs.downloads import judge_new_downloads, store_downloads
from forgone.operators import deltas, dossiers, explorer, intake, sectors
from forgone.operators.explorer import GROUP_SEARCH_FIELDS
from forgone.operators.shaping import union_all
from forgone.operators.staging import ITEM_FIELDS
from forgone.plans.clustered import replace_by_cluster_keys, read_by_cluster_keys
from forgone.plans.dashboard import GROUP_SEARCHES
from forgone.plans.indexed import IndexedTable
from forgone.plans.ledger import Ledger
from forgone.plans.warehouse import sector_rule_digests
from forgone.session import checkpoint, checkpoint_and_measure, run_concurrently
from forgone.sources.layouts import KeyRanges, TableLayout
from forgone.sources.store import Release, Store

STORE_KIND = "company dossiers"

# Maps each dossier part to the columns that sort and identify its rows within a group.
PARTS = {
    "profile": (),
    "facets": ("facet", "facet_value"),
    "years": ("tax_year",),
    "records": ("tax_year", "ledger", "file_name", "record_no", "entity_id"),
}
_LAYOUTS = {
    part: TableLayout(cluster_by=("group_id", *sort_keys))
    for part, sort_keys in PARTS.items()
}
_DICTIONARY_ENCODED_COLUMNS = ("ledger", "industry_desc", *ITEM_FIELDS)
_GROUP_CLUSTERED_LAYOUT = TableLayout(cluster_by=("group_id",))
# Groups well above this record count are pre-aggregated before the shuffle to limit skew.
_LARGE_RECORD_COUNT = 2**16
_PROFILES = IndexedTable("profile", "search_index", "group_id", GROUP_SEARCH_FIELDS)
# State tables for incremental updates: the originally published records, the unmatched records
# whose recipient was unknown at that time, and the records from the current downloads.
_PUBLISHED = "first_published"
_STRAYS = "strays"
_RESTATING = "restating"


class Dossiers:
    """Reader for the latest completed dossier release in ``store_dir``. Needs no other tables."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.release = Store(spark, store_dir, STORE_KIND).latest()
        if not self.release.version:
            raise WrongStoreError(f"No dossiers have been finished in {store_dir}")

    def open(self, part: str, group_ids: Sequence[str]) -> DataFrame:
        """Read one of the :data:`PARTS` for the given groups. Unknown groups return no rows."""
        candidates = self.release.read_ranges(
            part, KeyRanges.of_values("group_id", group_ids)
        )
        return candidates.where(F.col("group_id").isin(list(group_ids)))

    def search(self, texts: Sequence[str]) -> DataFrame:
        """Return the groups whose ID, name, sector or activity contains each ``search_text``.

        Matching is case- and accent-insensitive. Only the posting lists for the texts' n-grams and
        the resulting candidate profiles are read. An empty string matches every group and
        triggers a full scan.
        """
        profiles = _PROFILES.candidates(self.release, texts)
        searchable = profiles.select(*GROUP_SEARCH_FIELDS, "total_amount")
        return explorer.search(searchable, texts, GROUP_SEARCH_FIELDS)

    def postings(self, texts: Sequence[str]) -> DataFrame:
        """Return the index postings that a search for ``texts`` reads."""
        return _PROFILES.postings(self.release, texts)


def _compute_side_input_digests(ledger: Ledger) -> dict[str, str]:
    """Compute the digests used to detect changes in side inputs.

    Price factors may differ in their low-order bits between runs, so their source tables are
    hashed instead.
    """
    price_tables = {
        name: ledger.table(name) for name in ("macro_series", "year_coverage")
    }
    return (
        sector_rule_digests(ledger)
        | deltas.compute_table_digests(price_tables)
        | {"as_of": ledger.as_of}
    )


def _build_profiles(ledger: Ledger, records: DataFrame) -> DataFrame:
    """Build group profiles. ``records`` are co-located by recipient, so few rows are shuffled."""
    scoped_ledger = ledger.without_records()
    scoped_ledger.provide(totals=dossiers.filter_by_ledger(records, "totals"))
    scoped_ledger.keep_entities("legal_name", "industry_code", "total_amount")
    return sectors.group_profiles(scoped_ledger.classes)


def _aggregate_facets_and_years(
    records: DataFrame, profiles: DataFrame, factors: DataFrame
) -> dict[str, DataFrame]:
    """Aggregate facets and years, range-partitioning each to match its output files first."""
    hot_keys = HotKeys.of(records, "group_id", _LARGE_RECORD_COUNT)

    def range_partition(
        layout: TableLayout, measures: Sequence[str], df: DataFrame
    ) -> DataFrame:
        return layout.in_ranges(hot_keys.thin(df, *measures), hot_keys.n_rows)

    totals, detail = (
        dossiers.filter_by_ledger(records, name) for name in ("totals", "detail")
    )
    partition_by_facet = partial(range_partition, _LAYOUTS["facets"], ["amount"])
    partition_by_group = partial(
        range_partition, _GROUP_CLUSTERED_LAYOUT, ["amount", "count"]
    )
    return {
        "facets": explorer.group_detail(
            totals, detail, factors, deal=partition_by_facet, bases=detail
        ),
        "years": dossiers.build_yearly_evidence(
            records, profiles, factors, partition_by_group
        ),
    }


def _write_records(ledger: Ledger, release: Release) -> None:
    """Write audited records, dictionary-encoding repeated strings for the shuffle and sort."""
    raw_tables = map(ledger.table, ("waiver_totals", "waiver_detail"))
    layout = _LAYOUTS["records"]
    audited, n_audited = checkpoint_and_measure(
        dossiers.audit_records(*raw_tables), F.expr("count(*)")
    )
    flagged, encoder = run_concurrently(
        ledger.spark,
        partial(dossiers.with_membership, audited),
        partial(DictionaryEncoder.of, audited, _DICTIONARY_ENCODED_COLUMNS),
    )

    def write_sorted(name: str, records: DataFrame, n_rows: int) -> None:
        encoded = encoder.shorten(records.drop("is_member"))
        sorted_records = layout.in_ranges(encoded, n_rows).sortWithinPartitions(
            *layout.cluster_by
        )
        release.write(name, encoder.restore(sorted_records), layout, True)

    def write_unmatched() -> None:
        write_sorted(
            _STRAYS,
            *checkpoint_and_measure(flagged.where("NOT is_member"), F.expr("count(*)")),
        )

    write_members = partial(
        write_sorted, "records", flagged.where("is_member"), n_audited
    )
    run_concurrently(ledger.spark, write_members, write_unmatched)


def write_dossiers(ledger: Ledger, release: Release) -> None:
    """Write all dossier parts, clustered by group, and the profile search index."""
    release.notes["side_inputs"], _, _ = run_concurrently(
        ledger.spark,
        partial(_compute_side_input_digests, ledger),
        partial(ledger.keep, "factors"),
        partial(_write_records, ledger, release),
    )
    records = release.read("records")
    profiles = sectors.rank_profiles(_build_profiles(ledger, records))

    def write_part(part: str, df: DataFrame) -> None:
        layout = _LAYOUTS[part]
        release.write(part, df.sortWithinPartitions(*layout.cluster_by), layout, True)

    write_tasks = (
        partial(write_part, *item)
        for item in _aggregate_facets_and_years(
            records, profiles, ledger.factors
        ).items()
    )
    run_concurrently(
        ledger.spark, partial(_PROFILES.write, release, profiles), *write_tasks
    )


def restate_dossiers(store: Store, ledger: Ledger) -> Release:
    """Merge unprocessed downloads from ``ledger`` into the stored dossiers.

    A change in sector rules or prices triggers a full refresh. If nothing has changed, no release
    is published.
    """
    latest = store.latest()
    if _STRAYS not in latest:
        raise WrongStoreError(
            f"{store.root} lacks tables that updates need; publish it again"
        )
    validated, digests = run_concurrently(
        ledger.spark,
        partial(judge_new_downloads, latest, ledger.table("ledger_files")),
        partial(_compute_side_input_digests, ledger),
    )
    needs_full_refresh = digests != latest.notes["side_inputs"]
    if not needs_full_refresh and validated.isEmpty():
        return latest
    restatements = checkpoint(dossiers.audit_restatements(validated))
    download_tables = {
        _RESTATING: restatements,
        "quarantine_downloads": intake.get_rejected_records(validated),
    }
    groups = (
        None
        if needs_full_refresh
        else _find_restated_groups(latest, validated, restatements)
    )
    with store.publish(carry_over=True) as release:
        release.notes["side_inputs"] = digests
        if _PUBLISHED not in release:
            release.alias(_PUBLISHED, "records")
        store_downloads(release, validated, download_tables)
        _recompute_dossiers(
            ledger, release, groups, _find_stale_record_keys(latest, release, groups)
        )
    return release


def _find_restated_groups(
    previous: Release, validated: DataFrame, restatements: DataFrame
) -> Lookup:
    """Return the groups in the new downloads or in the file versions they supersede."""
    if _RESTATING in previous:
        file_names = Lookup.measure(
            validated.where("record_no = 1").select("file_name")
        )
        restatements = restatements.unionByName(
            deltas.filter_by_keys(previous.read(_RESTATING), file_names)
        )
    return Lookup.measure(restatements.select("group_id").distinct())


def _find_stale_record_keys(
    previous: Release, release: Release, groups: Lookup | None
) -> Lookup:
    """Return the (ledger, recipient, year) keys in ``groups`` whose records may have changed.

    All other records are unchanged: their recipient was already a member, membership is never
    revoked, and neither release restates them.
    """
    restatements = union_all(
        rel.read(_RESTATING) for rel in (previous, release) if _RESTATING in rel
    )
    if groups:
        restatements = deltas.filter_by_keys(restatements, groups)
    records = union_all([restatements, read_by_cluster_keys(release, _STRAYS, groups)])
    return Lookup.measure(records.select("ledger", *intake.RESTATED_KEY).distinct())


def _recompute_dossiers(
    ledger: Ledger, release: Release, groups: Lookup | None, stale_keys: Lookup
) -> None:
    """Recompute dossiers from the stored records for ``groups``, or for all groups if None."""
    published = union_all(
        read_by_cluster_keys(release, name, groups) for name in (_PUBLISHED, _STRAYS)
    )
    restatements = release.read(_RESTATING)
    if groups:
        restatements = deltas.filter_by_keys(restatements, groups)
    effective_records = checkpoint(
        dossiers.get_effective_records(published, restatements)
    )
    ledger.keep("factors")
    records = (
        dossiers.with_membership(effective_records).where("is_member").drop("is_member")
    )
    profiles = checkpoint(_build_profiles(ledger, effective_records))

    def merge_and_rerank_profiles() -> None:
        stored = release.read("profile").drop("rank_no")
        merged = deltas.replace_rows(stored, groups, profiles) if groups else profiles
        _PROFILES.update(release, sectors.rank_profiles(merged))

    def replace_part(part: str, df: DataFrame) -> None:
        keys_to_compare = stale_keys if part == "records" else None
        replace_by_cluster_keys(
            release, part, groups, df, ["group_id", *PARTS[part]], keys_to_compare
        )

    parts = {
        "records": records,
        **_aggregate_facets_and_years(records, profiles, ledger.factors),
    }
    run_concurrently(
        ledger.spark,
        merge_and_rerank_profiles,
        *(partial(replace_part, *item) for item in parts.items()),
    )


def publish_company_dossiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF_MONTH,
) -> DataFrame:
    """Publish every group's dossier and return the yearly figures with their sources and caveats.

    A dossier contains the group's profile, its amounts by member, year and legal basis, and all of
    its members' source records with their audit findings.
    """
    with Store(spark, out_dir, STORE_KIND).publish() as release:
        write_dossiers(Ledger(spark, data_dir, as_of), release)
    return release.read("years")


def _load_published_dossiers(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Dossiers:
    store = Store(spark, out_dir, STORE_KIND)
    if not store.latest().version:
        publish_company_dossiers(spark, data_dir, store.root)
    return Dossiers(spark, store.root)


def update_dossiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF_MONTH,
) -> DataFrame:
    """Apply restatements, sector rules and prices to stored dossiers and return the yearly figures.

    Updates are idempotent and independent of batching: the dossiers and their index give the same
    results as a full rebuild from the restated ledgers. An empty store is first initialised from
    the ledgers.
    """
    store = Store(spark, out_dir, STORE_KIND)
    if not store.latest().version:
        publish_company_dossiers(spark, data_dir, store.root, as_of)
    return restate_dossiers(store, Ledger(spark, data_dir, as_of)).read("years")


def dossier_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group_ids: Sequence[str] = (),
) -> DataFrame:
    """Return the stored source records and audit findings for ``group_ids`` (default: all groups).

    ``data_dir`` is read only to initialise an empty ``out_dir``.
    """
    published = _load_published_dossiers(spark, data_dir, out_dir)
    return (
        published.open("records", group_ids)
        if group_ids
        else published.release.read("records")
    )


def search_dossiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    texts: Sequence[str] = GROUP_SEARCHES,
) -> DataFrame:
    """Search the stored dossier index for company groups by ID, name, sector or activity.

    ``data_dir`` is read only to initialise an empty ``out_dir``.
    """
    return _load_published_dossiers(spark, data_dir, out_dir).search(texts)
