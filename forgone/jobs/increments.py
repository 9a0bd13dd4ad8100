"""Incremental loads of restatements and newly published years into stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import LEDGER_YEARS
from forgone.distributed.lookup import Lookup
from forgone.distributed.ranking import with_global_row_number
from forgone.functions.codes import extract_file_year, extract_group_id
from forgone.functions.money import money_sum
from forgone.jobs.downloads import judge_new_downloads, store_downloads
from forgone.operators import dimensions, facts, intake, marts, staging
from forgone.plans.ledger import Ledger
from forgone.session import run_concurrently
from forgone.sources.store import Release, Store
from forgone.sources.tables import read_table

FACT_TABLE = "entity_year_sums"
YEARLY_LOADS = "yearly loads"
_FACT_KEY = intake.RESTATED_KEY
_RESTATED_SUMS_TABLE = "restated_sums"


def _initialise_fact_table(store: Store, ledger: Ledger) -> None:
    if FACT_TABLE not in store.latest():
        with store.publish() as release:
            release.upsert(
                FACT_TABLE,
                intake.build_restatable_fact(ledger.entity_year_sums),
                _FACT_KEY,
            )
            release.withdraw_where(FACT_TABLE, "amount IS NULL")


def _apply_restatements(release: Release, validated: DataFrame) -> None:
    """Recompute fact rows affected by the validated downloads or the versions they supersede."""
    restated_sums = intake.restated_sums(validated)
    affected_keys = restated_sums.select(_FACT_KEY)
    if _RESTATED_SUMS_TABLE in release:
        superseded = release.read(_RESTATED_SUMS_TABLE).join(
            validated.where("record_no = 1"), "file_name", "semi"
        )
        affected_keys = affected_keys.union(superseded.select(_FACT_KEY))
    store_downloads(
        release,
        validated,
        {
            _RESTATED_SUMS_TABLE: restated_sums,
            "quarantine": intake.get_rejected_records(validated),
        },
    )
    changes = intake.compute_restated_rows(
        release.read(FACT_TABLE),
        release.read(_RESTATED_SUMS_TABLE),
        affected_keys.distinct(),
    )
    release.upsert(FACT_TABLE, changes, _FACT_KEY)


def merge_restatements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending restatements into the stored recipient-by-year fact table.

    Only affected rows are written. A corrected file retracts all rows from its previous version,
    so the result matches a single full run regardless of arrival order.
    """
    ledger = Ledger(spark, data_dir)
    store = Store(spark, out_dir, kind="a restated fact")
    _initialise_fact_table(store, ledger)
    with store.publish(carry_over=True) as release:
        _apply_restatements(
            release, judge_new_downloads(release, ledger.table("ledger_files"))
        )
    return intake.with_merge_outcome(release.read(FACT_TABLE))


def restatement_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge restatements and report their impact on yearly totals and each group's rank."""
    return marts.compute_restatement_impact(
        merge_restatements(spark, data_dir, out_dir)
    )


def load_totals(store: Store, raw_totals: DataFrame) -> Release:
    """Incrementally load new totals files into the stored dimensions and yearly sums.

    Only rows affected by the new files are written. Late-arriving records are attributed to their
    own tax year.
    """
    latest = store.latest()
    if "loaded_files" in latest:
        raw_totals = raw_totals.join(latest.read("loaded_files"), "file_name", "anti")
        if raw_totals.isEmpty():
            return latest
    totals = staging.stage_totals(raw_totals)
    contributions = totals.groupBy(
        extract_group_id().alias("group_id"), extract_file_year().alias("file_year")
    ).agg(money_sum().alias("amount"))
    with store.publish(carry_over=True) as release:
        run_concurrently(
            store.spark,
            partial(_upsert_dimensions, release, totals),
            partial(_upsert_sums, release, totals),
            partial(release.append, "contributions", contributions),
            partial(release.append, "quarantine", staging.quarantine(raw_totals)),
            partial(
                release.append,
                "loaded_files",
                raw_totals.select("file_name").distinct(),
            ),
        )
    return release


def _upsert_sums(release: Release, totals: DataFrame) -> None:
    sums = facts.entity_year_sums(totals)
    if FACT_TABLE in release:
        existing_sums = release.read(FACT_TABLE).join(sums, _FACT_KEY, "semi")
        sums = facts.entity_year_sums(sums.unionByName(existing_sums))
    release.upsert(FACT_TABLE, sums, _FACT_KEY)


def _upsert_dimensions(release: Release, totals: DataFrame) -> None:
    summaries = dimensions.summarize_entities(totals)
    if "dim_entity" in release:
        existing = release.read("dim_entity")
        changed = dimensions.with_latest_attributes(
            _merge_with_surrogate_keys(summaries, existing)
        )
        members = changed.unionByName(existing.join(changed, "entity_id", "anti"))
        affected_groups = Lookup.measure(changed.select("group_id").distinct())
        groups = dimensions.list_groups(members).join(
            affected_groups.side, "group_id", "semi"
        )
    else:
        changed = dimensions.with_latest_attributes(
            dimensions.with_entity_key(summaries)
        )
        groups = dimensions.list_groups(changed)
    run_concurrently(
        release.spark,
        partial(release.upsert, "dim_entity", changed, ["entity_id"]),
        partial(release.upsert, "dim_group", groups, ["group_id"]),
    )


def _merge_with_surrogate_keys(summaries: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge entity summaries, keeping existing surrogate keys and numbering new ones after them."""
    matched = existing.join(summaries, "entity_id", "semi").select(
        "entity_key", *summaries.columns
    )
    merged = dimensions.merge_entity_summaries(
        summaries.unionByName(matched, allowMissingColumns=True),
        F.expr("max(entity_key) AS known_key"),
    )
    new_entities_first = [F.expr("known_key IS NOT NULL"), "entity_id"]
    return with_global_row_number(
        merged, new_entities_first, "next_key", first=existing.count()
    ).selectExpr("coalesce(known_key, next_key) AS entity_key", *summaries.columns)


def add_new_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = LEDGER_YEARS[-1],
) -> DataFrame:
    """Load a newly published year and return each group's added amount and merge outcome.

    An empty store is first backfilled from the other years' files, which are never read again.
    """
    raw_totals = read_table(spark, data_dir, "waiver_totals")
    store = Store(spark, out_dir, kind=YEARLY_LOADS)
    is_new = F.col("file_name").startswith(str(year))
    if "loaded_files" not in store.latest():
        load_totals(store, raw_totals.where(~is_new))
    release = load_totals(store, raw_totals.where(is_new))
    outcome = f"""CASE WHEN bool_and(file_year = '{year}') THEN 'inserted'
                       WHEN bool_or(file_year = '{year}') THEN 'updated'
                       ELSE 'untouched' END AS outcome"""
    group_changes = (
        release.read("contributions")
        .groupBy("group_id")
        .agg(
            money_sum(where=f"file_year = '{year}'").alias("added_amount"),
            F.expr(outcome),
        )
    )
    return release.read("dim_group").join(group_changes, "group_id")
