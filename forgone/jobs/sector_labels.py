"""Audit sector labels and refresh them in published data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.errors import require_empty
from forgone.operators import checks, labels, sectors
from forgone.plans.ledger import Ledger
from forgone.session import checkpoint, run_concurrently
from forgone.sources.store import Release, Store


def write_label_audit(ledger: Ledger, release: Release) -> None:
    """Write all labels with their evidence, classification rules and coverage."""
    ledger.keep("entities", "industries")
    ledger.keep("classes")
    classes = ledger.classes
    label_maps = ledger.label_maps
    coverage = checkpoint(sectors.compute_label_coverage(classes))
    uncatalogued = labels.find_uncatalogued_codes(
        ledger.industries, label_maps, "total_amount"
    )
    tables = {
        "group_profiles.csv": lambda: sectors.rank_profiles(
            sectors.group_profiles(classes)
        ),
        "entity_labels.csv": classes.selectExpr(*sectors.CLASS_COLUMNS),
        "industry_codes.csv": lambda: sectors.classify_codes(
            ledger.industries, label_maps
        ),
        "rule_catalog.csv": lambda: sectors.rule_catalog(ledger.entities, label_maps),
        "coverage_by_sector.csv": coverage.where("breakdown = 'sector'"),
        "coverage_by_method.csv": coverage.where("breakdown = 'method'"),
        "summary.json": lambda: sectors.summarize_coverage(
            coverage, ledger.industries, uncatalogued
        ),
        "summary_uncatalogued_codes.json": uncatalogued.selectExpr(
            "map_key AS code", "amount"
        ),
    }
    mismatches = checks.find_mismatched_rows(classes, ledger.entities, ["entity_id"])
    run_concurrently(
        ledger.spark,
        lambda: release.write_all(tables),
        lambda: require_empty(
            mismatches, "Some establishments don't have exactly one label"
        ),
    )
    require_empty(
        release.read("summary.json").where("sector_amount <> ledger_amount"),
        "The sectors don't add up to the ledger total",
    )


def audit_sector_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every recipient, export the evidence and return the coverage of each label."""
    with Store(spark, out_dir).publish() as release:
        write_label_audit(Ledger(spark, data_dir), release)
    return release.read("coverage_by_sector.csv").union(
        release.read("coverage_by_method.csv")
    )


def _build_sector_labels(ledger: Ledger, rules: str) -> DataFrame:
    return ledger.classified(rules).selectExpr(
        "entity_id", "activity", "sector", "method"
    )


def publish_recipients(ledger: Ledger, store: Store, rules: str) -> None:
    """Publish the recipients' totals and, in a separate table, their labels under ``rules``."""
    with store.publish() as release:
        release.write_all(
            {
                "amounts": ledger.entities.selectExpr(
                    "entity_id", "industry_code", "total_amount"
                ),
                "labels": _build_sector_labels(ledger, rules).withColumn(
                    "first_activity", F.col("activity")
                ),
            }
        )


def refresh_labels(
    ledger: Ledger, store: Store, rules: str = sectors.CURRENT_RULES
) -> DataFrame:
    """Overwrite the published labels without modifying the stored amounts, and return the result.

    Raises :class:`forgone.errors.DataCheckError` and changes nothing if the published
    recipients or their industry codes no longer match the ledger.
    """
    with store.publish(carry_over=True) as release:
        amounts = release.read("amounts")
        require_empty(
            checks.find_mismatched_rows(
                amounts, ledger.entities, ["entity_id", "industry_code"]
            ),
            "The published recipients differ from the ledger's; publish them again instead",
        )
        initial_labels = release.read("labels").select("entity_id", "first_activity")
        release.write(
            "labels",
            _build_sector_labels(ledger, rules).join(initial_labels, "entity_id"),
        )
    return amounts.join(release.read("labels"), "entity_id").selectExpr(
        "* EXCEPT (first_activity)", "activity <> first_activity AS relabelled"
    )


def refresh_sector_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Relabel published recipients with the current sector rules, leaving amounts unchanged.

    If nothing is published yet, they are first published under the previous rules, so that
    the result shows which recipients the rule change relabels.
    """
    ledger = Ledger(spark, data_dir)
    store = Store(spark, out_dir)
    ledger.keep_entities("industry_code", "total_amount")
    if "amounts" not in store.latest():
        publish_recipients(ledger, store, sectors.PREVIOUS_RULES)
    return refresh_labels(ledger, store)
