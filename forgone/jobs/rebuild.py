"""Single entry point for rebuilding the warehouse, audits and exports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone import __version__
from forgone.defaults import AS_OF_MONTH
from forgone.functions.money import money_sum
from forgone.jobs.composition import write_composition_and_cost
from forgone.jobs.explorer import write_explorer_tables
from forgone.jobs.raw_audit import write_raw_audit
from forgone.jobs.real_terms import write_real_terms_report
from forgone.jobs.sector_labels import write_label_audit
from forgone.jobs.warehouse import write_warehouse
from forgone.operators.prices import flag_stale_factors
from forgone.operators.shaping import union_all
from forgone.plans.ledger import LEDGER_TABLES, Ledger
from forgone.plans.warehouse import Warehouse
from forgone.session import run_concurrently
from forgone.sources.publisher import PublisherFiles
from forgone.sources.side_files import files_fingerprint
from forgone.sources.store import Release, Store

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A stage of the rebuild and the input tables it reads directly."""

    name: str
    write: Callable[[Ledger, Release], None]
    inputs: tuple[str, ...]

    def run(self, ledger: Ledger, root: Store) -> Release:
        """Publish the stage, unless its latest release was built from the same inputs."""
        paths = [ledger.location(name) for name in self.inputs]
        lineage = {
            "library": __version__,
            "files": files_fingerprint(ledger.spark, set(paths)),
        }
        if isinstance(ledger, Warehouse):
            lineage["warehouse"] = ledger.release.version
        if ledger.files and ledger.files.headings:
            lineage["headings"] = dict(ledger.files.headings)
        if "year_coverage" in self.inputs:
            lineage["as_of"] = ledger.as_of
        store = root.child(self.name)
        latest = store.latest()
        if latest.notes.get("made_from") == lineage:
            _log.info("Stage %s is up to date in %s", self.name, latest.version)
            return latest
        with store.publish() as release:
            self.write(ledger, release)
            release.notes["made_from"] = lineage
        return release


_RULE_TABLES = ("mechanism_rules", "label_maps")
_LABEL_TABLES = ("label_maps", "group_overrides")
_PRICE_TABLES = ("macro_series", "year_coverage")

WAREHOUSE = Stage(
    "warehouse", write_warehouse, (*LEDGER_TABLES, *_RULE_TABLES, "macro_series")
)
RAW_AUDIT = Stage("raw_audit", write_raw_audit, LEDGER_TABLES)
FROM_WAREHOUSE = (
    Stage("label_audit", write_label_audit, _LABEL_TABLES),
    Stage("explorer", write_explorer_tables, (*_LABEL_TABLES, "macro_series")),
    Stage("real_terms", write_real_terms_report, (*_LABEL_TABLES, *_PRICE_TABLES)),
    Stage(
        "composition",
        write_composition_and_cost,
        ("label_maps", "budget_cells", *_PRICE_TABLES),
    ),
)


def rebuild_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF_MONTH,
    files_dir: str | None = None,
    headings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the warehouse, audits and exports, and return a comparison of their yearly totals.

    Each stage has its own store in ``out_dir``. A rerun executes only the stages that didn't
    finish or whose inputs changed. The notes of the ``publication`` store record each stage's
    release version and whether the set is ``publishable``. If ``files_dir`` is given, the ledgers
    are read from the CSV files in that directory, and ``headings`` optionally maps their column
    headers to the ledger fields.
    """
    raw = Ledger(spark, data_dir, as_of)
    root = Store(spark, out_dir)
    if files_dir:
        raw = raw.of_files(PublisherFiles(files_dir, headings))
    releases: dict[str, Release] = {}

    def run_stage(stage: Stage, ledger: Ledger) -> None:
        releases[stage.name] = stage.run(ledger, root)

    run_concurrently(
        spark, partial(run_stage, WAREHOUSE, raw), partial(run_stage, RAW_AUDIT, raw)
    )
    warehouse = Warehouse(releases[WAREHOUSE.name], data_dir, as_of)
    run_concurrently(
        spark, *(partial(run_stage, stage, warehouse) for stage in FROM_WAREHOUSE)
    )

    factors_by_stage = {
        name: release.read("factors.json")
        for name, release in releases.items()
        if "factors.json" in release
    }
    with root.child("publication").publish() as publication:
        publication.write_all(
            {
                "yearly_totals": _compare_yearly_totals(releases),
                "factor_checks": flag_stale_factors(
                    factors_by_stage, warehouse.factors, warehouse.years
                ),
            }
        )
        failed_checks = publication.read("factor_checks").where("NOT can_publish")
        publication.notes["publishable"] = failed_checks.isEmpty()
        publication.notes["stages"] = {
            name: release.version for name, release in releases.items()
        }
    if not publication.notes["publishable"]:
        _log.warning("Not publishable; see %s", publication.path("factor_checks"))
    return publication.read("yearly_totals")


def _compare_yearly_totals(releases: dict[str, Release]) -> DataFrame:
    def read_amounts(stage: str, table: str, expression: str) -> DataFrame:
        return releases[stage].read(table).selectExpr("tax_year", expression)

    combined = union_all(
        [
            read_amounts("warehouse", "mart_year", "amount AS in_warehouse"),
            read_amounts(
                "real_terms", "annual_real_series.json", "real_amount AS in_report"
            ),
            read_amounts(
                "composition", "item_series", "nominal_amount AS in_composition"
            ),
            read_amounts("explorer", "cube", "amount AS in_cube"),
        ]
    )
    return (
        combined.groupBy("tax_year")
        .agg(
            F.expr("max(in_warehouse) AS warehouse_amount"),
            F.expr("max(in_report) AS report_real"),
            money_sum("in_composition").alias("composition_amount"),
            F.expr("coalesce(sum(in_cube), 0) AS cube_amount"),
        )
        .where("warehouse_amount IS NOT NULL")
        .withColumn("agrees", F.expr("warehouse_amount = composition_amount"))
    )
