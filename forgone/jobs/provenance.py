"""Publish outputs from downloaded files together with their provenance metadata."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import EXTRACTED_ON, RULE_VERSION
from forgone.errors import require_empty
from forgone.functions.codes import extract_file_year
from forgone.jobs.explorer import write_explorer_tables
from forgone.jobs.raw_audit import write_raw_audit
from forgone.operators import intake
from forgone.operators.shaping import explode_breakdowns, union_all
from forgone.plans.ledger import Ledger
from forgone.session import run_concurrently
from forgone.sources.ledger_files import REJECTED, get_latest_downloads
from forgone.sources.store import Store

_AUDIT_METRICS = ("n_records", "n_repeats", "n_mismatches")
_EXPLORER_METRICS = ("n_entities", "n_item_years", "n_legal_bases", "n_mechanisms")


def publish_with_provenance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule_version: str = RULE_VERSION,
    extracted_on: str = EXTRACTED_ON,
    strict: bool = False,
) -> DataFrame:
    """Publish the audit and the explorer from the latest downloads, and return their provenance.

    The audit release includes the file hashes, and the explorer release its rule version and dates,
    so each is published atomically with its metadata. Years found in only the ledger or only the
    declared coverage are reported; if ``strict``, they fail the job before it publishes anything.
    """
    inputs = Ledger(spark, data_dir)
    root = Store(spark, out_dir)
    downloads = get_latest_downloads(inputs.table("ledger_files"))
    validated = intake.validate_downloads(downloads)
    ledger = inputs.of_downloads(downloads, validated)
    gaps = _find_coverage_gaps(ledger.years, ledger.table("year_coverage"))
    if strict:
        require_empty(gaps, "The ledger and the declared coverage have different years")
    metadata = {
        "rule_version": rule_version,
        "extracted_on": extracted_on,
        "source_date": _get_source_date(ledger.sources),
    }
    with root.child("raw_audit").publish() as audit, root.child(
        "explorer"
    ).publish() as explorer:
        run_concurrently(
            spark,
            partial(write_raw_audit, ledger, audit),
            partial(write_explorer_tables, ledger, explorer, **metadata),
            partial(
                audit.write_all,
                {
                    "quarantine": intake.get_rejected_records(validated),
                    "year_gaps": gaps,
                },
            ),
        )
    return union_all(
        [
            _unpivot_entries(audit.read("sources.csv"), "file_name", ["sha256"]),
            _unpivot_entries(audit.read("summary.json"), "file_year", _AUDIT_METRICS),
            _unpivot_entries(audit.read("year_gaps"), "tax_year", ["year_gap"]),
            _unpivot_entries(
                explorer.read("summary.json"), "''", [*_EXPLORER_METRICS, *metadata]
            ),
        ]
    )


def _find_coverage_gaps(years: DataFrame, coverage: DataFrame) -> DataFrame:
    return (
        years.join(coverage, "tax_year", "full")
        .where("amount IS NULL OR first_month IS NULL")
        .selectExpr(
            "tax_year", "IF(amount IS NULL, 'coverage_only', 'ledger_only') AS year_gap"
        )
    )


def _get_source_date(sources: DataFrame) -> str | None:
    """Return the last modification date of the latest year's files."""
    last_modified = F.max(F.struct(extract_file_year(), "modified_at"))["modified_at"]
    valid_sources = sources.where(F.col("layout") != REJECTED)
    return valid_sources.agg(last_modified.cast("date").cast("string")).first()[0]


def _unpivot_entries(
    df: DataFrame, subject_expr: str, columns: Sequence[str]
) -> DataFrame:
    unpivoted = explode_breakdowns(df, dict(zip(columns, columns, strict=True)))
    return unpivoted.selectExpr(
        "breakdown entry", f"string({subject_expr}) subject", "label value"
    )
