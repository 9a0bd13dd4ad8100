"""Audit the raw ledgers independently of anything the warehouse computes."""

from pyspark.sql import DataFrame, SparkSession

from forgone.operators import audits
from forgone.plans.ledger import Ledger
from forgone.session import checkpoint
from forgone.sources.store import Release, Store


def write_raw_audit(ledger: Ledger, release: Release) -> None:
    """Write the reconciliation, the evidence with all its raw fields, and the yearly summary.

    The raw detail is scanned twice: once to run the checks and once to extract the evidence.
    If the ledger was read from files, their names and hashes are also written.
    """
    detail = ledger.table("waiver_detail")
    totals = ledger.table("waiver_totals")
    fingerprints = checkpoint(audits.fingerprint_records(detail))
    if ledger.sources is not None:
        release.write("sources.csv", ledger.sources)
    release.write_all(
        {
            "repeats": lambda: audits.duplicate_rows(fingerprints),
            "reconciliation": audits.reconcile_sources(fingerprints, totals),
            "findings": audits.summarize_findings_by_year(fingerprints),
        }
    )
    findings, duplicates, reconciliation = map(
        release.read, ("findings", "repeats", "reconciliation")
    )
    evidence = audits.extract_evidence_records(detail, duplicates)
    summary = audits.build_audit_summary(findings, duplicates, reconciliation)
    release.write_all(
        {
            **{f"{name}_records.csv": records for name, records in evidence.items()},
            "summary.csv": summary,
            "summary.json": summary,
        }
    )


def audit_raw_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the raw ledgers to the cent, publish row-level evidence and return a yearly summary."""
    with Store(spark, out_dir).publish() as release:
        write_raw_audit(Ledger(spark, data_dir), release)
    return release.read("summary.json")
