"""Group dossier tables: audited source records and their yearly aggregates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.functions.codes import extract_group_id
from forgone.functions.money import TOTAL_TYPE
from forgone.operators import audits, intake, staging
from forgone.operators.shaping import union_all
from forgone.sources.ledger_files import LAYOUTS, VERSION_COLUMNS, drop_header_records

RECORD_FINDINGS = ("negative", "sentinel", "no_code")
"""The audit findings that a staged record can have, besides ``repeated``."""

_RECORD_KEY = ["file_name", "record_no"]


def audit_records(raw_totals: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """Stage and audit the records of both ledgers, tagged with ``group_id`` and ``ledger``.

    ``findings`` lists each record's audit findings, delimited by ``|``. Duplicate detail records
    also carry the file name and record number of their first occurrence.
    """
    return _with_findings(raw_totals, raw_detail, audits.duplicate_rows(raw_detail))


def audit_restatements(validated: DataFrame) -> DataFrame:
    """Audit validated downloads like :func:`audit_records`, keeping their version columns.

    Only one file is effective per recipient and year, so duplicates are detected within each file.
    """
    totals, detail = (
        drop_header_records(validated).where(f"layout = '{layout}'")
        for layout in ("totals", "detail")
    )
    file_scoped_fingerprint = F.expr("concat(fingerprint, binary(file_name))")
    duplicates = audits.duplicate_rows(
        audits.fingerprint_records(detail).withColumn(
            "fingerprint", file_scoped_fingerprint
        )
    )
    return _with_findings(totals, detail, duplicates, *VERSION_COLUMNS)


def _with_findings(
    raw_totals: DataFrame,
    raw_detail: DataFrame,
    duplicates: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    def stage_ledger(raw: DataFrame, layout: str) -> DataFrame:
        finding_exprs = (
            F.when(F.expr(audits.FINDING_CONDITIONS[name]), name)
            for name in RECORD_FINDINGS
        )
        flagged = audits.with_value(raw).withColumn(
            "findings", F.concat_ws("|", *finding_exprs)
        )
        return staging.STAGING_FUNCTIONS[layout](
            flagged, "findings", *extra_cols
        ).withColumn("ledger", F.lit(layout))

    first_occurrence_cols = ["first_file_name", "first_record_no"]
    duplicate_lookup = Lookup.measure(
        duplicates.dropna(subset=_RECORD_KEY).select(
            *_RECORD_KEY, *first_occurrence_cols
        )
    )
    findings_sql = (
        "concat_ws('|', nvl2(first_record_no, 'repeated', NULL), nullif(findings, ''))"
    )
    detail = duplicate_lookup.annotate(
        stage_ledger(raw_detail, "detail"), _RECORD_KEY, first_occurrence_cols
    )
    detail = detail.withColumn("findings", F.expr(findings_sql))
    records = union_all([stage_ledger(raw_totals, "totals"), detail]).withColumn(
        "group_id", extract_group_id()
    )
    leading_cols = [
        "group_id",
        "tax_year",
        "ledger",
        *_RECORD_KEY,
        "entity_id",
        "amount",
        "findings",
    ]
    return records.select(
        *leading_cols, *(name for name in records.columns if name not in leading_cols)
    )


def filter_by_ledger(records: DataFrame, layout: str) -> DataFrame:
    """Filter the output of :func:`audit_records` to one ledger."""
    return records.where(F.col("ledger") == layout)


def get_effective_records(published: DataFrame, restatements: DataFrame) -> DataFrame:
    """Return the effective records, applying restatements to each ledger independently."""
    return union_all(
        intake.apply_ledger_restatements(
            filter_by_ledger(published, layout), filter_by_ledger(restatements, layout)
        )
        for layout in LAYOUTS
    )


def with_membership(records: DataFrame) -> DataFrame:
    """Add ``is_member``: a recipient is a member of its group if it has a totals record.

    Nearly all are members, so the lookup holds only non-members. ``records`` is read more than once.
    """
    recipients = records.groupBy("entity_id").agg(
        F.expr("bool_or(ledger = 'totals') AS is_member")
    )
    non_members = Lookup.measure(recipients.where("NOT is_member"))
    flagged = non_members.annotate(
        records, ["entity_id"], ["is_member"], "file_name, record_no"
    )
    return flagged.fillna(True, "is_member")


def build_yearly_evidence(
    records: DataFrame,
    profiles: DataFrame,
    factors: DataFrame,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Aggregate ledger amounts, source files and a ``needs_caveat`` flag per group and year.

    The flag is set if the ledgers disagree, a detail record is duplicated or negative, or the year
    is partial. ``partitioner`` may partition by group, optionally pre-aggregating ``amount`` and
    ``count``. Profiles are unioned in rather than joined, so that is then the only shuffle.
    """
    record_metrics = records.selectExpr(
        "group_id",
        "tax_year",
        "file_name",
        "ledger = 'detail' AS is_detail",
        "first_record_no IS NOT NULL AS is_repeat",
        "amount < 0 AS is_negative",
        "1L AS count",
        "amount",
    )
    profile_rows = profiles.selectExpr(
        "group_id", "struct(group_name, sector) AS profile"
    )
    combined = union_all([record_metrics, profile_rows])
    return (
        (partitioner(combined) if partitioner else combined)
        .groupBy("group_id", "tax_year")
        .agg(
            F.expr(
                f"CAST(sum(amount) FILTER (WHERE NOT is_detail) AS {TOTAL_TYPE}) AS totals_amount"
            ),
            F.expr(
                f"CAST(sum(amount) FILTER (WHERE is_detail) AS {TOTAL_TYPE}) AS detail_amount"
            ),
            F.expr("sum(count) AS n_records"),
            # The set size is bounded by the number of files, not the number of records.
            F.expr(
                "array_join(sort_array(collect_set(file_name)), '|') AS source_files"
            ),
            F.expr("sum(IF(is_repeat, count, 0)) AS n_repeats"),
            F.expr("sum(IF(is_detail AND is_negative, count, 0)) AS n_negative"),
            F.expr("max(profile) AS profile"),
        )
        .withColumn("profile", F.expr("max(profile) OVER (PARTITION BY group_id)"))
        .where("n_records > 0 AND profile IS NOT NULL")
        .join(F.broadcast(factors), "tax_year", "left")
        .selectExpr(
            "group_id",
            "tax_year",
            "profile.*",
            "totals_amount",
            "detail_amount",
            "totals_amount * factor AS real_amount",
            "n_records",
            "source_files",
            "n_repeats",
            "n_negative",
            """(totals_amount = detail_amount) IS NOT TRUE OR n_repeats + n_negative > 0
                OR is_partial IS TRUE AS needs_caveat""",
        )
    )
