"""Audits of the raw ledgers. Findings include their source location; no records are removed.

Findings can overlap, so their amounts must not be added together.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.distributed.ranking import with_global_row_number
from forgone.distributed.skew import find_duplicate_key_rows
from forgone.functions.codes import (
    NO_INDUSTRY_CODE,
    extract_file_year,
    extract_group_id,
)
from forgone.functions.money import TOTAL_TYPE, money_sum, parse_amount
from forgone.functions.text import BLANKS
from forgone.operators.shaping import union_all
from forgone.operators.staging import is_accepted, rejection_reason, stage_detail
from forgone.session import checkpoint
from forgone.sources.tables import DETAIL_FIELDS

# Placeholder id that the publisher uses for waivers it can't attribute to an entity.
SENTINEL_ID = "-3"

FINDING_CONDITIONS = {
    "negative": "value < 0",
    "sentinel": f"entity_id = '{SENTINEL_ID}'",
    "no_code": f"coalesce(btrim(industry_code, '{BLANKS}'), '') IN ('', '{NO_INDUSTRY_CODE}')",
    "unreadable": "value IS NULL",
}
"""SQL predicates that flag suspect records, evaluated on the output of :func:`with_value`."""

_FINDINGS_WITH_AMOUNT = ("negative", "sentinel", "no_code")
_RECORDS_PER_BLOCK = 65_536


def with_value(raw: DataFrame) -> DataFrame:
    """Add ``file_year`` and the parsed amount as ``value``, which is null if parsing fails."""
    return raw.withColumns(
        {"file_year": extract_file_year(), "value": parse_amount("amount")}
    )


def _fingerprint() -> Column:
    """Hash the file year and all ledger fields with SHA-256 to avoid shuffling the full text.

    The field separator is a byte that never occurs in UTF-8. Nulls are treated as empty strings.
    """
    fields = ", ".join(
        f"coalesce({field}, '')" for field in ("file_year", *DETAIL_FIELDS)
    )
    return F.expr(
        f"unhex(sha2(concat_ws(string(X'FF'), {fields}), 256)) AS fingerprint"
    )


def fingerprint_records(raw_detail: DataFrame) -> DataFrame:
    """Fingerprint each full record and keep only the raw columns needed for auditing.

    The count, duplicate and reconciliation audits accept the result in place of the raw records.
    Input that is already fingerprinted is returned unchanged.
    """
    if "fingerprint" in raw_detail.columns:
        return raw_detail
    audit_columns = ("file_name", "record_no", "entity_id", "industry_code", "amount")
    return with_value(raw_detail).select(*audit_columns, _fingerprint())


def find_suspect_rows(raw_detail: DataFrame) -> DataFrame:
    """Return one row per detail record and matching finding."""
    findings_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in FINDING_CONDITIONS.items()
    )
    return (
        with_value(raw_detail)
        .selectExpr(
            "file_name",
            "record_no",
            f"explode(array({findings_sql})) AS finding",
            "file_year",
            "entity_id",
            "legal_name",
            "value AS amount",
        )
        .where("finding IS NOT NULL")
    )


def _find_duplicate_candidates(raw_detail: DataFrame) -> DataFrame:
    """Return fingerprinted records whose file year, id and amount match another record.

    Prefiltering on three short fields drops most records before any long text is hashed or sorted.
    """
    signature = F.expr(
        "xxhash64(file_year, nvl(entity_id, ''), nvl(amount, '')) AS signature"
    )
    projected = with_value(fingerprint_records(raw_detail)).select(
        signature,
        "fingerprint",
        "file_name",
        "record_no",
        "file_year",
        "entity_id",
        "value",
    )
    return find_duplicate_key_rows(projected, "signature", "file_name, record_no").drop(
        "signature"
    )


def duplicate_rows(
    raw_detail: DataFrame, block_size: int = _RECORDS_PER_BLOCK
) -> DataFrame:
    """Return duplicates of earlier records in the same file year, with the original's location.

    Duplicates are numbered within blocks of ``block_size`` consecutive records of a file, then
    offset by a running total of the per-block counts. This avoids sending an entire duplicate
    set through a single task, however large it is.
    """
    block_keys = ["fingerprint", "file_name", "block"]
    candidates = checkpoint(_find_duplicate_candidates(raw_detail)).withColumn(
        "block", F.expr(f"record_no DIV {block_size}")
    )
    fingerprint_window = "OVER (PARTITION BY fingerprint ORDER BY file_name, block)"
    block_window = f"OVER (PARTITION BY {', '.join(block_keys)} ORDER BY record_no)"
    offsets = (
        candidates.groupBy(*block_keys)
        .agg(F.expr("count(*) AS n_copies"), F.expr("min(record_no) AS record_no"))
        .selectExpr(
            *block_keys,
            f"sum(n_copies) {fingerprint_window} - n_copies AS n_before",
            f"first(file_name) {fingerprint_window} AS first_file_name",
            f"first(record_no) {fingerprint_window} AS first_record_no",
        )
    )
    return (
        candidates.join(offsets, block_keys)
        .selectExpr(
            "file_name",
            "record_no",
            "file_year",
            "entity_id",
            f"n_before + row_number() {block_window} AS occurrence",
            "first_file_name",
            "first_record_no",
            "value AS amount",
        )
        .where("occurrence > 1")
    )


def extract_evidence_records(
    raw_detail: DataFrame, duplicates: DataFrame
) -> dict[str, DataFrame]:
    """Extract duplicate, negative and sentinel records with all raw fields in a single pass."""
    suspect_conditions = {
        name: FINDING_CONDITIONS[name] for name in ("negative", "sentinel")
    }
    conditions = {"repeated": "occurrence IS NOT NULL", **suspect_conditions}
    join_keys = ["file_name", "record_no"]
    lookup = Lookup.measure(duplicates.drop("file_year", "entity_id", "amount"))
    flagged = checkpoint(
        lookup.near(
            with_value(raw_detail),
            join_keys,
            or_if=" OR ".join(suspect_conditions.values()),
        )
        .join(lookup.side, join_keys, "left")
        .where(" OR ".join(conditions.values()))
    )
    return {
        name: flagged.where(condition).drop("file_year", "value")
        for name, condition in conditions.items()
    }


def find_duplicate_sets(raw_detail: DataFrame) -> DataFrame:
    """Return one row per duplicate set, with its excess count and amount. Supports streaming."""
    return (
        with_value(raw_detail)
        .groupBy(
            _fingerprint(), "file_year", F.expr("coalesce(entity_id, '') AS entity_id")
        )
        .agg(
            F.expr("min(struct(file_name, record_no)) AS earliest"),
            F.expr("count(*) - 1 AS n_repeats"),
            F.expr("max(value) AS value"),
        )
        .where("n_repeats > 0")
        .selectExpr(
            "fingerprint",
            "earliest.file_name AS first_file_name",
            "earliest.record_no AS first_record_no",
            "file_year",
            "entity_id",
            "n_repeats",
            f"CAST(n_repeats * value AS {TOTAL_TYPE}) AS excess_amount",
        )
    )


def compute_duplicate_impact(raw_detail: DataFrame) -> DataFrame:
    """Compute each group's total and rank before and after deduplication."""
    duplicate_counts = (
        _find_duplicate_candidates(raw_detail.where(is_accepted()))
        .groupBy("fingerprint", "entity_id", "value")
        .agg(F.expr("count(*) - 1 AS n_repeats"))
    )
    group_totals = (
        union_all([stage_detail(raw_detail), duplicate_counts])
        .groupBy(extract_group_id().alias("group_id"))
        .agg(
            money_sum().alias("amount"),
            F.expr("nvl(sum(n_repeats), 0) AS n_repeats"),
            money_sum("n_repeats * value").alias("repeat_amount"),
        )
        .withColumn(
            "net_amount", F.expr(f"CAST(amount - repeat_amount AS {TOTAL_TYPE})")
        )
    )
    ranked = with_global_row_number(
        group_totals, [F.desc("amount"), "group_id"], "rank_with"
    )
    return with_global_row_number(
        ranked, [F.desc("net_amount"), "group_id"], "rank_without"
    )


def reconcile_sources(raw_detail: DataFrame, raw_totals: DataFrame) -> DataFrame:
    """Reconcile the two ledgers to the cent, per file year and raw id. Supports streaming.

    An id present in only one ledger fails reconciliation, even if its amount is zero.
    """
    combined = union_all(
        with_value(raw).selectExpr(
            "file_year",
            "coalesce(entity_id, '') AS entity_id",
            f"coalesce(value, 0) AS {source}_amount",
        )
        for source, raw in (("detail", raw_detail), ("totals", raw_totals))
    )
    difference = "coalesce(detail_amount, 0) - coalesce(totals_amount, 0)"
    return (
        combined.groupBy("file_year", "entity_id")
        .agg(
            F.expr("sum(detail_amount) AS detail_amount"),
            F.expr("sum(totals_amount) AS totals_amount"),
        )
        .selectExpr(
            "*",
            f"CAST({difference} AS {TOTAL_TYPE}) AS difference",
            """CASE WHEN totals_amount IS NULL THEN 'detail_only'
                    WHEN detail_amount IS NULL THEN 'totals_only'
                    WHEN detail_amount <> totals_amount THEN 'differs'
                    ELSE 'ok' END AS status""",
        )
    )


def summarize_load_outcomes(raw_detail: DataFrame, entities: DataFrame) -> DataFrame:
    """Count and sum detail records by file year and load outcome (``fate``).

    The outcome is ``loaded``, a quarantine reason, or ``unknown_entity`` for an id missing from
    the totals ledger. Together they explain any difference between the raw files and the item fact.
    """
    outcome_sql = "coalesce(reason, IF(is_known, 'loaded', 'unknown_entity')) AS fate"
    return (
        with_value(raw_detail)
        .groupBy("file_year", "entity_id", rejection_reason().alias("reason"))
        .agg(F.expr("count(*) AS n_records"), money_sum("value").alias("amount"))
        .join(entities.selectExpr("entity_id", "true AS is_known"), "entity_id", "left")
        .groupBy("file_year", F.expr(outcome_sql))
        .agg(F.expr("sum(n_records) AS n_records"), money_sum().alias("amount"))
    )


def summarize_findings_by_year(raw_detail: DataFrame) -> DataFrame:
    """Count and sum detail records per file year, overall and for each finding type."""
    return (
        with_value(raw_detail)
        .groupBy("file_year")
        .agg(
            F.expr("count(*) AS n_records"),
            money_sum("value").alias("amount"),
            *(
                F.expr(f"count_if({condition}) AS n_{name}")
                for name, condition in FINDING_CONDITIONS.items()
            ),
            *(
                money_sum("value", FINDING_CONDITIONS[name]).alias(f"{name}_amount")
                for name in _FINDINGS_WITH_AMOUNT
            ),
        )
    )


def build_audit_summary(
    findings: DataFrame, duplicates: DataFrame, reconciliation: DataFrame
) -> DataFrame:
    """Summarize finding counts and amounts per file year, with an ``all`` grand total row."""
    measures = (
        "n_records",
        "amount",
        "n_repeats",
        "repeat_amount",
        *(
            column
            for name in _FINDINGS_WITH_AMOUNT
            for column in (f"n_{name}", f"{name}_amount")
        ),
        "n_unreadable",
        "n_mismatches",
    )
    aggregations = [
        (
            F.expr(f"nvl(sum({name}), 0)") if name.startswith("n_") else money_sum(name)
        ).alias(name)
        for name in measures
    ]
    combined = union_all(
        [
            findings,
            duplicates.selectExpr(
                "file_year", "1L AS n_repeats", "amount AS repeat_amount"
            ),
            reconciliation.selectExpr(
                "file_year", "bigint(status <> 'ok') AS n_mismatches"
            ),
        ]
    )
    yearly_totals = combined.groupBy("file_year").agg(*aggregations)
    return yearly_totals.union(
        yearly_totals.agg(F.expr("'all' AS file_year"), *aggregations)
    )
