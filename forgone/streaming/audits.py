"""Streaming audits for duplicate records and reconciliation breaks between the two ledgers."""

from pyspark.sql import DataFrame, SparkSession

from forgone.operators import audits
from forgone.sources.store import Release
from forgone.sources.tables import stream_table
from forgone.streaming.sink import consume_stream

_BREAK_KEY = ["file_year", "entity_id"]


def stream_repeat_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one alert per set of duplicate detail records, regardless of when they arrive."""
    alerts = audits.find_duplicate_sets(
        stream_table(spark, data_dir, "waiver_detail", files_per_batch)
    )

    def upsert_alerts(changed: DataFrame, release: Release) -> None:
        release.upsert("alerts", changed, ["fingerprint"])

    return (
        consume_stream(alerts, upsert_alerts, out_dir, interval)
        .read("alerts")
        .drop("fingerprint")
    )


def get_unresolved_breaks(release: Release) -> DataFrame:
    """Return the stored reconciliation breaks that later records haven't resolved."""
    return release.read("breaks").where("status <> 'ok'")


def apply_balances(changed: DataFrame, release: Release) -> None:
    """Upsert new, changed and resolved breaks. Balanced rows with no open break are skipped."""
    updates = changed.where("status <> 'ok'")
    if "breaks" in release:
        open_breaks = get_unresolved_breaks(release).selectExpr(
            *_BREAK_KEY, "true AS was_open"
        )
        joined_df = changed.join(open_breaks, _BREAK_KEY, "left")
        updates = joined_df.where("status <> 'ok' OR was_open").drop("was_open")
    release.upsert("breaks", updates, _BREAK_KEY)


def stream_reconcile_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Reconcile the two ledgers continuously, and return the breaks that are still open."""
    balances = audits.reconcile_sources(
        stream_table(spark, data_dir, "waiver_detail", files_per_batch),
        stream_table(spark, data_dir, "waiver_totals", files_per_batch),
    )
    return get_unresolved_breaks(
        consume_stream(balances, apply_balances, out_dir, interval)
    )
