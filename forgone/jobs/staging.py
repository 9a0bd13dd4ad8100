"""Stage a single ledger and quarantine its invalid records."""

from pyspark.sql import DataFrame, SparkSession

from forgone.operators import staging
from forgone.sources.store import Store
from forgone.sources.tables import read_table


def _load_validated_raw(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None
) -> DataFrame:
    raw_df = read_table(spark, data_dir, table)
    with Store(spark, out_dir).publish() as release:
        release.write("quarantine", staging.quarantine(raw_df))
    return raw_df


def stage_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and cast the totals ledger, quarantining each rejected record with its reason."""
    return staging.stage_totals(
        _load_validated_raw(spark, data_dir, "waiver_totals", out_dir)
    )


def stage_detail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and cast the detail ledger, quarantining each rejected record with its reason."""
    return staging.stage_detail(
        _load_validated_raw(spark, data_dir, "waiver_detail", out_dir)
    )
