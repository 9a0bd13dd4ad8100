"""Streaming ingestion of downloaded ledger files, where corrections supersede earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.functions.money import money_sum
from forgone.jobs.downloads import judge_new_downloads, store_downloads
from forgone.operators import intake
from forgone.operators.shaping import union_all
from forgone.sources.ledger_files import LAYOUTS
from forgone.sources.store import Release
from forgone.sources.tables import stream_table
from forgone.streaming.sink import consume_stream


def apply_downloads(batch: DataFrame, release: Release) -> None:
    """Store the records of the latest download per file name and soft-delete superseded ones."""
    classified_downloads = judge_new_downloads(release, batch)
    tables = intake.build_intake_tables(classified_downloads)
    tables["download_totals"] = union_all(
        tables[f"stage_{layout}"]
        .groupBy("download_id", F.lit(layout).alias("layout"), "tax_year")
        .agg(F.expr("count(*) AS n_records"), money_sum().alias("amount"))
        for layout in LAYOUTS
    )
    store_downloads(release, classified_downloads, tables)


def stream_ledger_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest ledger files as they arrive, and return current totals per layout and tax year."""
    downloads = stream_table(spark, data_dir, "ledger_files", files_per_batch)
    release = consume_stream(downloads, apply_downloads, out_dir, interval)
    totals = release.read("download_totals")
    return totals.groupBy("layout", "tax_year").agg(
        F.expr("count(*) AS n_files"),
        F.expr("sum(n_records) AS n_records"),
        money_sum().alias("amount"),
    )
