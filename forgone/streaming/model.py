"""Running totals and master data from streams of ledger records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.functions.codes import normalise_waiver_kind
from forgone.functions.money import money_sum
from forgone.operators import dimensions, staging
from forgone.session import run_concurrently
from forgone.sources.store import Release
from forgone.sources.tables import read_table, stream_table
from forgone.streaming.sink import consume_stream

_IS_LATE = (
    r"file_name RLIKE r'\A[0-9]{4}' AND try_cast(left(file_name, 4) AS INT) > tax_year"
)


def apply_detail(rules: DataFrame, batch: DataFrame, release: Release) -> None:
    """Add a batch of raw detail records to the stored totals per year and mechanism.

    The batch is pre-aggregated so that rules are evaluated once per distinct item, not per record.
    """
    item_totals = (
        staging.stage_detail(batch)
        .withColumn("kind_short", normalise_waiver_kind())
        .groupBy("tax_year", *dimensions.RULE_INPUTS)
        .agg(
            F.expr("count(*) AS n_records"),
            money_sum().alias("amount"),
            F.expr(f"count_if({_IS_LATE}) AS n_late"),
            money_sum(where=_IS_LATE).alias("late_amount"),
        )
    )
    subtotals = dimensions.with_mechanism(item_totals, rules)
    if "mechanism_totals" in release:
        subtotals = subtotals.unionByName(
            release.read("mechanism_totals"), allowMissingColumns=True
        )
    totals = subtotals.groupBy("tax_year", "mechanism").agg(
        F.expr("sum(n_records) AS n_records"),
        money_sum().alias("amount"),
        F.expr("sum(n_late) AS n_late"),
        money_sum("late_amount").alias("late_amount"),
    )
    run_concurrently(
        release.spark,
        partial(release.write, "mechanism_totals", totals),
        partial(release.append, "quarantine", staging.quarantine(batch)),
    )


def stream_mechanism_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running totals per year and legal mechanism, with subtotals for late records."""
    rules = read_table(spark, data_dir, "mechanism_rules")
    detail = stream_table(spark, data_dir, "waiver_detail", files_per_batch)
    return consume_stream(detail, partial(apply_detail, rules), out_dir, interval).read(
        "mechanism_totals"
    )


def stream_entity_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the establishment master table from totals records that arrive out of order.

    Existing values are never overwritten by nulls or by late records from an earlier year.
    """
    totals = staging.stage_totals(
        stream_table(spark, data_dir, "waiver_totals", files_per_batch)
    )
    entities = dimensions.with_latest_attributes(
        dimensions.summarize_entities(totals)
    ).selectExpr(
        "entity_id",
        *dimensions.ENTITY_ATTRIBUTES,
        "n_records",
        "total_amount",
        "first_year",
        "last_year",
    )

    def upsert_entities(changed: DataFrame, release: Release) -> None:
        release.upsert("entities", changed, ["entity_id"])

    return consume_stream(entities, upsert_entities, out_dir, interval).read("entities")
