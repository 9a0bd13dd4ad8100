"""Outlier detection and peer benchmarks for annual company group amounts."""

from pyspark.sql import DataFrame, SparkSession

from forgone.operators import outliers, sketches
from forgone.plans.ledger import Ledger
from forgone.plans.warehouse import open_layers
from forgone.session import checkpoint


def robust_z_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the robust z-score of each annual amount against the group's own history."""
    return outliers.with_history_score(
        outliers.sum_by_group_year(Ledger(spark, data_dir).totals)
    )


def robust_z_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the robust z-score of each group's annual amount within its industry section."""
    group_years_df = outliers.sum_by_group_year_with_section(
        Ledger(spark, data_dir).entity_years
    )
    return outliers.with_peer_score(checkpoint(group_years_df))


def flag_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 3.5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the group-years whose history or peer score reaches ``threshold``."""
    ledger = open_layers(spark, data_dir, warehouse_dir)
    ledger.keep_entities("legal_name", "industry_code", "total_amount")
    return outliers.flag_outliers(
        ledger.scored_group_years, ledger.group_names, threshold
    )


def median_polish_outliers(
    spark: SparkSession, data_dir: str, sweeps: int = 5
) -> DataFrame:
    """Compare each group-year with a median polish fit of group and year effects."""
    group_years_df = outliers.sum_by_group_year(Ledger(spark, data_dir).totals)
    return outliers.median_polish(group_years_df, sweeps)


def approx_peer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of group amounts per section and year."""
    group_years_df = outliers.sum_by_group_year_with_section(
        Ledger(spark, data_dir).entity_years
    )
    return sketches.estimate_peer_quantiles(checkpoint(group_years_df))
