"""Build regional price and GDP tables, and maintain each region's price base."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH
from forgone.operators import regional_series
from forgone.operators.prices import SERIES
from forgone.operators.shaping import union_all
from forgone.session import checkpoint
from forgone.sources.store import Store
from forgone.sources.tables import read_table


def build_macro_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build annual price and GDP tables for complete years from stored statistical responses.

    Unusable responses and missing years are reported in the same release.
    """
    documents = read_table(spark, data_dir, "series_documents")
    annual = checkpoint(regional_series.get_regional_annual_values(documents))
    tables = {f"{name}.csv": annual.where(f"series_name = '{name}'") for name in SERIES}
    with Store(spark, out_dir).publish() as release:
        release.write_all(
            {
                **tables,
                "unusable_responses.csv": regional_series.unusable_responses(documents),
                "missing_years.csv": regional_series.missing_years(documents, annual),
            }
        )
    return union_all(map(release.read, tables))


def update_price_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = AS_OF_MONTH,
) -> DataFrame:
    """Validate latest-index responses and snapshot each region's price base with its provenance.

    The previous run's bases are candidates alongside the new responses, so a region keeps its base
    until a valid response supersedes it. The selected responses are archived unchanged.
    """
    documents = read_table(spark, data_dir, "series_documents")
    responses = checkpoint(regional_series.validate_price_bases(documents, as_of))
    with Store(spark, out_dir).publish(carry_over=True) as release:
        candidates = responses
        if "archive" in release:
            archived = release.read("archive").where(
                F.expr("replace(base_month, '-')") <= as_of
            )
            archived_only = archived.join(responses, ["doc_id", "sha256"], "anti")
            candidates = responses.unionByName(archived_only)
        release.write("archive", regional_series.get_latest_price_bases(candidates))
        bases = release.read("archive").drop("status", "body_text")
        release.write("price_bases.json", bases)
    selected = bases.selectExpr("doc_id", "sha256", "true AS is_chosen")
    return responses.join(selected, ["doc_id", "sha256"], "left").selectExpr(
        "doc_id",
        "region_code",
        "status",
        "base_month",
        "base_index",
        "sha256",
        "is_chosen IS TRUE AS is_current",
    )
