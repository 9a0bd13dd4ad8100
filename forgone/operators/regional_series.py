"""Regional annual values and price bases, parsed from stored statistics office documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.defaults import AS_OF_MONTH, LEDGER_YEARS
from forgone.distributed.ranking import first_per_key
from forgone.distributed.skew import with_group_aggregates
from forgone.functions.documents import parse_strict_json
from forgone.functions.text import parse_number_if_matches
from forgone.operators.prices import SERIES, annual_value
from forgone.session import checkpoint
from forgone.sources.series import (
    FLAT_RESPONSE_SCHEMA,
    NESTED_RESPONSE_SCHEMA,
    UNSIGNED_NUMBER,
    parse_flat_observations,
)

# The statistics office's ID for the "index level" variable.
PRICE_LEVEL_VARIABLE = "2266"
BULLETIN_TOLERANCE = 0.0001


def _filter_series_responses(documents: DataFrame) -> DataFrame:
    return documents.where(f"layout = 'flat' AND series_name IN {SERIES}")


def get_regional_annual_values(documents: DataFrame) -> DataFrame:
    """Return the complete years from the latest parseable response for each region and series.

    Gaps aren't backfilled from older responses, whose values may since have been revised.
    """
    year_expr = (
        r"IF(period_code RLIKE r'\A[0-9]{6}\z', int(left(period_code, 4)), NULL)"
    )
    annual = (
        parse_flat_observations(_filter_series_responses(documents))
        .withColumn("series_year", F.expr(year_expr))
        .groupBy("region_code", "series_name", "fetched_at", "doc_id", "series_year")
        .agg(annual_value())
    )
    latest = first_per_key(
        annual, ["region_code", "series_name"], [F.desc("fetched_at"), F.desc("doc_id")]
    )
    return latest.where(
        "series_year IS NOT NULL AND annual_value IS NOT NULL"
    ).selectExpr("region_code", "series_name", "series_year", "annual_value", "doc_id")


def unusable_responses(documents: DataFrame) -> DataFrame:
    """Return the series responses that are ``unreadable`` or ``empty`` (header only)."""
    problem_expr = """CASE
        WHEN body IS NULL OR exists(body, entry -> entry IS NULL) THEN 'unreadable'
        WHEN size(body) < 2 THEN 'empty'
    END"""
    return (
        _filter_series_responses(documents)
        .withColumn(
            "body",
            F.explode(F.array(parse_strict_json("body_text", FLAT_RESPONSE_SCHEMA))),
        )
        .selectExpr(
            "doc_id",
            "region_code",
            "series_name",
            "fetched_at",
            f"{problem_expr} AS problem",
        )
        .where("problem IS NOT NULL")
    )


def missing_years(
    documents: DataFrame, annual: DataFrame, expected_years: range = LEDGER_YEARS
) -> DataFrame:
    """Return the expected years missing from each series, for every region that has responses."""
    years_expr = f"sequence({expected_years[0]}, {expected_years[-1]})"
    return (
        _filter_series_responses(documents)
        .select("region_code")
        .distinct()
        .selectExpr("*", f"explode(array{SERIES}) AS series_name")
        .selectExpr("*", f"explode({years_expr}) AS series_year")
        .join(annual, ["region_code", "series_name", "series_year"], "anti")
    )


def validate_price_bases(documents: DataFrame, as_of: str = AS_OF_MONTH) -> DataFrame:
    """Validate each latest-index response and extract its base month and index if it is ``ok``."""
    has_valid_shape = f"""size(body) = 1 AND get(body, 0).id = '{PRICE_LEVEL_VARIABLE}'
        AND size(series) = 1 AND get(series, 0).localidade.id = region_code
        AND size(entries) = 1"""
    is_valid_month = F.expr(r"entry.key RLIKE r'\A[0-9]{4}(0[1-9]|1[0-2])\z'")
    status = (
        F.when(F.expr(f"({has_valid_shape}) IS NOT TRUE"), "bad_shape")
        .when(~is_valid_month | (F.expr("entry.key") > as_of), "bad_period")
        .when(F.expr("(level > 0) IS NOT TRUE"), "bad_value")
        .otherwise("ok")
    )
    return (
        documents.where("layout = 'nested'")
        .withColumn("body", parse_strict_json("body_text", NESTED_RESPONSE_SCHEMA))
        .selectExpr(
            "*",
            "get(get(body, 0).resultados, 0).series AS series",
            "map_entries(get(series, 0).serie) AS entries",
            "get(entries, 0) AS entry",
        )
        .withColumn("level", parse_number_if_matches("entry.value", UNSIGNED_NUMBER))
        .withColumn("status", status)
        .selectExpr(
            "doc_id",
            "region_code",
            "status",
            "IF(status = 'ok', overlay(entry.key, '-', 5, 0), NULL) AS base_month",
            "IF(status = 'ok', level, NULL) AS base_index",
            "sha2(body_text, 256) AS sha256",
            "fetched_at",
            "body_text",
        )
    )


def get_latest_price_bases(responses: DataFrame) -> DataFrame:
    """Return each region's valid response for the latest month, breaking ties by latest fetch."""
    order_by = [F.desc("base_month"), F.desc("fetched_at"), F.desc("doc_id"), "sha256"]
    return first_per_key(responses.where("status = 'ok'"), ["region_code"], order_by)


def reconcile_bulletins(index_levels: DataFrame, annual: DataFrame) -> DataFrame:
    """Check whether a bulletin's twelve monthly levels for a year average to the annual index."""
    prices = annual.where("series_name = 'prices'").drop("series_name", "doc_id")
    status_expr = f"""CASE
        WHEN n_months <> 12 THEN 'incomplete'
        WHEN annual_value IS NULL THEN 'no_annual'
        WHEN abs(bulletin_mean - annual_value) < {BULLETIN_TOLERANCE}D THEN 'ok'
        ELSE 'differs'
    END"""
    means = checkpoint(
        index_levels.where("series_year IS NOT NULL")
        .groupBy("doc_id", "series_year", "region_code")
        .agg(
            F.expr("int(count(*)) AS n_months"),
            F.expr("avg(index_value) AS bulletin_mean"),
        )
    )
    # Salt the join to the annual index to handle skew: one region may have most of the bulletins.
    join_keys = ["region_code", "series_year"]
    joined = with_group_aggregates(
        means, join_keys, [], "doc_id", lambda df: df.join(prices, join_keys)
    )
    return joined.selectExpr(*means.columns, "annual_value", f"{status_expr} AS status")
