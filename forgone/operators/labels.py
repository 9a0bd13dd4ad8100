"""Lookups against the curated label mappings, all stored in the ``label_maps`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.defaults import UNIDENTIFIED, UNKNOWN
from forgone.distributed.lookup import Lookup
from forgone.functions.codes import NO_INDUSTRY_CODE, NO_SECTION, SECTION_DIVISIONS
from forgone.functions.money import money_sum

UNDETERMINED_THEME = "Undetermined"


def get_label_map(label_maps: DataFrame, map_name: str) -> DataFrame:
    """Return the ``map_key`` and ``map_value`` pairs of one label map."""
    return label_maps.where(F.expr("map_name") == map_name).drop("map_name")


def with_label(
    df: DataFrame,
    label_maps: DataFrame,
    map_name: str,
    key_col: str,
    output_col: str,
    default: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the label mapped to ``key_col``, falling back to ``default``."""
    joined = df.join(
        get_label_map(label_maps, map_name), F.expr(f"{key_col} = map_key"), "left"
    )
    label = F.coalesce(F.expr("map_value"), F.lit(default))
    return joined.withColumn(output_col, label).drop("map_key", "map_value")


def with_section_name(df: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Add the official name of ``section_code``. There are only 22 names, so they are broadcast."""
    names = F.broadcast(
        label_maps.where(f"map_key IN {(*SECTION_DIVISIONS, NO_SECTION)}")
    )
    return with_label(
        df, names, "section_name", "section_code", "section_name", UNKNOWN
    )


def with_sector(df: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Add the curated ``sector`` that ``activity`` maps to."""
    return with_label(
        df, label_maps, "activity_sector", "activity", "sector", UNIDENTIFIED
    )


def with_entity_sector(entities: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Add ``sector`` to establishments.

    This is a skew-aware :func:`with_sector`, since most establishments share a few activities.
    """
    sectors = Lookup.measure(
        get_label_map(label_maps, "activity_sector").toDF("activity", "sector")
    )
    labelled = sectors.attach(
        entities, ["activity"], ["sector"], spread_by="entity_id", how="left"
    )
    return labelled.fillna(UNIDENTIFIED, "sector")


def with_theme(df: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Add the policy ``theme`` that ``mechanism`` maps to."""
    return with_label(
        df, label_maps, "mechanism_theme", "mechanism", "theme", UNDETERMINED_THEME
    )


def with_entity_theme(amounts: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Add ``theme`` to establishment-level amounts.

    This is a skew-aware :func:`with_theme`, since most rows share a few mechanisms.
    """
    themes = Lookup.measure(
        get_label_map(label_maps, "mechanism_theme").toDF("mechanism", "theme")
    )
    labelled = themes.attach(
        amounts, ["mechanism"], ["theme"], spread_by="entity_id", how="left"
    )
    return labelled.fillna(UNDETERMINED_THEME, "theme")


def find_missing_labels(
    df: DataFrame, label_maps: DataFrame, map_name: str, key_col: str, amount_col: str
) -> DataFrame:
    """Return the ``key_col`` values missing from a label map, with row counts and total amounts."""
    return (
        df.groupBy(F.lit(map_name).alias("map_name"), F.expr(f"{key_col} AS map_key"))
        .agg(F.expr("count(*) AS n_rows"), money_sum(amount_col).alias("amount"))
        .join(get_label_map(label_maps, map_name), "map_key", "anti")
        .selectExpr("map_name", "map_key", "n_rows", "amount")
    )


def unthemed_mechanisms(dim_item: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Return the mechanisms in ``dim_item`` that aren't mapped to a theme."""
    return find_missing_labels(
        dim_item, label_maps, "mechanism_theme", "mechanism", "total_amount"
    )


def find_uncatalogued_codes(
    df: DataFrame, label_maps: DataFrame, amount_col: str = "amount"
) -> DataFrame:
    """Return the industry codes in ``df`` that are missing from the official catalogue."""
    coded = df.where(f"industry_code <> '{NO_INDUSTRY_CODE}'")
    return find_missing_labels(
        coded, label_maps, "industry_catalog", "industry_code", amount_col
    )


def find_all_missing_labels(
    classes: DataFrame, dim_item: DataFrame, totals: DataFrame, label_maps: DataFrame
) -> DataFrame:
    """Return activities without a sector, mechanisms without a theme and uncatalogued codes."""
    identified = classes.where(f"activity <> '{UNIDENTIFIED}'")
    return (
        find_missing_labels(
            identified, label_maps, "activity_sector", "activity", "total_amount"
        )
        .union(unthemed_mechanisms(dim_item, label_maps))
        .union(find_uncatalogued_codes(totals, label_maps))
    )
