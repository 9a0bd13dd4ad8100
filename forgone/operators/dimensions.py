"""The dimensions of the star schema: establishments, groups, industries and items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgone.defaults import UNKNOWN
from forgone.distributed.lookup import Lookup
from forgone.distributed.matching import with_first_matching_rule
from forgone.distributed.ranking import with_global_row_number
from forgone.functions.codes import (
    DECLARED,
    extract_group_id,
    get_industry_section,
    normalise_waiver_kind,
)
from forgone.functions.money import money_sum
from forgone.functions.picks import max_by_with_tiebreak
from forgone.functions.text import fold
from forgone.operators.labels import with_section_name
from forgone.operators.staging import ITEM_FIELDS

ENTITY_ATTRIBUTES = ("legal_name", "trade_name", "industry_code", "city", "state_code")
OTHER_IMPORT_BASIS = "Other import basis"

RULE_INPUTS = ("kind_short", "benefit", "legal_basis")
"""Input columns of the mechanism classification rules."""

_ITEM_ORDER = ("waiver_kind", "benefit", "legal_basis", "tax")


def summarize_entities(totals: DataFrame) -> DataFrame:
    """Aggregate records into one mergeable summary row per establishment.

    Each attribute is prefixed with its four-digit reporting year, so ``max`` returns the latest
    non-null value, with ties broken by the greatest value. Summaries of separate loads can
    therefore be merged in any order.
    """
    return merge_entity_summaries(
        totals.withColumn(
            "year_text", F.expr("lpad(string(tax_year), 4, '0')")
        ).selectExpr(
            "entity_id",
            *(f"year_text || {name} AS dated_{name}" for name in ENTITY_ATTRIBUTES),
            "1L AS n_records",
            "amount AS total_amount",
            "tax_year AS first_year",
            "tax_year AS last_year",
        )
    )


def merge_entity_summaries(summaries: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge summaries by ``entity_id``, computing any additional ``aggregates``."""
    return summaries.groupBy("entity_id").agg(
        *(F.expr(f"max(dated_{name}) AS dated_{name}") for name in ENTITY_ATTRIBUTES),
        F.expr("sum(n_records) AS n_records"),
        money_sum("total_amount").alias("total_amount"),
        F.expr("min(first_year) AS first_year"),
        F.expr("max(last_year) AS last_year"),
        *aggregates,
    )


def with_latest_attributes(summaries: DataFrame) -> DataFrame:
    """Add each establishment's group and its latest known attributes to its summary."""
    attributes = {
        name: F.expr(f"substring(dated_{name}, 5)") for name in ENTITY_ATTRIBUTES
    }
    return summaries.withColumns({"group_id": extract_group_id(), **attributes})


def list_entities(totals: DataFrame) -> DataFrame:
    """Return one row per establishment, including those with invalid ids."""
    return with_latest_attributes(summarize_entities(totals)).selectExpr(
        "entity_id",
        "group_id",
        *ENTITY_ATTRIBUTES,
        "total_amount",
        "first_year",
        "last_year",
    )


def build_entity_versions(totals: DataFrame) -> DataFrame:
    """Build each establishment's SCD Type 2 history; the last version matches :func:`list_entities`.

    A version is a run of observed years with the same forward-filled attributes. A year without
    records does not close a version, and reverting to earlier values opens a new one.
    """
    window_sql = "OVER (PARTITION BY entity_id ORDER BY tax_year)"
    forward_fill_sql = ", ".join(
        f"last({name}, true) {window_sql} AS {name}" for name in ENTITY_ATTRIBUTES
    )
    return (
        totals.groupBy("entity_id", "tax_year")
        .agg(
            *(F.max(name).alias(name) for name in ENTITY_ATTRIBUTES),
            money_sum().alias("amount"),
        )
        .selectExpr(
            "entity_id", "tax_year", "amount", f"struct({forward_fill_sql}) AS profile"
        )
        .withColumn("is_new", F.expr(f"NOT profile <=> lag(profile) {window_sql}"))
        .withColumn("version_no", F.expr(f"int(count_if(is_new) {window_sql})"))
        .groupBy("entity_id", "version_no", "profile")
        .agg(
            F.expr("min(tax_year) AS valid_from"),
            F.expr("int(count(*)) AS n_years"),
            money_sum().alias("amount"),
        )
        .selectExpr(
            "entity_id",
            "version_no",
            "profile.*",
            "valid_from",
            "lead(valid_from) OVER (PARTITION BY entity_id ORDER BY version_no) - 1 AS valid_to",
            "n_years",
            "amount",
        )
    )


def with_entity_key(entities: DataFrame, start_key: int = 0) -> DataFrame:
    """Add a dense surrogate ``entity_key``, ordered by ``entity_id``, as the first column."""
    keyed = with_global_row_number(entities, ["entity_id"], "entity_key", start_key)
    return keyed.selectExpr("entity_key", "* EXCEPT (entity_key)")


def with_section(df: DataFrame) -> DataFrame:
    """Add the official ``section_code`` derived from ``industry_code``."""
    return df.withColumn("section_code", get_industry_section())


def _largest_member_attribute(attribute: str) -> Column:
    return max_by_with_tiebreak(attribute, "total_amount", "entity_id", skip_nulls=True)


def get_group_names(entities: DataFrame) -> DataFrame:
    """Name each company group after its largest member with a non-null legal name."""
    return entities.groupBy("group_id").agg(
        _largest_member_attribute("legal_name").alias("group_name")
    )


def list_groups(entities: DataFrame) -> DataFrame:
    """Return one row per company group, taking each attribute from the largest member that has it."""
    return entities.groupBy("group_id").agg(
        _largest_member_attribute("legal_name").alias("group_name"),
        *(
            _largest_member_attribute(name).alias(name)
            for name in ("industry_code", "state_code", "city")
        ),
        F.expr("count(*) AS n_entities"),
        money_sum("total_amount").alias("total_amount"),
        F.expr("min(first_year) AS first_year"),
        F.expr("max(last_year) AS last_year"),
    )


def list_industries(totals: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Return one row per industry code in use, with its division and official section."""
    industries = (
        totals.groupBy("industry_code", "industry_desc")
        .agg(money_sum().alias("amount"))
        .groupBy("industry_code")
        .agg(
            F.expr(f"min(nullif(industry_desc, '{UNKNOWN}')) AS industry_desc"),
            money_sum().alias("total_amount"),
        )
    )
    return with_section_name(with_section(industries), label_maps).selectExpr(
        "industry_code",
        f"coalesce(industry_desc, '{UNKNOWN}') AS industry_desc",
        "substring(industry_code, 1, 2) AS division",
        "section_code",
        "section_name",
        "total_amount",
    )


def compute_item_totals(detail: DataFrame) -> DataFrame:
    """Aggregate records or subtotals by item, returning its short kind, total and ``n_rows``."""
    row_count_sql = "sum(n_records)" if "n_records" in detail.columns else "count(*)"
    items = detail.groupBy(*ITEM_FIELDS).agg(
        money_sum().alias("total_amount"), F.expr(f"{row_count_sql} AS n_rows")
    )
    return items.withColumn("kind_short", normalise_waiver_kind())


def list_items(detail: DataFrame) -> Lookup:
    """Return a lookup of distinct items with a dense ``item_key``, short kind and total."""
    item_lookup = Lookup.measure(compute_item_totals(detail))
    return item_lookup.with_usage("n_rows").numbered(_ITEM_ORDER, "item_key")


def with_mechanism(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the legal ``mechanism`` to distinct rows using the first matching rule.

    Declared waivers are matched on their benefit, without normalisation. Import waivers can only
    be classified by their legal basis, which is matched ignoring case and accents.
    """
    is_declared = f"kind_short = '{DECLARED}'"
    matched = with_first_matching_rule(
        items,
        text=F.when(F.expr(is_declared), F.expr("benefit")).otherwise(
            fold("legal_basis")
        ),
        rules=rules,
        needle=F.expr("match_text"),
        priority="rule_no",
        also=f"""rule.applies_to = IF({is_declared}, 'benefit', 'legal_basis')
            AND (rule.match_kind <> 'prefix' OR startswith(text, needle))""",
    )
    fallback = (
        f"IF({is_declared}, coalesce(benefit, '{UNKNOWN}'), '{OTHER_IMPORT_BASIS}')"
    )
    return matched.selectExpr(
        *items.columns, f"coalesce(rule.mechanism, {fallback}) AS mechanism"
    )


def build_item_dimension(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the item dimension by adding the mechanism to the rows of :func:`list_items`."""
    return with_mechanism(items, rules).selectExpr(
        "item_key", *ITEM_FIELDS, "kind_short", "mechanism", "total_amount"
    )
