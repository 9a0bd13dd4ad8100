"""Classify recipients into editorial activities and sectors, with supporting evidence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.defaults import UNIDENTIFIED
from forgone.distributed.ranking import with_global_row_number
from forgone.distributed.skew import with_group_aggregates
from forgone.functions.codes import NO_INDUSTRY_CODE, is_valid_id, get_industry_section
from forgone.functions.money import TOTAL_TYPE, money_sum
from forgone.functions.picks import max_by_with_tiebreak
from forgone.operators.facts import entity_year_sums, with_entity
from forgone.operators.labels import (
    get_label_map,
    with_entity_sector,
    with_label,
    with_sector,
)
from forgone.operators.shaping import (
    explode_breakdowns,
    rank_in_breakdown,
    cross_join_all,
)

CURRENT_RULES = "prefix_activity"
PREVIOUS_RULES = "prefix_activity_old"
NOT_IN_CATALOGUE = "Not in catalogue"
CLASS_COLUMNS = (
    "entity_id",
    "industry_code",
    "method",
    "activity",
    "sector",
    "rule",
    "evidence",
    "source_url",
)

_PREFIX_LENGTHS = (5, 3, 2)

# Only members whose own code matches a rule count toward the consensus. Their codes have at most
# five digits, which bounds the collected set regardless of group size.
_CONSENSUS_AGGREGATES = (
    "IF(min(code_activity) = max(code_activity), min(code_activity), NULL) AS shared_activity",
    "count(code_activity) AS n_voters",
    """array_join(
        sort_array(collect_set(industry_code) FILTER (WHERE code_activity IS NOT NULL)), ', '
    ) AS voter_codes""",
)


def match_codes(
    df: DataFrame, label_maps: DataFrame, rules: str = CURRENT_RULES
) -> DataFrame:
    """Add the longest ``prefix`` rule that matches ``industry_code``.

    ``code_activity`` is the rule's activity. ``code_rule`` names the rule or the reason none
    matched. Short codes are zero-padded to five digits; longer codes are invalid.
    """
    padded_expr = rf"""IF(industry_code RLIKE r'\A[0-9]{{1,5}}\z',
        nullif(lpad(industry_code, 5, '0'), '{NO_INDUSTRY_CODE}'), NULL)"""
    # Only keys of up to five digits can match, which bounds the broadcast size.
    lookup = F.broadcast(
        get_label_map(label_maps, rules).where(r"map_key RLIKE r'\A[0-9]{1,5}\z'")
    )
    matched = df.withColumn("padded", F.expr(padded_expr))
    for n in _PREFIX_LENGTHS:
        candidates = lookup.toDF(f"prefix_{n}", f"activity_{n}")
        matched = matched.join(
            candidates, F.expr(f"prefix_{n} = left(padded, {n})"), "left"
        )
    return matched.selectExpr(
        *df.columns,
        f"coalesce({', '.join(f'prefix_{n}' for n in _PREFIX_LENGTHS)}) AS prefix",
        f"coalesce({', '.join(f'activity_{n}' for n in _PREFIX_LENGTHS)}) AS code_activity",
        """CASE WHEN padded IS NULL THEN 'no_code'
                WHEN prefix IS NULL THEN 'unmapped'
                ELSE concat('prefix_', length(prefix), ':', prefix) END AS code_rule""",
    )


def classify_codes(df: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Map each distinct industry code to its activity, sector, rule and official description."""
    matched = match_codes(df.select("industry_code").distinct(), label_maps).withColumn(
        "activity", F.expr(f"coalesce(code_activity, '{UNIDENTIFIED}')")
    )
    enriched = with_label(
        matched,
        label_maps,
        "industry_catalog",
        "industry_code",
        "catalog_desc",
        NOT_IN_CATALOGUE,
    )
    return with_sector(enriched, label_maps).selectExpr(
        "industry_code", "activity", "sector", "code_rule AS rule", "catalog_desc"
    )


def find_group_consensus(entities: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Return the groups whose matched members share one activity, with their codes as evidence."""
    return (
        match_codes(entities.where(is_valid_id()), label_maps)
        .groupBy("group_id")
        .agg(*map(F.expr, _CONSENSUS_AGGREGATES))
        .where("shared_activity IS NOT NULL")
        .toDF("group_id", "activity", "n_voters", "evidence")
    )


def classify_entities(
    entities: DataFrame,
    label_maps: DataFrame,
    overrides: DataFrame,
    rules: str = CURRENT_RULES,
) -> DataFrame:
    """Add an activity and sector to each establishment, with ``method``, ``rule`` and evidence.

    A match on its own industry code takes precedence. Otherwise, an establishment with a valid ID
    falls back to its group's curated override, then to the consensus of its matched siblings.
    """
    group_overrides = overrides.selectExpr(
        "group_id AS valid_group", "struct(activity, evidence, source_url) AS curated"
    )

    def get_fallbacks(groups: DataFrame) -> DataFrame:
        unresolved = groups.where("n_voters < n_members").join(
            group_overrides, "valid_group", "left"
        )
        return unresolved.where("curated IS NOT NULL OR shared_activity IS NOT NULL")

    matched = match_codes(entities, label_maps, rules).withColumn(
        "valid_group", F.when(is_valid_id(), F.expr("group_id"))
    )
    agg_exprs = [*map(F.expr, _CONSENSUS_AGGREGATES), F.expr("count(*) AS n_members")]
    members = with_group_aggregates(
        matched, ["valid_group"], agg_exprs, "entity_id", get_fallbacks
    )
    labelled = members.selectExpr(
        *entities.columns,
        """CASE WHEN code_activity IS NOT NULL THEN 'code'
                WHEN curated IS NOT NULL THEN 'override'
                WHEN shared_activity IS NOT NULL THEN 'sibling'
                ELSE code_rule END AS method""",
        f"coalesce(code_activity, curated.activity, shared_activity, '{UNIDENTIFIED}') AS activity",
        """CASE method WHEN 'override' THEN 'override:' || valid_group
                       WHEN 'sibling' THEN 'sibling'
                       ELSE code_rule END AS rule""",
        """CASE method WHEN 'override' THEN curated.evidence
                       WHEN 'sibling' THEN voter_codes
                       ELSE industry_code END AS evidence""",
        "IF(method = 'override', curated.source_url, NULL) AS source_url",
    )
    return with_entity_sector(labelled, label_maps)


def compute_label_coverage(classifications: DataFrame) -> DataFrame:
    """Count recipients and sum their amounts per sector and per classification method."""
    return (
        explode_breakdowns(classifications, {"sector": "sector", "method": "method"})
        .groupBy("breakdown", "label")
        .agg(
            F.expr("count(*) AS n_entities"), money_sum("total_amount").alias("amount")
        )
        .withColumn("rank_no", rank_in_breakdown("amount"))
    )


def summarize_coverage(
    coverage: DataFrame, industries: DataFrame, uncatalogued: DataFrame
) -> DataFrame:
    """Summarize :func:`compute_label_coverage` in one row, with a count of uncatalogued codes."""
    return cross_join_all(
        coverage.where("breakdown = 'sector'").agg(
            F.expr("coalesce(sum(n_entities), 0) AS n_entities"),
            F.expr("count(*) AS n_sectors"),
            money_sum().alias("sector_amount"),
        ),
        industries.agg(
            F.expr("count(*) AS n_codes"),
            money_sum("total_amount").alias("ledger_amount"),
        ),
        uncatalogued.selectExpr("count(*) AS n_uncatalogued_codes"),
    )


def group_profiles(classifications: DataFrame) -> DataFrame:
    """Return each group with the labels of its largest member and its distinct sector count."""
    labels_expr = (
        "struct(legal_name AS group_name, industry_code, sector, activity, rule)"
    )
    return (
        classifications.groupBy("group_id")
        .agg(
            max_by_with_tiebreak(labels_expr, "total_amount", "entity_id").alias(
                "largest"
            ),
            # The set size is bounded by the number of editorial sectors.
            F.expr("size(collect_set(sector)) AS n_sectors"),
            money_sum("total_amount").alias("total_amount"),
        )
        .selectExpr("group_id", "largest.*", "n_sectors", "total_amount")
    )


def rank_profiles(profiles: DataFrame) -> DataFrame:
    """Add each group's ``rank_no`` by lifetime total."""
    return with_global_row_number(
        profiles, [F.desc("total_amount"), "group_id"], "rank_no"
    )


def rule_catalog(entities: DataFrame, label_maps: DataFrame) -> DataFrame:
    """List every prefix rule with its priority, sector, and matched recipient count and amount."""
    code_totals = entities.groupBy("industry_code").agg(
        F.expr("count(*) AS n_entities"), money_sum("total_amount").alias("amount")
    )
    prefix_totals = (
        match_codes(code_totals, label_maps)
        .groupBy("prefix")
        .agg(
            F.expr("sum(n_entities) AS n_entities"),
            F.expr("count(*) AS n_codes"),
            money_sum().alias("amount"),
        )
    )
    rules = get_label_map(label_maps, CURRENT_RULES).toDF("prefix", "activity")
    return (
        with_sector(rules, label_maps)
        .join(prefix_totals, "prefix", "left")
        .selectExpr(
            "prefix",
            f"{max(_PREFIX_LENGTHS)} - length(prefix) AS priority",
            "activity",
            "sector",
            "coalesce(n_entities, 0) AS n_entities",
            "coalesce(n_codes, 0) AS n_codes",
            f"CAST(coalesce(amount, 0) AS {TOTAL_TYPE}) AS amount",
        )
    )


def compute_label_migration(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count recipients and sum amounts per pair of old and new labels for the same entities."""
    old_labels = old.selectExpr(
        "entity_id", "activity AS old_activity", "sector AS old_sector"
    )
    return (
        new.withColumnsRenamed({"activity": "new_activity", "sector": "new_sector"})
        .join(old_labels, "entity_id")
        .groupBy("old_activity", "new_activity", "old_sector", "new_sector")
        .agg(
            F.expr("count(*) AS n_entities"), money_sum("total_amount").alias("amount")
        )
    )


def compute_section_drift(totals: DataFrame, entities: DataFrame) -> DataFrame:
    """Sum the yearly amounts reported under one official section but counted under another."""
    reported = totals.withColumn("reported_section", get_industry_section())
    return (
        with_entity(entity_year_sums(reported, ["reported_section"]), entities)
        .where("reported_section <> section_code")
        .groupBy(
            "tax_year", "reported_section", F.expr("section_code AS counted_section")
        )
        .agg(F.expr("count(*) AS n_entities"), money_sum().alias("amount"))
    )
