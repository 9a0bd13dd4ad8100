"""Rule-based classification of recipients into editorial sectors, and reclassification impact."""

from pyspark.sql import DataFrame, SparkSession

from forgone.errors import require_empty
from forgone.operators import labels, sectors
from forgone.operators.worklist import build_research_worklist
from forgone.plans.ledger import Ledger


def classify_industry_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry code with its activity, sector, matching rule and description."""
    ledger = Ledger(spark, data_dir)
    return sectors.classify_codes(ledger.totals, ledger.label_maps)


def sibling_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company groups whose establishments with an industry code all share one activity."""
    ledger = Ledger(spark, data_dir)
    return sectors.find_group_consensus(ledger.entities, ledger.label_maps)


def classify_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each establishment a sector by industry code, curated override or group consensus."""
    ledger = Ledger(spark, data_dir)
    ledger.keep_entities("industry_code")
    return ledger.classes.selectExpr(*sectors.CLASS_COLUMNS)


def group_sector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all company groups and report each group's main sector and sector count."""
    ledger = Ledger(spark, data_dir)
    ledger.keep_entities("legal_name", "industry_code", "total_amount")
    return sectors.rank_profiles(sectors.group_profiles(ledger.classes))


def rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prefix rules with their priority, sector and match statistics."""
    ledger = Ledger(spark, data_dir)
    return sectors.rule_catalog(ledger.entities, ledger.label_maps)


def label_migration(
    spark: SparkSession,
    data_dir: str,
    old_rules: str = sectors.PREVIOUS_RULES,
    new_rules: str = sectors.CURRENT_RULES,
) -> DataFrame:
    """Summarise how recipients and amounts are reclassified between two rule versions."""
    ledger = Ledger(spark, data_dir)
    ledger.keep_entities("industry_code", "total_amount")
    return sectors.compute_label_migration(
        ledger.classified(old_rules), ledger.classified(new_rules)
    )


def section_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts that change section when an establishment's latest code applies to all years."""
    ledger = Ledger(spark, data_dir)
    return sectors.compute_section_drift(ledger.totals, ledger.entities)


def unmapped_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return unmapped labels and the affected amounts. If ``strict``, raise when any exist."""
    ledger = Ledger(spark, data_dir)
    ledger.keep_entities("industry_code", "total_amount")
    missing_df = labels.find_all_missing_labels(
        ledger.classes, ledger.dim_item, ledger.totals, ledger.label_maps
    )
    if strict:
        require_empty(missing_df, "The dictionaries lack labels that are in use")
    return missing_df


def unidentified_worklist(
    spark: SparkSession, data_dir: str, target_share: float = 0.05
) -> DataFrame:
    """Rank groups for research to reduce the unclassified share of the total to ``target_share``."""
    ledger = Ledger(spark, data_dir)
    ledger.keep_entities("legal_name", "industry_code", "total_amount")
    return build_research_worklist(ledger.classes, target_share)
