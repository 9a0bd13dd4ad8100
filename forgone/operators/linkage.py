"""Name-based record linkage for finding potentially related company groups.

A match is a candidate for further research, not proof of common control.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.components import connected_components
from forgone.distributed.similarity import find_similar_pairs
from forgone.distributed.skew import salted_join, with_group_aggregates
from forgone.functions.codes import extract_group_id, is_valid_id
from forgone.functions.money import money_sum
from forgone.functions.text import name_key
from forgone.session import checkpoint

MIN_KEY_LENGTH = 12
"""Minimum length for fuzzy matching. Shorter name keys are too often within two edits by chance."""


def cluster_groups_by_name(totals: DataFrame) -> DataFrame:
    """Cluster valid groups into families, the connected components formed by shared names."""
    names = checkpoint(
        totals.where(is_valid_id())
        .groupBy(extract_group_id().alias("group_id"), "legal_name")
        .agg(money_sum().alias("amount"))
        .select("group_id", name_key("legal_name").alias("name_key"), "amount")
    )
    # Link each group to the lowest group id with the same name to avoid generating all pairs.
    min_id = F.expr("min(group_id) AS hub")
    edges = with_group_aggregates(
        names.where("name_key <> ''"), ["name_key"], [min_id], "group_id"
    )
    components = connected_components(edges.select("group_id", "hub")).toDF(
        "group_id", "root"
    )
    groups = (
        names.unionByName(components, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            F.expr("coalesce(min(root), group_id) AS family_id"),
            money_sum().alias("group_amount"),
        )
    )
    family_aggs = [
        F.expr("count(*) AS n_groups"),
        money_sum("group_amount").alias("family_amount"),
    ]
    return with_group_aggregates(
        groups, ["family_id"], family_aggs, "group_id"
    ).selectExpr("group_id", "family_id", "n_groups", "group_amount", "family_amount")


def find_similar_names(
    groups: DataFrame, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Return all pairs of valid groups whose name keys have an edit distance of at most two.

    Keys are deduplicated first, so each is compared once however many groups share it.
    """
    candidates = checkpoint(
        groups.where(r"group_id RLIKE r'\A[0-9]{8}\z'").select(
            "group_id", "group_name", name_key("group_name").alias("text")
        )
    ).where(f"length(text) >= {min_length}")
    key_counts = candidates.groupBy("text").count()
    pairs = find_similar_pairs(key_counts.select("text")).union(
        key_counts.where("count > 1").selectExpr("text", "text", "0")
    )
    for side in ("a", "b"):
        side_df = candidates.selectExpr(
            f"text AS text_{side}", f"(group_id, group_name) AS {side}"
        )
        pairs = salted_join(pairs, side_df, f"text_{side}", f"{side}.group_id")
    return pairs.where("edit_distance > 0 OR a < b").selectExpr(
        "least(a, b).group_id AS group_a",
        "greatest(a, b).group_id AS group_b",
        "least(a, b).group_name AS name_a",
        "greatest(a, b).group_name AS name_b",
        "edit_distance",
    )
