"""Typical recipient profiles, found by clustering groups on their mechanism shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.kmeans import refine_clusters
from forgone.functions.money import money_sum
from forgone.functions.picks import max_by_with_tiebreak
from forgone.session import checkpoint


def compute_mechanism_shares(item_amounts: DataFrame) -> DataFrame:
    """Build a sparse ``vector`` per group: each mechanism's share of its positive lifetime sums."""
    return (
        item_amounts.groupBy("group_id", "mechanism")
        .agg(money_sum().alias("amount"))
        .where("amount > 0")
        .groupBy("group_id")
        .agg(
            max_by_with_tiebreak("mechanism", "amount", "mechanism").alias(
                "main_mechanism"
            ),
            F.expr("sort_array(collect_list((mechanism, amount))) AS parts"),
            F.expr("double(sum(amount)) AS total"),
        )
        .selectExpr(
            "group_id",
            "main_mechanism",
            "transform(parts, p -> (p.mechanism AS feature, p.amount / total AS weight)) AS vector",
        )
    )


def cluster_by_mechanism_shares(
    shares: DataFrame, n_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Return groups with ``cluster_no`` and ``distance``, and each cluster's size and centroid.

    K-means is initialized with one cluster for each of the most frequent main mechanisms and one
    for the rest, so the profiles are deterministic.
    """
    shares = checkpoint(shares)
    top_mechanisms = (
        shares.groupBy("main_mechanism")
        .count()
        .orderBy(F.desc("count"), "main_mechanism")
        .take(n_clusters - 1)
    )
    seeds = F.lit([row["main_mechanism"] for row in top_mechanisms]).cast(
        "ARRAY<STRING>"
    )
    initial_cluster = F.array_position(seeds, F.col("main_mechanism")).cast("int")
    assignments, centroids = refine_clusters(
        shares.withColumn("cluster_no", initial_cluster), n_clusters
    )
    return assignments.drop("vector"), centroids.toDF(
        "cluster_no", "n_groups", "mechanism", "mean_share"
    )
