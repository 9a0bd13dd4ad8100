"""Lloyd's k-means on sparse vectors, warm-started from an existing cluster assignment.

MLlib's DataFrame estimator only supports random initialisation. A warm start makes the result
reproducible and never worse than the initial assignment. Centroids are stored in a DataFrame, so
the number of features is unbounded; only two numbers per cluster are collected to the driver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.lookup import Lookup
from forgone.session import checkpoint_and_measure

_ROUNDING_TOLERANCE = 1e-12


def refine_clusters(points: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Reassign ``cluster_no`` (0 to k-1) until convergence, and add each point's ``distance``.

    ``points`` must have a non-empty ``vector`` of ``feature`` and ``weight`` pairs, and its other
    columns must identify a point. An empty cluster is reseeded with the point farthest from its
    centroid, so a cluster stays empty only if there are fewer than ``k`` distinct points.

    Also returns the centroids: ``cluster_no``, ``n_points``, ``feature`` and its non-zero ``mean``.
    """
    is_misassigned = f"gaps[cluster_no] > array_min(gaps) + {_ROUNDING_TOLERANCE}"
    nearest = f"IF({is_misassigned}, int(array_position(gaps, array_min(gaps))) - 1, cluster_no)"
    metrics = f"struct(count_if({is_misassigned}), max(struct(array_min(gaps), xxhash64(vector))))"
    while True:
        sums, sizes, sq_norms = _compute_cluster_stats(points, k)
        scored, (n_misassigned, farthest) = checkpoint_and_measure(
            _with_squared_distances(points, sums, sizes, sq_norms), F.expr(metrics)
        )
        next_cluster = nearest
        if 0 in sizes and farthest and farthest[0] > _ROUNDING_TOLERANCE:
            next_cluster = (
                f"IF(xxhash64(vector) = {farthest[1]}L, {sizes.index(0)}, {nearest})"
            )
        elif not n_misassigned:
            distance = F.expr("sqrt(greatest(gaps[cluster_no], 0D))")
            return scored.withColumn("distance", distance).drop(
                "gaps"
            ), _compute_centroids(sums, sizes)
        points = scored.withColumn("cluster_no", F.expr(next_cluster)).drop("gaps")


def _compute_cluster_stats(
    points: DataFrame, k: int
) -> tuple[Lookup, list[int], list[float]]:
    """Return the per-cluster feature sums, cluster sizes and squared centroid norms."""
    sums = Lookup.measure(
        points.selectExpr("cluster_no", "posexplode(vector) AS (pos, entry)")
        .groupBy("entry.feature")
        .agg(
            *(
                F.expr(f"sum(IF(cluster_no = {n}, entry.weight, 0)) AS sum_{n}")
                for n in range(k)
            ),
            *(
                F.expr(f"count_if(cluster_no = {n} AND pos = 0) AS n_{n}")
                for n in range(k)
            ),
        )
    )
    agg_exprs = (
        f"struct(nvl(sum(n_{n}), 0), sum(sum_{n} * sum_{n}))" for n in range(k)
    )
    cluster_stats = sums.rows.selectExpr(*agg_exprs).first()
    sq_norms = [
        sum_squares / size**2 if size else math.inf
        for size, sum_squares in cluster_stats
    ]
    return sums, [size for size, _ in cluster_stats], sq_norms


def _with_squared_distances(
    points: DataFrame, sums: Lookup, sizes: list[int], sq_norms: list[float]
) -> DataFrame:
    """Add squared distances to all centroids, using only the features present in each point."""
    means = ", ".join(f"sum_{n} / {max(size, 1)}" for n, size in enumerate(sizes))
    keys = [column for column in points.columns if column != "vector"]
    sq_dists = F.aggregate(
        "entries",
        F.lit(sq_norms),
        lambda acc, entry: F.zip_with(
            acc,
            entry.means,
            lambda dist, mean: dist + entry.weight * (entry.weight - 2 * mean),
        ),
    )
    return (
        points.selectExpr(*keys, "inline(vector)")
        .join(sums.side, "feature")
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sort_array(collect_list((feature, weight, array({means}) means))) entries"
            )
        )
        .select(
            *keys,
            F.expr("transform(entries, e -> (e.feature, e.weight)) vector"),
            sq_dists,
        )
        .toDF(*keys, "vector", "gaps")
    )


def _compute_centroids(sums: Lookup, sizes: list[int]) -> DataFrame:
    stack_args = ", ".join(f"{n}, {size}L, sum_{n}" for n, size in enumerate(sizes))
    unpivot_expr = f"stack({len(sizes)}, {stack_args}) AS (cluster_no, n_points, total)"
    return (
        sums.rows.selectExpr("feature", unpivot_expr)
        .where("total <> 0")
        .selectExpr("cluster_no", "n_points", "feature", "total / n_points AS mean")
    )
