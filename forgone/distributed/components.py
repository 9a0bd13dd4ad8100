"""Connected components of a graph given as an edge list.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows, and a chain
of n nodes needs about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgone.distributed.skew import with_group_aggregates
from forgone.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` must have two non-null columns of the same orderable type.
    """
    directed_edges = checkpoint(
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.expr("least(node, min(neighbour)) AS lowest")
    return (
        with_group_aggregates(
            _symmetrise_edges(edges), ["node"], [min_node], "neighbour"
        )
        .where("neighbour > node")
        .selectExpr("neighbour AS node", "lowest AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        with_group_aggregates(edges, ["node"], [F.expr("min(root) AS lowest")], "root")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    is_violation = F.expr("count(*) > 1 AND min(neighbour) < node AS is_tangled")
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(is_violation)
        .where("is_tangled")
        .isEmpty()
    )
