"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges
in few iterations even on long chains and never increases the edge count. Minima are computed by
aggregation, so a node's neighbours are never collected into a single task.
"""

from pyspark.sql import DataFrame

from tickerloom.functions import aggregate_by
from tickerloom.operators.joins import skew_safe_join
from tickerloom.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by(
        edges, ["node"], smallest="min(root)"
    ).withColumnRenamed("node", "root")
    return skew_safe_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = skew_safe_join(
        edges, aggregate_by(edges, ["node"], smallest="min(root)"), ["node"]
    )
    return with_min_neighbour.selectExpr(
        "CASE WHEN root = smallest THEN node ELSE root END AS node", "smallest AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form disjoint stars, where a node that points to a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    return (
        aggregate_by(endpoints, ["member"], tangled="any(points) AND count(*) > 1")
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``root``. Component roots have no row of their own.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return edges
