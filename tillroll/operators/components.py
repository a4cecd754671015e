"""Connected components of a graph.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It needs about log n iterations even for long chains, never increases
the edge count, and finds each node's minimum neighbour without building adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import match
from tillroll.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given edges in columns ``a`` and ``b``.

    The root is the component's smallest node. It has no row of its own.
    """
    edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = match(edges, _min_neighbours(edges, "low"), "low", scope=())
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = match(edges, _min_neighbours(edges, "high"), "high", scope=())
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, links_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(links_down) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
