"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
is logarithmic in path length. Neighbours are only aggregated or joined, never collected into a list,
so a high-degree node does not overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmill.operators.joins import splittable_join
from starmill.operators.staging import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    pairs = edge_list.toDF("one", "other").filter("one <> other")
    edges = materialize(
        pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return splittable_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_edges = splittable_join(edges, min_neighbours, ["high"]).selectExpr(
        "explode(array(high, low)) AS high", "lowest AS low"
    )
    return new_edges.filter("high <> low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(points) AND count(1) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
