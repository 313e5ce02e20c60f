"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
is logarithmic in path length, and the edge count never increases. The root of a giant component is a
hot key, so both joins are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from tillhouse.operators.joins import salted_join
from tillhouse.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the smallest node in its component.

    Root nodes and isolated nodes have no row in the result.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(edges.where("node != root").distinct())
    num_edges = edges.count()
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, num_edges), num_edges))
    return edges


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smaller")
    )
    joined = salted_join(edges, min_neighbours, ["root"], ["node"], "left", max_edges)
    return joined.selectExpr("node", "coalesce(smaller, root) AS root").distinct()


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = salted_join(edges, min_neighbours, ["node"], ["root"], at_most=max_edges)
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: each non-root node has one edge, to a root, and no root has an edge to a smaller node."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS outgoing), struct(root AS id, 0 AS outgoing)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("all")
    )
    return degrees.where("outgoing > 0 AND all > 1").isEmpty()
