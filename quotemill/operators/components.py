"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import split_join
from quotemill.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of an undirected graph with its ``component``, the smallest node reachable from it.

    ``edges`` must have two columns of the same orderable type, with no nulls or self-loops.
    """
    src_col, dst_col = edges.columns
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("target"),
    )
    current_edges = materialize(oriented.distinct())
    while not _is_star_forest(current_edges):
        large_star_edges = materialize(_large_star(current_edges))
        release(current_edges)
        current_edges = materialize(_small_star(large_star_edges))
        release(large_star_edges)
    nodes = current_edges.select(
        F.explode(F.array("node", "target")).alias("node"), "target"
    )
    return nodes.distinct().withColumnRenamed("target", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf (one outgoing edge, none incoming) or a root (none outgoing)."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "target")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == 0).alias("out"), F.count("*").alias("total")
    )
    return degrees.filter((F.col("out") > 0) & (F.col("total") > 1)).isEmpty()


def _get_min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if any."""
    min_targets = _get_min_targets(edges).withColumnRenamed("node", "target")
    joined = split_join(edges, min_targets, ["target"], "left")
    return joined.select("node", F.coalesce("smallest", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all of its other targets, to its smallest target."""
    joined = split_join(edges, _get_min_targets(edges), ["node"], "left")
    new_source = F.when(F.col("target") == F.col("smallest"), F.col("node")).otherwise(
        F.col("target")
    )
    return joined.select(
        new_source.alias("node"), F.col("smallest").alias("target")
    ).distinct()
