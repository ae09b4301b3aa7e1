"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bagframe.llm.groups import with_group_aggregates
from bagframe.sources.workspace import Scratch


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other as node, node as other)))"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], ["other"], [F.min("other").alias("neighbour")]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("neighbour"), count("*").alias("degree"))
    )
    return not degrees.filter("neighbour < node and degree > 1").count()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each node in the edge list (``node``, ``other``) with ``component``, the smallest node reachable from it.

    The smallest node of each component is omitted from the output. The number of iterations grows with the logarithm
    of the component size, and no single task has to hold all of a node's edges.
    """
    oriented = edges.filter("node != other").selectExpr(
        "greatest(node, other) as node", "least(node, other) as other"
    )
    edges = scratch.store(oriented.distinct())
    while not _is_star_forest(edges):
        upward_edges = _with_min_neighbour(_symmetrize_edges(edges)).filter(
            "other > node"
        )
        large_star = scratch.store(
            upward_edges.selectExpr("other as node", "least(node, neighbour) as other")
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(other = neighbour, node, other)", "neighbour"
        )
        edges = scratch.store(small_star.toDF("node", "other").distinct())
    return edges.withColumnRenamed("other", "component")
