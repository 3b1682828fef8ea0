"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytospark.execution.checkpoints import materialise
from cytospark.execution.joins import Lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an edge list with two id columns.

    Each component is labelled with its minimum node id, and that root node has no row of its own.
    Each iteration points every node at its grandparent and moves its other edges up to the parents
    (Liu and Tarjan, 2019), so long paths halve in length and the edge count never grows.
    """
    while True:
        id_cols = edge_list.columns
        edges = edge_list.select(
            F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("component")
        )
        edges = materialise(edges.filter("node != component").distinct())
        non_star_nodes = _find_non_star_nodes(edges)
        if not non_star_nodes.size_bytes:
            return edges
        grandparents = Lookup(
            non_star_nodes.frame.toDF("component", "grandparent"),
            non_star_nodes.size_bytes,
        )
        joined = grandparents.join_to(
            non_star_nodes.join_to(edges, ["node"], "left"), ["component"], "left"
        )
        edge_list = joined.select(
            F.expr("if(parent != component, parent, node)").alias("lower"),
            F.coalesce("grandparent", "component").alias("upper"),
        )


def _find_non_star_nodes(edges: DataFrame) -> Lookup:
    """Return the nodes that prevent a star forest, each with its minimum neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, node, component, component, NULL) AS (node, parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"), F.count("*").alias("links")
    )
    return Lookup.of(degrees.filter("links > 1 AND parent IS NOT NULL").drop("links"))
