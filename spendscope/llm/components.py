"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import stored, with_group_totals


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's minimum node.

    ``input_edges`` holds edge endpoints in columns ``a`` and ``b``, in either order and possibly
    duplicated. The number of iterations is logarithmic in component size. Each iteration is
    materialized, and the edges of high-degree nodes stay distributed across tasks.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = stored(edges.filter("node != root").distinct(), "components")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    edges_with_min = with_group_totals(
        symmetric_edges, "centre", "neighbour", least=(F.min, "neighbour")
    )
    return edges_with_min.filter("neighbour > centre").select(
        F.col("neighbour").alias("node"), F.least("least", "centre").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = with_group_totals(edges, "node", "root", least=(F.min, "root"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select("node", F.lit(1).alias("points")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
