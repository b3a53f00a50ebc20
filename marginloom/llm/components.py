"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from marginloom.operators.relational import join_lookup
from marginloom.sources.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in an edge list to its `root`, the smallest node in its component.

    The number of iterations is logarithmic in the component size. A node's neighbours are only ever
    aggregated to their minimum, so there is no limit on node degree.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    while True:
        edges = checkpoint(edges.where("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """For each node (`centre`), compute its `degree` and the minimum of it and its neighbours (`least`)."""
    return (
        edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")
        .groupBy("centre")
        .agg(
            count("*").alias("degree"),
            least(F.min("neighbour"), "centre").alias("least"),
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return _aggregate_neighbours(edges).where("least < centre AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _aggregate_neighbours(edges).select(
        col("centre").alias("root"), "least"
    )
    return join_lookup(edges, min_neighbours, ["root"]).select(
        "node", col("least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return join_lookup(edges, min_neighbours, ["node"]).select(
        src.alias("node"), col("least").alias("root")
    )
