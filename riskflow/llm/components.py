"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from riskflow.llm.workspace import Workspace


def find_connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` in a two-column undirected edge list to ``root``, its component's smallest node.

    Every step is an aggregation or join that Spark can distribute, so no task has to hold all of a node's
    neighbours. The number of steps is logarithmic in the length of the longest path.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while not _is_star_forest(edges := workspace.store(edges.distinct(), "edges")):
        edges = workspace.store(
            _small_star(edges, _find_min_neighbours(edges, workspace)).distinct(),
            "edges",
        )
        edges = _large_star(edges, _find_min_neighbours(edges, workspace))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not itself a root."""
    endpoints = edges.select("node", lit(True).alias("leaf")).union(
        edges.select("root", lit(False))
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("leaf") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _find_min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest-neighbours"
    )


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.join(min_neighbours, "node").select(
        source_node.alias("node"), col("lowest").alias("root")
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    joined_df = edges.join(
        min_neighbours.withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))
