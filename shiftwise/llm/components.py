"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise import runtime
from shiftwise.llm.columns import aggregate_by_key


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_by_key(
        edges, ["high"], F.min("low").alias("least")
    ).withColumnRenamed("high", join_key)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    joined_df = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = edges.join(_min_neighbours(edges, "high"), "high")
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("degree")
    )
    return degrees_df.where("points_down = 1 and degree > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Steps use aggregations and joins, so no task collects a node's adjacency list. Each iteration is checkpointed.
    """
    oriented_edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("high"),
        F.least(*input_edges.columns).alias("low"),
    )
    edges = runtime.checkpoint(oriented_edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = runtime.checkpoint(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
