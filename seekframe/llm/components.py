"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each node's minimum neighbor is computed
by aggregation and joined back with a salted join, so no step collects all neighbors of a node in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.llm.batches import store
from seekframe.operators.skew import salted_join


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = (
        edges.groupBy("large")
        .agg(F.min("small").alias("least"))
        .withColumnRenamed("large", "small")
    )
    joined_df = salted_join(edges, min_neighbors, ["small"], ["large"], "left")
    return joined_df.select("large", F.coalesce("least", "small").alias("small"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of those neighbors."""
    min_neighbors = edges.groupBy("large").agg(F.min("small").alias("least"))
    source_node = F.when(F.col("small") == F.col("least"), F.col("large")).otherwise(
        F.col("small")
    )
    joined_df = salted_join(edges, min_neighbors, ["large"], ["small"])
    return joined_df.select(
        source_node.alias("large"), F.col("least").alias("small")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("small", "large")).alias("is_large", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_large").alias("is_large"), F.count("*").alias("degree")
    )
    return degrees.where("is_large = 1 AND degree > 1").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum reachable node as its ``component``.

    The minimum node of each component is omitted from the result. Self-loops and edges with a null endpoint are ignored.
    """
    pairs = edge_list.toDF("one", "other").where("one != other")
    edges = store(
        pairs.select(
            F.greatest("one", "other").alias("large"),
            F.least("one", "other").alias("small"),
        )
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges).distinct())))
    return edges.toDF("node", "component")
