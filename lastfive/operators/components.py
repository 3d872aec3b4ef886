"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration roughly halves path lengths, never increases the edge count, and processes a node's
neighbours with a min aggregate and a join, so it scales to long paths and high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.operators.partitions import splittable
from lastfive.operators.passes import IterationStore


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for edges (a, b), labelling each component by its smallest node.

    Isolated nodes and the smallest node of each component are omitted.
    """
    iteration_store = IterationStore()
    current_edges = iteration_store.store(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_forest_of_stars(current_edges):
        current_edges = iteration_store.store(
            _small_star(iteration_store.store(_large_star(current_edges)))
        )
    return current_edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("low", "high"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    minima = splittable(edges.groupBy("high").agg(F.min("low")).toDF("low", "least"))
    return edges.join(minima, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = splittable(edges.groupBy("high").agg(F.min("low").alias("least")))
    source = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(minima, "high")
        .select(source, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    is_unconverged = (F.min("other") < F.col("node")) & (F.count("*") > 1)
    per_node = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return per_node.where("unsettled").isEmpty()
