"""Salted joins between a static edge table and a node table that changes on each iteration.

Edges are shuffled and sorted once, so each iteration shuffles only the nodes. To avoid skew, a
high-degree node's edges are spread across several salts and the node is replicated for each salt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.operators.partitions import shuffle_partitions
from lastfive.session import setting
from lastfive.workspace import checkpoint

MAX_EDGES_PER_SALT = 100_000


def salt_count() -> Column:
    """Return an aggregate expression for the number of `salts` that a node's edges need."""
    return F.ceil(F.count("*") / MAX_EDGES_PER_SALT).cast("int").alias("salts")


def salt_edges(edges: DataFrame, key: str, salts: DataFrame) -> DataFrame:
    """Add a salt column for the join key `key`. `salts` has columns (node, salts)."""
    salt = F.pmod(F.hash(*edges.columns), F.col("salts"))
    return (
        edges.join(salts.toDF(key, "salts"), key)
        .withColumn(_salt(key), salt)
        .drop("salts")
    )


def checkpoint_edges(edges: DataFrame, key: str) -> DataFrame:
    """Checkpoint materialised, salted edges, partitioned and sorted for `join_nodes`."""
    join_keys = [key, _salt(key)]
    # A checkpoint preserves partitioning and sort order only if it was planned without AQE.
    with setting(edges.sparkSession, "spark.sql.adaptive.enabled", "false"):
        partitioned = edges.repartition(shuffle_partitions(edges), *join_keys)
        return checkpoint(partitioned.sortWithinPartitions(*join_keys))


def join_nodes(edges: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """Join node attributes onto salted edges. `nodes` must have the `key` and `salts` columns."""
    replicas = nodes.withColumn(
        _salt(key), F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    return edges.join(replicas.drop("salts").hint("merge"), [key, _salt(key)])


def _salt(key: str) -> str:
    return f"{key}_salt"
