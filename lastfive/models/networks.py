"""Graph analysis of the assist and teammate networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.operators.components import connected_components
from lastfive.operators.edges import (
    join_nodes,
    checkpoint_edges,
    salt_count,
    salt_edges,
)
from lastfive.operators.fixed_point import solve_fixed_point
from lastfive.operators.partitions import splittable
from lastfive.workspace import store


def assist_pagerank(
    pairs: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute PageRank over `assist_network`, with edges directed from scorer to passer.

    Every score is within the relative `tolerance` of its true value. Dangling nodes (ids that never
    score off an assist) distribute their score uniformly. This only rescales all scores, so it is
    handled by normalising at the end.
    """
    # Add zero-weight self-loops so that every node appears in the aggregation.
    edges = store(
        pairs.select("scorer_id", "passer_id", "share_of_scorer", "assists")
        .union(pairs.select("scorer_id", "scorer_id", F.lit(0.0), F.lit(0)).distinct())
        .toDF("sender", "player_id", "share", "assists")
    )
    salt_counts = edges.groupBy(F.col("sender").alias("player_id")).agg(salt_count())
    assist_totals = edges.groupBy("player_id").agg(
        F.sum("assists").alias("assists_given")
    )
    players = assist_totals.join(salt_counts, "player_id", "left").fillna({"salts": 1})
    initial_scores = store(players.withColumn("value", F.lit(1.0)))
    salted_edges = checkpoint_edges(
        store(salt_edges(edges, "sender", initial_scores.select("player_id", "salts"))),
        "sender",
    )

    contribution_sum = F.sum(F.col("share") * F.col("value"))
    next_score = (contribution_sum * damping + (1 - damping)).alias("image")
    # The largest residual divided by the base score (1 - damping) bounds every relative error.
    # Normalisation can double that error.
    error_bound = F.abs(F.col("image") - F.col("value")) * (2 / (1 - damping))

    def update_scores(nodes: DataFrame) -> DataFrame:
        source_nodes = nodes.selectExpr("player_id AS sender", "salts", "value")
        updates = (
            join_nodes(salted_edges, source_nodes, "sender")
            .groupBy("player_id")
            .agg(next_score)
        )
        return nodes.join(updates, "player_id").withColumn("error", error_bound)

    scores = solve_fixed_point(initial_scores, update_scores, tolerance)
    total_score = scores.agg(F.sum("value")).scalar()
    return scores.select(
        "player_id",
        "assists_given",
        (F.col("value") / total_score).alias("playmaker_score"),
    )


def teammate_groups(rosters: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph, labelled by their lowest player id.

    Each roster is a star graph centred on its lowest id, which avoids generating all player pairs.
    """
    roster_keys = ["game_id", "team_id"]
    hubs = rosters.groupBy(*roster_keys).agg(F.min("player_id").alias("b"))
    edges = rosters.join(splittable(hubs), roster_keys).select(
        F.col("player_id").alias("a"), "b"
    )
    components = connected_components(edges).toDF("player_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        rosters.select("player_id")
        .distinct()
        .join(components, "player_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "player_id"))
        .join(splittable(group_sizes), "group_id", "left")
        .select(
            "player_id",
            "group_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
