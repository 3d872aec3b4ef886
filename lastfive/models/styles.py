"""Playing styles: standardised box-score profiles, nearest-neighbour search and clustering."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastfive.functions.common import has_multiple_values
from lastfive.operators.neighbours import nearest_neighbours
from lastfive.workspace import checkpoint, store

STATS = (
    "points",
    "threes_made",
    "rebounds",
    "assists",
    "steals",
    "blocks",
    "turnovers",
)


class Profiles(NamedTuple):
    """Rows of (player_id, game_count, vector), and one row with each stat's mean and stddev."""

    rows: DataFrame
    scaling: DataFrame


def build_profiles(box_scores: DataFrame, min_games: int = 3) -> Profiles:
    """Compute z-scores of per-game averages for players with at least `min_games` games."""
    game_count = F.count_distinct("game_id")
    player_means = checkpoint(
        box_scores.groupBy("player_id")
        .agg(
            game_count.alias("game_count"),
            *((F.sum(stat) / game_count).alias(stat) for stat in STATS),
        )
        .where(F.col("game_count") >= min_games)
    )

    def compute_scaling(stat: str) -> Column:
        stddev = F.when(has_multiple_values(stat), F.stddev_pop(stat)).otherwise(0.0)
        return F.struct(F.avg(stat).alias("mean"), stddev.alias("deviation")).alias(
            stat
        )

    scaling = player_means.agg(*map(compute_scaling, STATS))
    z_scores = [
        (F.col(stat) - mean) / stddev if stddev else F.lit(0.0)
        for stat, (mean, stddev) in zip(STATS, scaling.first())
    ]
    vectors = player_means.select(
        "player_id", "game_count", F.array(*z_scores).alias("vector")
    )
    return Profiles(vectors, scaling)


def similar_players(profiles: Profiles, k: int = 5) -> DataFrame:
    """Find each player's exact `k` nearest neighbours by profile."""
    vectors = profiles.rows.select(F.col("player_id").alias("id"), "vector")
    return nearest_neighbours(vectors, k).withColumnRenamed("id", "player_id")


def archetypes(
    profiles: Profiles, path: str, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the profiles with k-means, and save the centroids and scaling under a new path.

    Archetypes are numbered from 1, ordered by their lowest player id.
    """
    profiles.scaling.write.parquet(f"{path}/scaling")

    players = profiles.rows.withColumn("features", array_to_vector("vector"))
    if players.isEmpty():
        players = players.withColumn("cluster", F.lit(0))
    else:
        # The default solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
            predictionCol="cluster",
        )
        players = k_means.fit(players).transform(players)

    # There is only one centroid row per cluster, so the unpartitioned window and broadcast are safe.
    dims = range(len(STATS))
    mean_profile = F.array(*(F.avg(F.col("vector")[dim]) for dim in dims))
    centroids = store(
        players.groupBy("cluster")
        .agg(F.min("player_id").alias("first_player"), mean_profile.alias("centre"))
        .withColumn("archetype", F.row_number().over(Window.orderBy("first_player"))),
        f"{path}/centres",
    )
    squared_distance = sum(
        (F.col("vector")[dim] - F.col("centre")[dim]) ** 2 for dim in dims
    )
    return players.join(F.broadcast(centroids), "cluster").select(
        "player_id",
        "game_count",
        "archetype",
        F.sqrt(squared_distance).alias("distance"),
    )
