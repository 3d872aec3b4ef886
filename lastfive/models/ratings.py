"""Opponent-adjusted ratings: team strength and adjusted plus-minus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.games.lineups import PLAYERS_ON_COURT, REGULATION_SECONDS
from lastfive.operators.edges import (
    join_nodes,
    checkpoint_edges,
    salt_count,
    salt_edges,
)
from lastfive.operators.fixed_point import solve_fixed_point
from lastfive.operators.ridge import fit_ridge
from lastfive.workspace import checkpoint, store

# Damp each update to prevent oscillation between two teams that mostly play each other.
_DAMPING = 0.7


def team_strengths(games: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Estimate Bradley-Terry strengths from decided games, to within the relative `tolerance`.

    As a prior, every team gets one win and one loss against an opponent of strength 1, which keeps
    estimates finite for unbeaten and winless teams. Uses the Newman (2023) update on log strengths.
    """
    home = F.col("home_team_id")
    visitor = F.col("visitor_team_id")
    home_won = F.col("home_won")
    team_results = F.array(
        F.struct(
            home.alias("team_id"), visitor.alias("opponent_id"), home_won.alias("won")
        ),
        F.struct(
            visitor.alias("team_id"),
            home.alias("opponent_id"),
            (~home_won).alias("won"),
        ),
    )
    head_to_head = store(
        games.where(home_won.isNotNull() & (home != visitor))
        .select(F.inline(team_results))
        .groupBy("team_id", "opponent_id")
        .agg(F.count("*").alias("game_count"), F.count_if("won").alias("wins"))
    )
    teams = store(
        head_to_head.groupBy("team_id").agg(
            F.sum("game_count").alias("game_count"),
            F.sum("wins").alias("wins"),
            salt_count(),
        )
    )
    salt_counts = teams.select("team_id", "salts")
    salted_edges = store(
        salt_edges(
            salt_edges(head_to_head, "team_id", salt_counts), "opponent_id", salt_counts
        )
    )
    salted_edges = checkpoint_edges(salted_edges, "opponent_id")

    # At convergence, each team's residuals from wins and from losses cancel out.
    log_strength, wins = F.col("value"), F.col("wins")
    win_prob = 1 / (1 + F.exp(F.col("opponent_value") - log_strength))
    residual_aggs = (
        F.sum(wins * (1 - win_prob)).alias("by_wins"),
        F.sum((F.col("game_count") - wins) * win_prob).alias("by_losses"),
    )
    prior_win_prob = 1 / (1 + F.exp(-log_strength))
    win_residual = F.col("by_wins") + 1 - prior_win_prob
    loss_residual = F.col("by_losses") + prior_win_prob
    update_columns = {
        "image": log_strength + (F.log(win_residual) - F.log(loss_residual)) * _DAMPING,
        # The two prior games give a lower bound on the likelihood's curvature; real games add to it.
        "error": F.abs(win_residual - loss_residual) * (1 + F.cosh(log_strength)),
    }

    def update_strengths(nodes: DataFrame) -> DataFrame:
        opponents = nodes.selectExpr(
            "team_id AS opponent_id", "salts", "value AS opponent_value"
        )
        with_opponents = join_nodes(salted_edges, opponents, "opponent_id")
        with_strengths = join_nodes(
            with_opponents, nodes.select("team_id", "salts", "value"), "team_id"
        )
        residuals = with_strengths.groupBy("team_id").agg(*residual_aggs)
        return (
            nodes.join(residuals, "team_id")
            .withColumns(update_columns)
            .drop("by_wins", "by_losses")
        )

    solution = solve_fixed_point(
        teams.withColumn("value", F.lit(0.0)), update_strengths, tolerance
    )
    return solution.select(
        "team_id", "game_count", "wins", F.exp(log_strength).alias("strength")
    )


def adjusted_plus_minus(
    stints: DataFrame, penalty: float = 30_000, tolerance: float = 4e-3
) -> DataFrame:
    """Estimate each player's effect on the margin per 48 minutes, controlling for the other nine.

    Fits a ridge regression on complete stints, weighted by duration in seconds. `rating` is 100
    plus the effect, accurate to within `tolerance` points.
    """
    # Merge stints with the same lineups; in a least-squares fit they equal one longer stint.
    matchups = checkpoint(
        stints.where(F.col("is_complete") & (F.col("seconds") > 0))
        .groupBy(F.concat("home_lineup", "visitor_lineup").alias("players"))
        .agg(
            F.count("*").alias("stint_count"),
            F.sum("seconds").alias("weight"),
            (F.sum("net_points") * REGULATION_SECONDS / F.sum("seconds")).alias(
                "target"
            ),
        )
    )
    signs = F.lit([1] * PLAYERS_ON_COURT + [-1] * PLAYERS_ON_COURT).alias("x")
    sparse_features = F.arrays_zip(F.col("players").alias("feature"), signs)
    design_matrix = matchups.select(sparse_features.alias("cells"), "weight", "target")
    return (
        matchups.withColumn("feature", F.explode("players"))
        .groupBy("feature")
        .agg(
            F.sum("stint_count").alias("stint_count"), F.sum("weight").alias("seconds")
        )
        .join(fit_ridge(design_matrix, penalty, tolerance), "feature")
        .select(
            F.col("feature").alias("player_id"),
            "stint_count",
            "seconds",
            (F.col("coefficient") + 100).alias("rating"),
        )
    )
