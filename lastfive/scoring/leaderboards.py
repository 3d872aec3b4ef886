"""Aggregate credits per player and rank the totals.

Players are grouped by ID and exact name across all seasons. Use `players.standings` to merge name
variants and group by season.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.weights import milli_as_wins, units_as_wins
from lastfive.operators.ranking import top_n, with_rank

PLAYER = ("player_id", "player_name")
PLAYER_PHASE = (*PLAYER, "season_type")


def phase_totals(credits: DataFrame) -> DataFrame:
    """Compute exact `weight_milli` and `score_units` totals per player and phase."""
    return credits.groupBy(*PLAYER_PHASE).agg(
        F.sum("weight_milli").alias("weight_milli"),
        F.sum("score_units").alias("score_units"),
    )


def phase_scores(totals: DataFrame, *leading_columns: str) -> DataFrame:
    """Convert phase totals to raw and phase-weighted wins, selecting `leading_columns` first."""
    return totals.select(
        *leading_columns,
        *PLAYER_PHASE,
        milli_as_wins("weight_milli").alias("total_ewpa"),
        units_as_wins("score_units").alias("adjusted_ewpa"),
    )


def phase_leaderboard(totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top phase totals. A player can appear once per phase, and null names are kept."""
    sort_columns = [
        F.desc("score_units"),
        "player_id",
        F.asc_nulls_last("player_name"),
        "season_type",
    ]
    return phase_scores(top_n(totals, sort_columns, limit), "place")


def overall_totals(scores: DataFrame) -> DataFrame:
    """Sum credits or phase totals per player, excluding null names. `parts` is the row count."""
    return (
        scores.where(F.col("player_name").isNotNull())
        .groupBy(*PLAYER)
        .agg(F.count("*").alias("parts"), F.sum("score_units").alias("score_units"))
    )


def overall_leaderboard(scores: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top named players across all phases, given credits or phase totals."""
    top_players = top_n(overall_totals(scores), [F.desc("score_units"), *PLAYER], limit)
    return top_players.select(
        "place", *PLAYER, units_as_wins("score_units").alias("total_clutchscore")
    )


def overall_ranking(totals: DataFrame) -> DataFrame:
    """Rank all named players by the sum of their phase totals. Ties share a rank."""
    return with_rank(overall_totals(totals), "score_units", "overall_rank").select(
        *PLAYER,
        F.col("parts").cast("int").alias("phases"),
        units_as_wins("score_units").alias("total_clutchscore"),
        "overall_rank",
    )
