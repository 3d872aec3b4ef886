"""Usage rate: each player's share of the team's attempts while on court."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import sum_where
from lastfive.functions.events import is_field_goal, is_type
from lastfive.games.lineups import stint_timeline, stints, team_stints

_TEAM_STINT_KEYS = ["game_id", "stint_no", "team_id"]
_TIME_SPLITS = ("clutch", "other")


def usage_rates(plays: DataFrame, games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute each player's attempts, team attempts and usage rate, in and outside clutch time.

    An attempt is a shot or a turnover. It counts as a team attempt for every player in the team's
    recorded lineup, and as an individual attempt for the lineup member responsible. Duplicate
    plays count once. Attempts are pre-aggregated by stint and player before the join with lineups,
    so even a long stint contributes only a few rows.
    """
    is_clutch = F.col("is_clutch")
    attempts = (
        stint_timeline(plays, games)
        .rows.where(
            (is_field_goal() | is_type(play_types.TURNOVER)) & F.col("side").isNotNull()
        )
        .groupBy(
            "game_id",
            "stint_no",
            F.col("player1_team_id").alias("team_id"),
            "player1_id",
        )
        .agg(
            F.count_if(is_clutch).alias("clutch"), F.count_if(~is_clutch).alias("other")
        )
    )
    # Deduplicate, since a team listed as both home and visitor has the same lineup twice.
    lineups = (
        team_stints(stints(plays, games, rosters))
        .select(*_TEAM_STINT_KEYS, "lineup")
        .distinct()
    )

    is_own_attempt = F.col("player_id") == F.col("player1_id")
    aggs, usage_cols = [], {}
    for split in _TIME_SPLITS:
        player_col = f"{split}_attempts"
        team_col = f"{split}_team_attempts"
        aggs += [
            sum_where(is_own_attempt, split).alias(player_col),
            F.sum(split).alias(team_col),
        ]
        usage_cols[f"{split}_usage"] = F.try_divide(player_col, team_col)
    return (
        attempts.join(lineups, _TEAM_STINT_KEYS)
        .withColumn("player_id", F.explode("lineup"))
        .groupBy("player_id")
        .agg(*aggs)
        .withColumns(usage_cols)
    )
