"""Player team history, for comparing performance before and after a transfer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.weights import units_as_wins
from lastfive.operators.sequences import previous_non_null, sequences
from lastfive.workspace import store

_APPEARANCE_KEY = ["game_id", "player_id"]


def team_spells(rosters: DataFrame, games: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per spell (a player's consecutive games for one team) with its clutch score.

    Only games present in `games` count. They are ordered by date and then id across seasons, so
    returning to a team starts a new spell. Roster rows are deduplicated, and a game without
    credits contributes 0.
    """
    scores = credits.groupBy(*_APPEARANCE_KEY).agg(
        F.sum("score_units").alias("score_units")
    )
    appearances = store(
        rosters.select(*_APPEARANCE_KEY, "team_id")
        .dropDuplicates(_APPEARANCE_KEY)
        .join(scores, _APPEARANCE_KEY, "left")
        .join(games.select("game_id", "game_date"), "game_id")
    )
    team_id = F.col("team_id")
    next_team_id = F.col("next_team_id")
    return (
        sequences(appearances, "player_id", ["game_date", "game_id"])
        .number_runs("spell_no", team_id)
        .scan({"next_team_id": previous_non_null(team_id)}, backward=True)
        .rows.groupBy(
            "player_id", F.col("spell_no").cast("int").alias("spell_no"), "team_id"
        )
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.max(F.when(next_team_id != team_id, next_team_id)).alias("next_team_id"),
            F.count("*").alias("game_count"),
            units_as_wins(F.zeroifnull(F.sum("score_units"))).alias(
                "total_clutchscore"
            ),
        )
    )
