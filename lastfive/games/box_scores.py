"""Box scores built from event type codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import any_of, sum_where
from lastfive.functions.events import PLAYER_SLOTS, is_field_goal, is_type
from lastfive.games.timeline import build_timeline


def player_box_scores(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate stats per game and registered player, with separate clutch and non-clutch rows."""
    is_box_score_play = F.col("eventmsgtype").between(
        play_types.MADE_SHOT, play_types.FOUL
    )
    timeline = build_timeline(plays, "player2_id", "player3_id", only=is_box_score_play)
    player_ids = F.array(*(f"player{slot}_id" for slot in PLAYER_SLOTS))
    player_events = timeline.rows.select(
        "*", F.posexplode(player_ids).alias("position", "player_id")
    )

    is_player1, is_player2, is_player3 = (
        F.col("position") == slot - 1 for slot in PLAYER_SLOTS
    )
    is_made_shot = is_type(play_types.MADE_SHOT)
    is_turnover = is_type(play_types.TURNOVER)
    stat_conditions = {
        "shots": is_player1 & is_field_goal(),
        "shots_made": is_player1 & is_made_shot,
        "threes_made": is_player1 & (F.col("points") == 3),
        "free_throws": is_player1 & is_type(play_types.FREE_THROW),
        "rebounds": is_player1 & is_type(play_types.REBOUND),
        "assists": is_player2 & is_made_shot,
        "steals": is_player2 & is_turnover,
        "blocks": is_player3 & is_type(play_types.MISSED_SHOT),
        "turnovers": is_player1 & is_turnover,
        "fouls": is_player1 & is_type(play_types.FOUL),
    }
    return (
        player_events.where(any_of(stat_conditions.values()))
        .groupBy("game_id", "player_id", "is_clutch")
        .agg(
            sum_where(is_player1, "points").alias("points"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in stat_conditions.items()
            ),
        )
        .join(players.select("player_id"), "player_id")
        .select("game_id", "player_id", "is_clutch", "points", *stat_conditions)
    )
