"""Possessions, rebound classification, team efficiency and after-timeout outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import sum_where
from lastfive.functions.events import is_ball_play, is_field_goal, is_type
from lastfive.games.timeline import build_timeline
from lastfive.operators.sequences import previous_non_null
from lastfive.scoring.situations import is_late_period

# Play types that count as the outcome of a timeout, keyed by output column.
_TIMEOUT_OUTCOMES = {
    "made_shots": play_types.MADE_SHOT,
    "missed_shots": play_types.MISSED_SHOT,
    "free_throw_trips": play_types.FREE_THROW,
    "turnovers": play_types.TURNOVER,
}


def possessions(plays: DataFrame) -> DataFrame:
    """Return one row per possession: a run of consecutive ball plays by one team in one period."""
    has_period_and_team = (
        F.col("period").isNotNull() & F.col("player1_team_id").isNotNull()
    )
    timeline = build_timeline(
        plays, only=is_ball_play() & has_period_and_team
    ).number_runs("possession_no", F.struct("period", "player1_team_id"))
    return timeline.rows.groupBy(
        "game_id",
        F.col("possession_no").cast("int").alias("possession_no"),
        "period",
        F.col("player1_team_id").alias("team_id"),
    ).agg(
        F.min("eventnum").alias("first_eventnum"),
        F.max("eventnum").alias("last_eventnum"),
        F.sum("points").alias("points"),
        F.count_if(is_field_goal()).alias("shots"),
        F.count_if(is_type(play_types.TURNOVER)).alias("turnovers"),
        F.bool_or("is_clutch").alias("is_clutch"),
    )


def team_efficiency(possessions: DataFrame, games: DataFrame) -> DataFrame:
    """Compute points scored and allowed per 100 possessions, by team, season and clutch flag."""
    team = F.col("team_id")
    home = F.col("home_team_id")
    visitor = F.col("visitor_team_id")
    game_totals = (
        possessions.groupBy("game_id", "team_id", "is_clutch")
        .agg(F.count("*").alias("possessions"), F.sum("points").alias("points"))
        .join(games, "game_id")
        .where(team.isin(home, visitor))
    )
    opponent = F.when(team == home, visitor).otherwise(home)
    team_roles = F.array(
        F.struct(team.alias("team_id"), F.lit(True).alias("attacking")),
        F.struct(opponent.alias("team_id"), F.lit(False).alias("attacking")),
    )
    is_offence = F.col("attacking")
    return (
        game_totals.select(
            "season", "is_clutch", "possessions", "points", F.inline(team_roles)
        )
        .groupBy("season", "team_id", "is_clutch")
        .agg(
            sum_where(is_offence, "possessions").alias("possessions_for"),
            sum_where(~is_offence, "possessions").alias("possessions_against"),
            sum_where(is_offence, "points").alias("points_for"),
            sum_where(~is_offence, "points").alias("points_against"),
        )
        .select(
            "*",
            F.try_divide(F.col("points_for") * 100, "possessions_for").alias(
                "offence_rating"
            ),
            F.try_divide(F.col("points_against") * 100, "possessions_against").alias(
                "defence_rating"
            ),
        )
    )


def rebound_split(plays: DataFrame) -> DataFrame:
    """Classify each rebound as offensive, defensive or unknown, using the miss just before it."""
    is_miss = is_type(play_types.MISSED_SHOT) | (
        is_type(play_types.FREE_THROW) & (F.col("points") == 0)
    )
    ball_play = F.struct(
        "eventnum", "period", "player1_team_id", is_miss.alias("missed")
    )
    rebounds = (
        build_timeline(plays, only=is_ball_play())
        .scan({"before": previous_non_null(ball_play)})
        .rows.where(is_type(play_types.REBOUND))
    )
    follows_miss = F.col("before.missed") & (F.col("before.period") == F.col("period"))
    is_same_team = F.col("before.player1_team_id") == F.col("player1_team_id")
    rebound_kind = (
        F.when(follows_miss & is_same_team, "offensive")
        .when(follows_miss & ~is_same_team, "defensive")
        .otherwise("unknown")
    )
    return rebounds.select(
        "game_id",
        "eventnum",
        F.col("player1_id").alias("player_id"),
        F.when(follows_miss, F.col("before.eventnum")).alias("miss_eventnum"),
        rebound_kind.alias("rebound_kind"),
        "is_clutch",
    )


def after_timeout_outcomes(plays: DataFrame) -> DataFrame:
    """Count each team's clutch timeouts by outcome: the next shot, free throw or turnover."""
    is_timeout = is_type(play_types.TIMEOUT)
    is_outcome = is_type(*_TIMEOUT_OUTCOMES.values())
    team = F.col("player1_team_id")
    outcome = F.when(is_outcome, F.struct("eventmsgtype", "player1_team_id"))
    timeouts = (
        build_timeline(plays.where(is_late_period()), only=is_timeout | is_outcome)
        .scan({"outcome": previous_non_null(outcome)}, within=["period"], backward=True)
        .rows.where(is_timeout & F.col("is_clutch") & team.isNotNull())
    )
    own_outcome = F.when(
        F.col("outcome.player1_team_id") == team, F.col("outcome.eventmsgtype")
    )
    return timeouts.groupBy(team.alias("team_id")).agg(
        F.count("*").alias("timeouts"),
        *(
            F.count_if(own_outcome == code).alias(name)
            for name, code in _TIMEOUT_OUTCOMES.items()
        ),
        F.count_if(own_outcome.isNull()).alias("others"),
    )
