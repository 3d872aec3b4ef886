"""Game flow metrics: lead changes, comebacks, scoring runs, go-ahead shots and close-game records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import null_as_false, sum_where
from lastfive.functions.events import is_type
from lastfive.functions.parsing import UNREADABLE_CLOCK
from lastfive.games.timeline import (
    HOME,
    side_sign,
    build_timeline,
    with_sides,
    with_step_seconds,
)
from lastfive.operators.sequences import (
    Sequences,
    last_non_null,
    previous_non_null,
    running_max,
    running_min,
)
from lastfive.rules import STANDARD, Rules
from lastfive.scoring import situations
from lastfive.sources.schemas import PLAY_KEY


def game_flow_summary(plays: DataFrame) -> DataFrame:
    """Summarize each game's lead changes, ties, winner's largest deficit and clutch time duration."""
    margin = F.col("margin_after")
    is_clutch = F.col("is_clutch")
    home_leads = F.when(margin != 0, margin > 0)
    timeline = with_step_seconds(
        build_timeline(plays).scan({"home_led": previous_non_null(home_leads)})
    )

    is_lead_change = home_leads != F.col("home_led")
    final_margin = F.max_by(margin, "eventnum")
    home_deficit = F.greatest(-F.min(margin).cast("bigint"), F.lit(0))
    visitor_deficit = F.greatest(F.max(margin), F.lit(0))
    comeback = F.when(final_margin > 0, home_deficit).when(
        final_margin < 0, visitor_deficit
    )
    return timeline.rows.groupBy("game_id").agg(
        final_margin.alias("final_margin"),
        F.count_if(is_lead_change).alias("lead_changes"),
        F.count_if(is_lead_change & is_clutch).alias("clutch_lead_changes"),
        F.count_if((margin == 0) & (F.col("margin_before") != 0)).alias("times_tied"),
        comeback.alias("comeback"),
        sum_where(is_clutch, "step_seconds").alias("clutch_seconds"),
    )


def go_ahead_shots(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the clutch scoring plays that tied the game or took the lead.

    `is_winner` flags a game's last go-ahead score if that lead held for the rest of the game.
    """
    lead_before = F.col("lead_before")
    lead_after = F.col("lead_after")
    margin = F.col("margin_after")
    is_clutch_score = F.col("is_clutch") & (F.col("points") > 0)
    kind = F.when(
        is_clutch_score & (lead_before < 0) & (lead_after == 0), "tying"
    ).when(is_clutch_score & (lead_before <= 0) & (lead_after > 0), "go_ahead")
    go_ahead_event = F.when(F.col("kind") == "go_ahead", F.col("eventnum"))
    sign = side_sign()
    # Only a play that records a margin can change the lead.
    plays_with_margin = plays.where(F.col("scoremargin").isNotNull())
    timeline = (
        with_sides(build_timeline(plays_with_margin), games)
        .with_columns(
            {"lead_before": sign * F.col("margin_before"), "lead_after": sign * margin}
        )
        .with_columns({"kind": kind})
        .scan(
            {
                "last_go_ahead": running_max(go_ahead_event),
                "least_from_here": running_min(margin),
                "most_from_here": running_max(margin),
            },
            backward=True,
        )
    )
    lead_held = F.when(F.col("side") == HOME, F.col("least_from_here") > 0).otherwise(
        F.col("most_from_here") < 0
    )
    return timeline.rows.where(F.col("kind").isNotNull()).select(
        "game_id",
        "eventnum",
        F.col("player1_id").alias("player_id"),
        "seconds_remaining",
        "points",
        "lead_before",
        "lead_after",
        "kind",
        null_as_false((go_ahead_event == F.col("last_go_ahead")) & lead_held).alias(
            "is_winner"
        ),
    )


def scoring_runs(plays: DataFrame, games: DataFrame, min_points: int = 8) -> DataFrame:
    """Return the runs in which one team scored at least `min_points` unanswered points."""
    runs = _scoring_plays(plays, games).number_runs("run_no", F.col("side"))
    return (
        runs.rows.groupBy("game_id", "run_no", "side")
        .agg(
            F.min("eventnum").alias("first_eventnum"),
            F.max("eventnum").alias("last_eventnum"),
            F.sum("points").alias("run_points"),
            sum_where(F.col("is_clutch"), "points").alias("clutch_points"),
            F.min_by("margin_before", "eventnum").alias("start_margin"),
        )
        .where(F.col("run_points") >= min_points)
        .select(
            "game_id",
            "first_eventnum",
            "last_eventnum",
            "side",
            "run_points",
            "clutch_points",
            "start_margin",
        )
    )


def clutch_spells(plays: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return each game's contiguous intervals of clutch time, ignoring plays with invalid clocks."""
    late_period_plays = situations.late_plays(plays, rules).select(
        *PLAY_KEY, "seconds_remaining", "margin"
    )
    is_clutch = null_as_false(
        situations.is_final_minutes(rules) & situations.is_close("carried", rules)
    )
    intervals = (
        situations.sequence_by_game(late_period_plays, distinct=True)
        .scan({"carried": last_non_null(F.col("margin"))})
        .where(F.col("seconds_remaining") != UNREADABLE_CLOCK)
        .number_runs("stretch_no", is_clutch)
    )
    return (
        intervals.rows.where(is_clutch)
        .groupBy("game_id", "stretch_no")
        .agg(
            F.min("eventnum").alias("first_eventnum"),
            F.max("eventnum").alias("last_eventnum"),
            F.count("*").alias("play_count"),
            F.min_by("seconds_remaining", "eventnum").alias("start_seconds"),
            F.min_by("carried", "eventnum").alias("start_margin"),
        )
        .drop("stretch_no")
    )


def close_games(plays: DataFrame) -> DataFrame:
    """Return the ids of the games that reached clutch time."""
    projected = plays.select(*situations.SITUATION_COLUMNS, "week_of_season")
    return situations.clutch_plays(projected).select("game_id").distinct()


def close_game_records(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each team's season record in all decided games and in those that reached clutch time."""
    close_game_flags = close_games(plays).withColumn("was_close", F.lit(True))
    decided_games = (
        games.where(F.col("home_won").isNotNull())
        .join(plays.select("game_id").distinct(), "game_id")
        .join(close_game_flags, "game_id", "left")
    )
    team_results = F.array(
        F.struct(
            F.col("home_team_id").alias("team_id"), F.col("home_won").alias("won")
        ),
        F.struct(
            F.col("visitor_team_id").alias("team_id"), (~F.col("home_won")).alias("won")
        ),
    )
    return (
        decided_games.select("season", "was_close", F.inline(team_results))
        .groupBy("season", "team_id")
        .agg(
            F.count("*").alias("game_count"),
            F.count_if("won").alias("wins"),
            F.count_if("was_close").alias("clutch_games"),
            F.count_if(F.col("was_close") & F.col("won")).alias("clutch_wins"),
        )
        .withColumn("clutch_win_rate", F.try_divide("clutch_wins", "clutch_games"))
    )


def _scoring_plays(plays: DataFrame, games: DataFrame) -> Sequences:
    attempts = build_timeline(
        plays, only=is_type(play_types.MADE_SHOT, play_types.FREE_THROW)
    )
    return with_sides(attempts, games).where(
        (F.col("points") > 0) & F.col("side").isNotNull()
    )
