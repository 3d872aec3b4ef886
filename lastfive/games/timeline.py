"""Compute the game state at every play.

These functions operate on `Sequences`, so a job can add its own scans and per-game aggregations
without shuffling the plays again. Text is parsed into numeric columns before the single shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.functions.common import null_as_false
from lastfive.functions.events import points_scored
from lastfive.operators.sequences import (
    Sequences,
    last_non_null,
    previous_non_null,
    running_min,
)
from lastfive.rules import STANDARD, Rules
from lastfive.scoring import situations

HOME = "home"
VISITOR = "visitor"

_BASE_COLUMNS = (
    "game_id",
    "eventnum",
    "period",
    "seconds_remaining",
    "margin",
    "eventmsgtype",
    "player1_id",
    "player1_team_id",
)


def build_timeline(
    plays: DataFrame,
    *extra_cols: Column | str,
    only: Column | None = None,
    rules: Rules = STANDARD
) -> Sequences:
    """Deduplicate plays per game and add `points`, `margin_before`, `margin_after` and `is_clutch`.

    `extra_cols` are passed through. `only` filters the returned plays. Non-matching plays are
    shuffled only if they have a score margin, and are dropped once the margins are computed.
    """
    if only is not None:
        plays = plays.where(only | F.col("scoremargin").isNotNull())
    parsed_plays = situations.with_clock_and_margin(plays).select(
        *_BASE_COLUMNS, points_scored().alias("points"), *extra_cols
    )
    margin = F.col("margin")
    is_late = situations.is_late_period(rules)
    is_clutch = (
        is_late
        & situations.is_final_minutes(rules)
        & situations.is_close("late_margin", rules)
    )
    timeline = (
        situations.sequence_by_game(parsed_plays, distinct=True)
        .scan(
            {
                "margin_before": previous_non_null(margin, default=0),
                "margin_after": last_non_null(margin, default=0),
                "late_margin": last_non_null(F.when(is_late, margin)),
            }
        )
        .with_columns({"is_clutch": null_as_false(is_clutch)})
    )
    return timeline if only is None else timeline.where(only)


def with_sides(
    timeline: Sequences, games: DataFrame, *, listed_only: bool = True
) -> Sequences:
    """Join the game columns and add the acting team's `side`: 'home', 'visitor' or null."""
    team = F.col("player1_team_id")
    side = F.when(team == F.col("home_team_id"), HOME).when(
        team == F.col("visitor_team_id"), VISITOR
    )
    return timeline.join(games, "inner" if listed_only else "left").with_columns(
        {"side": side}
    )


def with_step_seconds(timeline: Sequences) -> Sequences:
    """Add `step_seconds`: how far the play lowers the running minimum of its period's clock.

    The running minimum avoids double-counting time when clock values are out of order.
    """
    seconds = F.col("seconds_remaining")
    clock = F.when(F.col("period").isNotNull() & (seconds >= 0), seconds)
    with_min_clock = timeline.scan(
        {"least_clock": running_min(clock, inclusive=False)}, within=["period"]
    )
    return with_min_clock.with_columns(
        {"step_seconds": F.greatest(F.col("least_clock") - clock, F.lit(0))}
    )


def side_sign() -> Column:
    """Return 1 for home, -1 for visitor and 0 otherwise. Margins are home minus visitor."""
    side = F.col("side")
    return F.when(side == HOME, 1).when(side == VISITOR, -1).otherwise(0).cast("bigint")


def play_timeline(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Build the output timeline with each play's time, margins, points, side and clutch flag."""
    timeline = with_sides(
        with_step_seconds(build_timeline(plays)), games, listed_only=False
    )
    return timeline.rows.select(
        "game_id",
        "eventnum",
        "seconds_remaining",
        "step_seconds",
        "margin_before",
        "margin_after",
        "points",
        "side",
        "is_clutch",
    )
