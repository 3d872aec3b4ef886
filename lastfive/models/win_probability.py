"""Empirical win probability for each late-game state, and win probability added (WPA).

A state consists of a 30-second time bucket, the margin clamped to [-10, 10], and possession.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import clamp
from lastfive.functions.events import is_ball_play, is_participant, is_type
from lastfive.functions.labels import base_label
from lastfive.functions.weights import milli_as_wins
from lastfive.games.timeline import HOME, side_sign, build_timeline, with_sides
from lastfive.operators.sequences import last_non_null, previous_non_null
from lastfive.rules import STANDARD
from lastfive.scoring.situations import is_final_minutes, is_late_period
from lastfive.sources.schemas import PLAY_KEY
from lastfive.workspace import checkpoint

MAX_MARGIN = 10
BUCKET_SECONDS = 30
MARK_SECONDS = 10

_STATE = ["time_bucket", "margin", "home_ball"]
_DEFENSIVE_LABELS = ("STEAL", "BLOCK")


def late_states(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Return the game state for each play in the final minutes of `games`, regardless of margin."""
    # A rebound gives possession to the rebounding team; any other ball play ends its possession.
    is_home_possession = F.when(
        is_ball_play(), (F.col("side") == HOME) == is_type(play_types.REBOUND)
    )
    timeline = with_sides(build_timeline(plays), games).scan(
        {
            "home_ball": last_non_null(is_home_possession, default=False),
            "home_ball_before": previous_non_null(is_home_possession, default=False),
        }
    )
    return timeline.rows.where(is_late_period() & is_final_minutes()).select(
        *PLAY_KEY,
        "season",
        "home_won",
        "seconds_remaining",
        "margin_after",
        F.floor(F.col("seconds_remaining") / BUCKET_SECONDS)
        .cast("int")
        .alias("time_bucket"),
        clamp(F.col("margin_after"), MAX_MARGIN).alias("margin"),
        clamp(F.col("margin_before"), MAX_MARGIN).alias("margin_before"),
        "home_ball",
        "home_ball_before",
        "player1_id",
        F.when(F.col("is_clutch") & is_ball_play(), side_sign()).alias("swing_sign"),
    )


def build_win_probability_table(states: DataFrame) -> DataFrame:
    """Return the decided game count and Laplace-smoothed home win rate for all 462 states."""
    state_counts = (
        states.where(F.col("home_won").isNotNull())
        .select("game_id", "home_won", *_STATE)
        .distinct()
        .groupBy(*_STATE)
        .agg(
            F.count("*").alias("game_count"), F.count_if("home_won").alias("home_wins")
        )
    )
    all_states = (
        states.sparkSession.range(
            0, STANDARD.max_seconds // BUCKET_SECONDS + 1, numPartitions=1
        )
        .select(F.col("id").cast("int").alias("time_bucket"))
        .withColumn(
            "margin", F.explode(F.sequence(F.lit(-MAX_MARGIN), F.lit(MAX_MARGIN)))
        )
        .withColumn("home_ball", F.explode(F.lit([False, True])))
    )
    # Safe to broadcast: both sides of the join have at most one row per state.
    return (
        all_states.join(F.broadcast(state_counts), _STATE, "left")
        .fillna(0)
        .withColumn(
            "win_probability", (F.col("home_wins") + 1) / (F.col("game_count") + 2)
        )
    )


def win_probability_swings(states: DataFrame) -> DataFrame:
    """For each clutch ball play with a known team, return that team's win probability `swing`."""
    states = checkpoint(states)
    # Safe to broadcast: the table has 462 rows regardless of input size.
    lookup = F.broadcast(
        build_win_probability_table(states).select(*_STATE, "win_probability")
    )
    state_before = ["time_bucket", "margin_before", "home_ball_before"]
    swing = F.col("swing_sign") * (F.col("chance_after") - F.col("chance_before"))
    return (
        states.where(F.col("swing_sign") != 0)
        .join(lookup.toDF(*_STATE, "chance_after"), _STATE)
        .join(lookup.toDF(*state_before, "chance_before"), state_before)
        .select(*PLAY_KEY, "player1_id", swing.alias("swing"))
    )


def probability_added(swings: DataFrame) -> DataFrame:
    """Aggregate positive, negative and net WPA by each play's primary player."""
    gained = F.sum(F.greatest("swing", F.lit(0.0)))
    lost = F.sum(F.least("swing", F.lit(0.0)))
    return (
        swings.where(is_participant("player1_id"))
        .groupBy(F.col("player1_id").alias("player_id"))
        .agg(
            F.count("*").alias("play_count"),
            gained.alias("wpa_gained"),
            lost.alias("wpa_lost"),
            _snap_to_zero(gained + lost).alias("wpa"),
        )
    )


def measured_label_weights(swings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each label's mean swing and preset weight. Steals and blocks credit the defence."""
    is_defensive = base_label(F.col("event_type")).isin(*_DEFENSIVE_LABELS)
    swing = F.when(is_defensive, -F.col("swing")).otherwise(F.col("swing"))
    return (
        labels.select(*PLAY_KEY, "event_type", "weight_milli")
        .distinct()
        .join(swings, list(PLAY_KEY))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("play_count"),
            milli_as_wins(F.max("weight_milli")).alias("standard_ewpa"),
            _snap_to_zero(F.avg(swing)).alias("measured_ewpa"),
        )
    )


def endgame_chain(plays: DataFrame) -> DataFrame:
    """Return home win probability at each ten-second mark of the last five minutes of regulation.

    The margin is modelled as a Markov chain with transitions estimated from all games. Only the
    transition counts are collected to the driver: a 21x21 matrix regardless of input size.
    """
    margins = np.arange(-MAX_MARGIN, MAX_MARGIN + 1, dtype=np.int32)
    counts = np.zeros((len(margins), len(margins)))
    for row in _count_margin_transitions(plays).collect():
        source = row.margin + MAX_MARGIN
        target = row.next_margin + MAX_MARGIN
        counts[source, target] += row.moves
        counts[source, source] += row.idle_marks
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)

    marks = np.arange(0, STANDARD.max_seconds + 1, MARK_SECONDS, dtype=np.int32)
    probabilities = [(np.sign(margins) + 1) / 2]
    for _ in marks[1:]:
        probabilities.append(transition_matrix @ probabilities[-1])
    grid = {
        "seconds_remaining": np.repeat(marks, len(margins)),
        "margin": np.tile(margins, len(marks)),
        "win_probability": np.concatenate(probabilities),
    }
    return plays.sparkSession.createDataFrame(pa.table(grid))


def _count_margin_transitions(plays: DataFrame) -> DataFrame:
    """Count margin transitions between time marks with plays, and the empty marks in between."""
    seconds = F.col("seconds_remaining")
    mark = F.col("mark")
    mark_index = F.floor(F.least(seconds, F.lit(STANDARD.max_seconds)) / MARK_SECONDS)
    per_mark = (
        build_timeline(plays, only=F.col("period") == STANDARD.first_period)
        .rows.where(seconds >= 0)
        .groupBy("game_id", mark_index.alias("mark"))
        .agg(
            F.max("eventnum").alias("last_event"),
            clamp(F.max_by("margin_after", "eventnum"), MAX_MARGIN).alias(
                "last_margin"
            ),
            F.min(seconds).alias("least_seconds"),
        )
    )
    # Each game has at most 31 rows here. Only games whose fourth-quarter clock reached 0 count.
    game_window = Window.partitionBy("game_id")
    time_window = game_window.orderBy(F.desc("mark"))
    return (
        per_mark.withColumn(
            "margin", F.max_by("last_margin", "last_event").over(time_window)
        )
        .select(
            "margin",
            F.lead("margin").over(time_window).alias("next_margin"),
            (mark - F.lead(mark).over(time_window) - 1).alias("idle_marks"),
            F.min("least_seconds").over(game_window).alias("final_seconds"),
        )
        .where((F.col("final_seconds") == 0) & F.col("next_margin").isNotNull())
        .groupBy("margin", "next_margin")
        .agg(F.count("*").alias("moves"), F.sum("idle_marks").alias("idle_marks"))
    )


def _snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 to remove floating-point error when swings cancel out."""
    return F.when(F.abs(value) <= 1e-12, 0.0).otherwise(value)
