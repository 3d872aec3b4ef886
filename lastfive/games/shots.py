"""Field goal attempts and derived statistics: shooting splits, streaks and assist pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions import events
from lastfive.functions.common import sum_where
from lastfive.functions.events import is_participant, is_type
from lastfive.games.timeline import build_timeline
from lastfive.operators.partitions import splittable
from lastfive.operators.sequences import sequences
from lastfive.scoring.situations import is_late_period
from lastfive.sources.schemas import PLAY_KEY
from lastfive.workspace import checkpoint


def shot_details(plays: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per field goal attempt, with its value, distance and outcome.

    `extra_cols` selects additional timeline columns or `eventmsgactiontype`.
    """
    is_made = is_type(play_types.MADE_SHOT)
    shots = build_timeline(
        plays,
        "eventmsgactiontype",
        events.shot_value().alias("shot_value"),
        events.shot_distance().alias("distance_ft"),
        (is_made & is_participant("player2_id")).alias("assisted"),
        (~is_made & is_participant("player3_id")).alias("blocked"),
        only=events.is_field_goal(),
    )
    return shots.rows.select(
        "game_id",
        "eventnum",
        F.col("player1_id").alias("player_id"),
        is_made.alias("made"),
        "shot_value",
        "distance_ft",
        "assisted",
        "blocked",
        "is_clutch",
        *extra_cols,
    )


def shooting_splits(shots: DataFrame) -> DataFrame:
    """Compute each player's clutch and non-clutch attempts, makes and effective field goal rate."""
    is_made = F.col("made")
    is_clutch = F.col("is_clutch")

    def compute_efg(condition: Column) -> Column:
        # eFG counts a made two as 1 and a made three as 1.5, i.e. half the shot value.
        return F.try_divide(
            sum_where(condition & is_made, "shot_value") / 2, F.count_if(condition)
        )

    return (
        shots.where(is_participant("player_id"))
        .groupBy("player_id")
        .agg(
            F.count_if(is_clutch).alias("clutch_shots"),
            F.count_if(is_clutch & is_made).alias("clutch_made"),
            F.count_if(~is_clutch).alias("other_shots"),
            F.count_if(~is_clutch & is_made).alias("other_made"),
            compute_efg(is_clutch).alias("clutch_efg"),
            compute_efg(~is_clutch).alias("other_efg"),
        )
        .withColumn("efg_lift", F.col("clutch_efg") - F.col("other_efg"))
    )


def shot_streaks(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute each player's longest clutch streaks and make rates after a make and after a miss.

    A player's clutch shots form one sequence across games and seasons.
    """
    order_cols = ["game_date", "game_id", "eventnum"]
    clutch_shots = (
        shot_details(plays.where(is_late_period()))
        .where(F.col("is_clutch") & is_participant("player_id"))
        .join(games, "game_id")
        .select("player_id", *order_cols, "made")
    )
    is_made, length = F.col("made"), F.col("length")
    streaks = (
        sequences(checkpoint(clutch_shots), "player_id", order_cols)
        .number_runs("streak_no", is_made)
        .rows.groupBy("player_id", "streak_no", "made")
        .agg(F.count("*").alias("length"))
    )

    # Within a streak, every shot but the first repeats the previous outcome. Every streak but the
    # first starts with a transition from the opposite outcome.
    def count_repeats(outcome: Column) -> Column:
        return F.sum(F.when(outcome, length - 1).otherwise(0))

    def count_transitions_to(outcome: Column) -> Column:
        return F.count_if(outcome & (F.col("streak_no") > 1))

    return streaks.groupBy("player_id").agg(
        F.sum(length).alias("shots"),
        F.max(F.when(is_made, length).otherwise(0)).alias("longest_make_streak"),
        F.max(F.when(~is_made, length).otherwise(0)).alias("longest_miss_streak"),
        F.try_divide(
            count_repeats(is_made),
            count_repeats(is_made) + count_transitions_to(~is_made),
        ).alias("rate_after_make"),
        F.try_divide(
            count_transitions_to(is_made),
            count_transitions_to(is_made) + count_repeats(~is_made),
        ).alias("rate_after_miss"),
    )


def assist_pairs(plays: DataFrame) -> DataFrame:
    """Aggregate assists and points per passer-scorer pair, overall and in clutch time."""
    return _aggregate_assist_pairs(
        build_timeline(plays, "player2_id", only=_is_assisted_basket()).rows,
        F.sum("points").alias("points"),
        F.count_if("is_clutch").alias("clutch_assists"),
        sum_where(F.col("is_clutch"), "points").alias("clutch_points"),
    )


def assist_network(plays: DataFrame) -> DataFrame:
    """Compute only the counts and shares of `assist_pairs`, which need no text, clock or margin."""
    baskets = plays.where(_is_assisted_basket()).select(
        *PLAY_KEY, "player1_id", "player2_id"
    )
    return _aggregate_assist_pairs(baskets.distinct())


def _is_assisted_basket() -> Column:
    return (
        is_type(play_types.MADE_SHOT)
        & is_participant("player1_id")
        & is_participant("player2_id")
        & (F.col("player1_id") != F.col("player2_id"))
    )


def _aggregate_assist_pairs(baskets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count assists per passer-scorer pair, with their share of the scorer's assisted baskets."""
    passer = F.col("player2_id").alias("passer_id")
    scorer = F.col("player1_id").alias("scorer_id")
    pairs = checkpoint(
        baskets.groupBy(passer, scorer).agg(F.count("*").alias("assists"), *extra_aggs)
    )
    scorer_totals = pairs.groupBy("scorer_id").agg(F.sum("assists").alias("received"))
    return pairs.join(splittable(scorer_totals), "scorer_id").select(
        *pairs.columns, (F.col("assists") / F.col("received")).alias("share_of_scorer")
    )
