"""Infer the five players on court where starters, roster rows or substitutions are missing.

Starter flags, play participation and substitutions are treated as observations of a player being
on or off court in a stint. A substitution also gives both players' status in the previous stint.
A player is assumed to stay on court between two on-court observations. Elsewhere, uncertainty
(`doubt`) grows with the distance from the nearest on-court observation, and the five players with
the lowest uncertainty are selected for each side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive import play_types
from lastfive.functions.common import null_as_false
from lastfive.functions.events import game_time, is_participant, is_type
from lastfive.games import lineups
from lastfive.games.timeline import side_sign
from lastfive.operators.partitions import sized_shuffles, splittable
from lastfive.operators.ranges import CHUNK, expand_ranges
from lastfive.operators.ranking import top_n_per_group
from lastfive.operators.sequences import (
    Sequences,
    last_non_null,
    previous_non_null,
    running_max,
)
from lastfive.workspace import checkpoint, store

# How much faster uncertainty grows towards an off-court observation than towards a game boundary.
_CONTRADICTION_WEIGHT = 4

_PLAYER_KEY = ["game_id", "player_id"]
_STINT_KEY = ["game_id", "stint_no"]


def repair_lineups(plays: DataFrame, games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Infer the most likely lineups for each stint, numbered as in `games.lineups.stints`.

    `inferred_players` counts on-court players not confirmed by the roster and substitutions.
    The result is materialized eagerly.
    """
    timeline = lineups.stint_timeline(plays, games, "player3_id")
    # Observations and candidates are about as numerous as plays, so use the same partition count.
    with sized_shuffles(plays.sparkSession, timeline.partitions):
        return store(_infer_lineups(timeline, games, rosters))


def _infer_lineups(
    timeline: Sequences, games: DataFrame, rosters: DataFrame
) -> DataFrame:
    stint_observations = checkpoint(_extract_player_observations(timeline))
    stints = stint_observations.where("has_plays").select(*_STINT_KEY).distinct()

    play_observations = stint_observations.where(F.col("player_id").isNotNull())
    game_rosters = _prepare_rosters(rosters, games)
    observations = timeline.derive(
        _with_starters(play_observations, game_rosters), ["stint_no"]
    )
    candidates = _build_lineup_candidates(
        observations, _resolve_player_sides(play_observations, game_rosters), stints
    )
    on_court_players = top_n_per_group(
        candidates,
        [*_STINT_KEY, CHUNK, "is_home"],
        ["doubt", "player_id"],
        lineups.PLAYERS_ON_COURT,
    ).withColumn("is_visitor", ~F.col("is_home"))
    stint_lineups = lineups.build_lineups(
        on_court_players, F.count_if("is_inferred").alias("inferred_players")
    )
    return stints.join(stint_lineups, _STINT_KEY, "left").select(
        "game_id",
        F.col("stint_no").cast("int"),
        lineups.format_lineup("home_lineup"),
        lineups.format_lineup("visitor_lineup"),
        lineups.is_complete().alias("is_complete"),
        F.coalesce("inferred_players", F.lit(0)).alias("inferred_players"),
    )


def _extract_player_observations(timeline: Sequences) -> DataFrame:
    """Aggregate `on_court`, substitution status (`recorded`) and side votes per stint and player.

    Stints with no observed players are preserved as a row with a null `player_id`.
    """
    is_substitution = null_as_false(is_type(play_types.SUBSTITUTION))
    sign = side_sign()
    is_teammate = is_type(play_types.MADE_SHOT, play_types.SUBSTITUTION)
    player2_sign = F.when(is_teammate, sign).when(~is_teammate, -sign)
    player3_sign = F.when(is_type(play_types.MISSED_SHOT), -sign)

    def build_observation(
        slot: int, on_court: Column, home_vote: Column, stints_ago: int = 0
    ) -> Column:
        return F.struct(
            F.col(f"player{slot}_id").alias("player_id"),
            F.lit(stints_ago).alias("stints_ago"),
            on_court.alias("on_court"),
            home_vote.alias("home_vote"),
        )

    present, absent = F.lit(True), F.lit(False)
    play_observations = F.array(
        build_observation(1, present, sign),
        build_observation(2, present, player2_sign),
        build_observation(3, present, player3_sign),
    )
    substitution_observations = F.array(
        build_observation(1, present, sign, stints_ago=1),
        build_observation(2, absent, sign, stints_ago=1),
        build_observation(1, absent, sign),
        build_observation(2, present, sign),
    )
    # Ignore late-entered plays: their event numbers do not identify the stint they occurred in.
    is_in_order = is_substitution | ~null_as_false(game_time() < F.col("time_reached"))
    is_player = is_participant("player_id") & ~F.col("player_id").isin(
        F.col("home_team_id"), F.col("visitor_team_id")
    )
    is_current_stint = F.col("stints_ago") == 0
    return (
        timeline.scan({"time_reached": running_max(game_time())})
        .rows.select(
            "*",
            F.inline(
                F.when(is_substitution, substitution_observations).otherwise(
                    play_observations
                )
            ),
        )
        .groupBy(
            "game_id",
            (F.col("stint_no") - F.col("stints_ago")).alias("stint_no"),
            F.when(is_player & is_in_order, F.col("player_id")).alias("player_id"),
        )
        .agg(
            F.bool_or("on_court").alias("on_court"),
            F.bool_or(
                F.when(is_substitution & is_current_stint, F.col("on_court"))
            ).alias("recorded"),
            F.sum("home_vote").alias("home_votes"),
            F.bool_or(is_current_stint).alias("has_plays"),
        )
    )


def _prepare_rosters(rosters: DataFrame, games: DataFrame) -> DataFrame:
    team_id = F.col("team_id")
    return (
        rosters.dropDuplicates(_PLAYER_KEY)
        .join(games, "game_id")
        .where(team_id.isin(F.col("home_team_id"), F.col("visitor_team_id")))
        .select(
            *_PLAYER_KEY,
            "is_starter",
            (team_id == F.col("home_team_id")).alias("rostered_home"),
        )
    )


def _resolve_player_sides(
    play_observations: DataFrame, game_rosters: DataFrame
) -> DataFrame:
    """Resolve each player's side per game from the roster, or else by majority vote over plays."""
    return (
        play_observations.groupBy(*_PLAYER_KEY)
        .agg(F.nullif(F.sum("home_votes"), F.lit(0)).alias("home_votes"))
        .join(game_rosters, _PLAYER_KEY, "full")
        .select(
            *_PLAYER_KEY,
            F.coalesce("rostered_home", F.col("home_votes") > 0).alias("is_home"),
            F.col("rostered_home").isNotNull().alias("is_rostered"),
        )
        .where(F.col("is_home").isNotNull())
    )


def _with_starters(play_observations: DataFrame, game_rosters: DataFrame) -> DataFrame:
    """Union play observations with starter flags, which are placed before the first stint."""
    starters = game_rosters.where(F.col("is_starter").isNotNull()).select(
        *_PLAYER_KEY,
        F.lit(-1).alias("stint_no"),
        F.col("is_starter").alias("on_court"),
        F.col("is_starter").alias("recorded"),
    )
    return play_observations.select(*starters.columns).unionByName(starters)


def _build_lineup_candidates(
    observations: Sequences, player_sides: DataFrame, stints: DataFrame
) -> DataFrame:
    """Return one row per stint and candidate player, with an uncertainty score in `doubt`."""
    final_stints = stints.groupBy("game_id").agg(F.max("stint_no").alias("final_stint"))
    observed_stint = F.col("seen_in")
    prev_obs = F.col("before")
    next_obs = F.col("after")
    observation = F.struct("stint_no", "on_court")
    forward_scans = {
        "before": previous_non_null(observation),
        "on_record": last_non_null(F.col("recorded"), default=False),
    }
    on_court_observations = (
        observations.scan(forward_scans, within=["player_id"])
        .scan(
            {"after": previous_non_null(observation)},
            within=["player_id"],
            backward=True,
        )
        .rows.where("on_court")
        .withColumnRenamed("stint_no", "seen_in")
        .join(player_sides.join(splittable(final_stints), "game_id"), _PLAYER_KEY)
    )
    # Forward-fill each observation up to the next, and backfill after a preceding off-court one.
    start_stint = F.when(prev_obs["on_court"], observed_stint).otherwise(
        F.coalesce(prev_obs["stint_no"] + 1, F.lit(0))
    )
    end_stint = F.coalesce(next_obs["stint_no"] - 1, "final_stint")
    adjacent_on_court = F.when(F.col("stint_no") < observed_stint, prev_obs).otherwise(
        next_obs
    )["on_court"]
    weight = (
        F.when(adjacent_on_court, 0)
        .when(~adjacent_on_court, _CONTRADICTION_WEIGHT)
        .otherwise(1)
    )
    is_confirmed = (
        F.col("is_rostered")
        & F.col("on_record")
        & (F.col("stint_no") >= observed_stint)
    )
    return expand_ranges(
        on_court_observations, "game_id", "stint_no", start_stint, end_stint
    ).select(
        *_STINT_KEY,
        CHUNK,
        "player_id",
        "is_home",
        (F.abs(F.col("stint_no") - observed_stint) * weight).alias("doubt"),
        (~is_confirmed).alias("is_inferred"),
    )
