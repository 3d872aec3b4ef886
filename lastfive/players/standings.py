"""Standings by player id, season, week and team. Name variants of an id are aggregated together.

Credits are pre-aggregated before every join to avoid skew from players with many credits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastfive.functions.common import lookup, sum_where
from lastfive.functions.events import NO_PARTICIPANT_ID
from lastfive.functions.weights import label_trait, units_as_wins
from lastfive.operators.ranking import top_n_per_group
from lastfive.rules import LABEL_KINDS, STANDARD, Rules


def registered_scores(
    credits: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the score and official name per id, including team and unattributed credit."""
    totals = credits.groupBy("player_id").agg(
        F.count_distinct("player_name").alias("spellings"),
        units_as_wins(F.sum("score_units")).alias("total_clutchscore"),
    )
    player_lookup = players.select(
        "player_id", "full_name", F.lit(True).alias("is_player")
    )
    id_kind = (
        F.when(F.col("player_id") == NO_PARTICIPANT_ID, "nobody")
        .when(F.col("is_player"), "player")
        .when(F.col("team_id").isNotNull(), "team")
        .otherwise("unregistered")
    )
    official_name = F.when(id_kind == "player", F.col("full_name")).when(
        id_kind == "team", F.col("team_name")
    )
    return (
        totals.join(player_lookup, "player_id", "left")
        .join(teams, F.col("player_id") == F.col("team_id"), "left")
        .select(
            "player_id",
            id_kind.alias("id_kind"),
            official_name.alias("official_name"),
            "spellings",
            "total_clutchscore",
        )
    )


def season_leaderboards(
    credits: DataFrame, games: DataFrame, players: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` registered players per season and phase."""
    group_keys = ["season", "season_type"]
    totals = (
        _aggregate_per_game(credits, "season_type")
        .join(games, "game_id")
        .groupBy(*group_keys, "player_id")
        .agg(
            F.count("*").alias("game_count"), F.sum("score_units").alias("score_units")
        )
        .join(players, "player_id")
    )
    return top_n_per_group(
        totals, group_keys, [F.desc("score_units"), "player_id"], limit
    ).select(
        *group_keys,
        "place",
        "player_id",
        "full_name",
        "game_count",
        units_as_wins("score_units").alias("adjusted_ewpa"),
    )


def weekly_race(
    credits: DataFrame,
    games: DataFrame,
    players: DataFrame,
    limit: int = 10,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Return the top `limit` registered players by season-to-date score after each week."""
    first_week = min(phase.first_week for phase in rules.phases)
    last_week = max(phase.last_week for phase in rules.phases)
    week = F.col("week_of_season")
    weekly_totals = (
        _aggregate_per_game(
            credits.where(week.between(first_week, last_week)), "week_of_season"
        )
        .join(games, "game_id")
        .groupBy("season", "player_id", "week_of_season")
        .agg(F.sum("score_units").alias("score_units"))
        .join(players.select("player_id"), "player_id")
    )
    # Each player has at most one row per week. Forward-fill running totals over missing weeks.
    season_window = Window.partitionBy("season", "player_id").orderBy(week)
    running_totals = weekly_totals.withColumns(
        {
            "running_units": F.sum("score_units").over(season_window),
            "stands_until": F.lead(week, 1, last_week + 1).over(season_window) - 1,
        }
    ).withColumn("week_of_season", F.explode(F.sequence(week, "stands_until")))
    group_keys = ["season", "week_of_season"]
    return top_n_per_group(
        running_totals, group_keys, [F.desc("running_units"), "player_id"], limit
    ).select(
        *group_keys,
        "place",
        "player_id",
        units_as_wins("running_units").alias("running_score"),
    )


def team_rollup(credits: DataFrame, rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up credits by league, team and phase, using each player's team in that game."""
    player_teams = rosters.select("game_id", "player_id", "team_id").distinct()
    player_totals = (
        _aggregate_per_game(credits, "season_type")
        .join(player_teams, ["game_id", "player_id"])
        .groupBy("team_id", "season_type", "player_id")
        .agg(
            F.sum("credit_count").alias("credit_count"),
            F.sum("score_units").alias("score_units"),
        )
        .join(teams, "team_id", "left")
    )
    rollup_keys = ["league_id", "team_id", "season_type"]
    grain = lookup(
        {0b000: "phase", 0b001: "team", 0b011: "league", 0b111: "all"}, F.grouping_id()
    )
    return (
        player_totals.rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            F.sum("credit_count").alias("credit_count"),
            F.count_distinct("player_id").alias("player_count"),
            units_as_wins(F.sum("score_units")).alias("adjusted_ewpa"),
        )
        .select("grain", *rollup_keys, "credit_count", "player_count", "adjusted_ewpa")
    )


def label_profile(credits: DataFrame) -> DataFrame:
    """Pivot each player id's score into one column per label family."""
    families = dict.fromkeys(kind.family for kind in LABEL_KINDS.values())
    family_aggs = [
        units_as_wins(sum_where(F.col("family") == family, "score_units")).alias(family)
        for family in families
    ]
    return (
        credits.withColumn("family", label_trait("family"))
        .groupBy("player_id")
        .agg(
            *family_aggs, units_as_wins(F.sum("score_units")).alias("total_clutchscore")
        )
    )


def game_totals(credits: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Return `credit_count` and exact `score_units` per registered player and game in `games`."""
    return (
        _aggregate_per_game(credits)
        .join(games.select("game_id", "season", "game_date"), "game_id")
        .join(players.select("player_id"), "player_id")
    )


def _aggregate_per_game(credits: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate credits by game and player. The input is partitioned by game, avoiding a shuffle."""
    return credits.groupBy("game_id", "player_id", *extra_keys).agg(
        F.count("*").alias("credit_count"), F.sum("score_units").alias("score_units")
    )
