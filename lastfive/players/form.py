"""Player performance trends across games and seasons, computed from `standings.game_totals`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastfive.functions.common import has_multiple_values
from lastfive.functions.weights import units_as_wins
from lastfive.operators.ranking import score_distribution
from lastfive.operators.sequences import (
    previous_non_null,
    running_max,
    running_sum,
    sequences,
)
from lastfive.workspace import checkpoint

POSITION_GROUPS = ("G", "F", "C")


def ranked_game_scores(game_totals: DataFrame) -> DataFrame:
    """Return each player's score and rank within each game."""
    score = F.col("score_units")
    starts_new_rank = ~score.eqNullSafe(F.col("next_better"))
    ranked = (
        sequences(checkpoint(game_totals), "game_id", ["score_units", "player_id"])
        .scan(
            {"place": running_sum(F.lit(1)), "next_better": previous_non_null(score)},
            backward=True,
        )
        .scan(
            {"game_rank": running_max(F.when(starts_new_rank, F.col("place")))},
            backward=True,
        )
    )
    return ranked.rows.select(
        "game_id",
        "player_id",
        "season",
        "game_date",
        "credit_count",
        units_as_wins("score_units").alias("game_score"),
        F.col("game_rank").cast("int"),
    )


def rolling_form(game_totals: DataFrame, window_size: int = 10) -> DataFrame:
    """Compute each player's rolling mean, career total and drawdown from peak after each game."""
    running_totals = (
        sequences(checkpoint(game_totals), "player_id", ["game_date", "game_id"])
        .scan(
            {
                "game_no": running_sum(F.lit(1)),
                "career": running_sum(F.col("score_units")),
            }
        )
        .scan({"peak": running_max(F.col("career"))})
        .rows
    )
    # The rolling sum is the running total minus its value `window_size` games earlier.
    lagged_totals = running_totals.select(
        "player_id",
        (F.col("game_no") + window_size).alias("game_no"),
        F.col("career").alias("career_then"),
    )
    rolling_sum = F.col("career") - F.coalesce("career_then", F.lit(0))
    return running_totals.join(lagged_totals, ["player_id", "game_no"], "left").select(
        "player_id",
        "game_id",
        "game_no",
        units_as_wins(rolling_sum / F.least("game_no", F.lit(window_size))).alias(
            "recent_mean"
        ),
        units_as_wins("career").alias("career_total"),
        units_as_wins(F.col("peak") - F.col("career")).alias("below_peak"),
    )


def season_totals(game_totals: DataFrame) -> DataFrame:
    """Aggregate `game_count`, exact `score_units` and `season_mean` (wins) by player and season."""
    total_units = F.sum("score_units")
    game_count = F.count("*")
    return game_totals.groupBy("season", "player_id").agg(
        game_count.alias("game_count"),
        total_units.alias("score_units"),
        units_as_wins(total_units / game_count).alias("season_mean"),
    )


def season_pairs(player_seasons: DataFrame) -> DataFrame:
    """Pair each player's means from `season_totals` across consecutive seasons.

    `earlier` and `later` hold the two means, `season` is the earlier season, and `fewest_games`
    is the smaller of the two game counts.
    """
    player_window = Window.partitionBy("player_id").orderBy("season")
    next_season = F.lead(F.struct("season", "season_mean", "game_count")).over(
        player_window
    )
    return (
        player_seasons.withColumn("next", next_season)
        .where(F.col("next.season") - 1 == F.col("season"))
        .select(
            "season",
            F.col("season_mean").alias("earlier"),
            F.col("next.season_mean").alias("later"),
            F.least("game_count", "next.game_count").alias("fewest_games"),
        )
    )


def season_persistence(
    game_totals: DataFrame, min_games: Sequence[int] = (1, 3, 10)
) -> DataFrame:
    """Correlate players' mean scores across consecutive seasons for each `min_games` threshold."""
    pairs = (
        season_pairs(season_totals(game_totals))
        .withColumn("min_games", F.explode(F.lit(list(min_games))))
        .where(F.col("fewest_games") >= F.col("min_games"))
    )
    is_defined = (
        (F.count("*") >= 3)
        & has_multiple_values("earlier")
        & has_multiple_values("later")
    )
    correlation = F.try_divide(
        F.covar_pop("earlier", "later"), F.stddev_pop("earlier") * F.stddev_pop("later")
    )
    return pairs.groupBy("season", "min_games").agg(
        F.count("*").alias("pair_count"),
        F.when(is_defined, correlation).alias("correlation"),
    )


def position_percentiles(game_totals: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each player's score percentile within their season and position group."""
    initial = F.upper(F.substring(F.trim("court_position"), 1, 1))
    position_group = F.when(initial.isin(*POSITION_GROUPS), initial).otherwise(
        "Unknown"
    )
    positions = players.select("player_id", position_group.alias("position_group"))
    scores = checkpoint(season_totals(game_totals).join(positions, "player_id"))

    group_keys = ["season", "position_group"]
    group_sizes = scores.groupBy(*group_keys).agg(F.count("*").alias("peer_count"))
    distribution = checkpoint(
        score_distribution(scores, "score_units", group_keys).join(
            group_sizes, group_keys
        )
    )
    # The median is the score spanning the group's midpoint, or the mean of the two adjacent to it.
    count_above = F.col("above")
    peer_count = F.col("peer_count")
    medians = (
        distribution.where(
            peer_count.between(count_above * 2, (count_above + F.col("ties")) * 2)
        )
        .groupBy(*group_keys)
        .agg(units_as_wins(F.avg("score_units")).alias("peer_median"))
    )
    return scores.join(
        distribution.join(medians, group_keys), [*group_keys, "score_units"]
    ).select(
        "season",
        "player_id",
        "position_group",
        units_as_wins("score_units").alias("season_score"),
        "peer_count",
        ((peer_count - count_above) / peer_count).alias("share_at_or_below"),
        "peer_median",
    )


def shrunk_ratings(game_totals: DataFrame, prior_games: int = 10) -> DataFrame:
    """Shrink each player's mean score to the global mean by adding `prior_games` average games."""
    career_totals = checkpoint(
        game_totals.groupBy("player_id").agg(
            F.count("*").alias("game_count"), F.sum("score_units").alias("score_units")
        )
    )
    prior_mean = career_totals.agg(F.sum("score_units") / F.sum("game_count")).scalar()
    total_units = F.col("score_units")
    game_count = F.col("game_count")
    return career_totals.select(
        "player_id",
        "game_count",
        units_as_wins(total_units / game_count).alias("mean_score"),
        units_as_wins(
            (total_units + prior_mean * prior_games) / (game_count + prior_games)
        ).alias("rating"),
        (game_count / (game_count + prior_games)).alias("reliability"),
    )
