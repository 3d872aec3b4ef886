"""Confidence intervals and significance tests for players' clutch performance."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.functions.weights import units_as_wins
from lastfive.operators.partitions import shuffle_partitions
from lastfive.workspace import register_module_by_value

register_module_by_value(__name__)


def bootstrap_intervals(
    game_totals: DataFrame,
    min_games: int = 3,
    confidence_level: float = 0.9,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each player's mean score per game.

    Resampling only needs score frequencies, so each player's games are first aggregated into a
    histogram. Scores are small integers, so histograms stay small regardless of career length.
    The random generator is seeded per player, so results do not depend on the partitioning.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @F.pandas_udf("array<bigint>")
    def bootstrap_totals(
        player_ids: pd.Series, scores: pd.Series, counts: pd.Series
    ) -> pd.Series:
        def bootstrap_player(
            player_id: int, values: np.ndarray, frequencies: np.ndarray
        ) -> np.ndarray:
            rng = np.random.default_rng([seed, player_id % 2**64])
            totals = (
                rng.multinomial(
                    frequencies.sum(), frequencies / frequencies.sum(), num_resamples
                )
                @ values
            )
            return np.quantile(totals, quantiles, method="inverted_cdf")

        return pd.Series(list(map(bootstrap_player, player_ids, scores, counts)))

    game_count = F.col("game_count")
    histograms = (
        game_totals.groupBy("player_id", "score_units")
        .count()
        .repartition(shuffle_partitions(game_totals), "player_id")
        .groupBy("player_id")
        .agg(
            F.sum("count").alias("game_count"),
            F.sum(F.col("count") * F.col("score_units")).alias("total"),
            F.sort_array(F.collect_list(F.struct("score_units", "count"))).alias(
                "histogram"
            ),
        )
        .where(game_count >= min_games)
    )
    interval = bootstrap_totals("player_id", "histogram.score_units", "histogram.count")
    return histograms.withColumn("interval", interval).select(
        "player_id",
        "game_count",
        units_as_wins(F.col("total") / game_count).alias("mean_score"),
        units_as_wins(F.col("interval")[0] / game_count).alias("low_score"),
        units_as_wins(F.col("interval")[1] / game_count).alias("high_score"),
    )


def shooting_significance(splits: DataFrame) -> DataFrame:
    """Test whether each player in `shooting_splits` shoots better in clutch time.

    Returns the p-value of a one-sided Fisher's exact test (the hypergeometric upper tail).
    """
    count_columns = ["clutch_shots", "clutch_made", "other_shots", "other_made"]
    clutch_shots, clutch_made, other_shots, other_made = (
        F.col(name).cast("double") for name in count_columns
    )
    tail_prob = _hypergeometric_tail(
        clutch_shots + other_shots, clutch_made + other_made, clutch_shots, clutch_made
    )
    p_value = F.when(clutch_made == 0, 1.0).otherwise(tail_prob)
    eligible_splits = splits.where((clutch_shots > 0) & (other_shots > 0))
    return eligible_splits.select("player_id", *count_columns, p_value.alias("p_value"))


def _hypergeometric_tail(
    shots: Column, makes: Column, sample_size: Column, observed: Column
) -> Column:
    """Return the probability of at least `observed` makes in a sample of `sample_size` shots."""
    mean = sample_size * makes / shots
    stddev = F.sqrt(mean * (1 - makes / shots) * (shots - sample_size) / (shots - 1))

    # Sum only over counts with non-negligible probability, computing each term by recurrence.
    half_width = stddev * 6 + 10
    lower_bound = F.ceil(
        F.greatest(mean - half_width, sample_size + makes - shots, F.lit(0))
    )
    upper_bound = F.floor(F.least(mean + half_width, sample_size, makes))

    def build_state(term: Column, total: Column, tail: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"), tail.alias("tail"))

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"]
        ratio = (
            (makes - k)
            * (sample_size - k)
            / ((shots - makes - sample_size + k + 1) * (k + 1))
        )
        tail_term = F.when(k >= observed, term).otherwise(0.0)
        return build_state(term * ratio, acc["total"] + term, acc["tail"] + tail_term)

    initial_state = build_state(F.lit(1.0), F.lit(0.0), F.lit(0.0))
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        add_term,
        lambda acc: acc["tail"] / acc["total"],
    )
