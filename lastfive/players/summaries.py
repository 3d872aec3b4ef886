"""Approximate distinct counts and quantiles computed with bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastfive.functions.common import lookup
from lastfive.functions.events import NO_PARTICIPANT_ID, PLAYER_SLOTS
from lastfive.functions.weights import units_as_wins

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def participation_sketches(clutch_plays: DataFrame, games: DataFrame) -> DataFrame:
    """Build row counts and HyperLogLog sketches of participants and games per season and phase."""
    id_cols = [
        F.nullif(f"player{slot}_id", F.lit(NO_PARTICIPANT_ID)) for slot in PLAYER_SLOTS
    ]
    sketch1, sketch2, sketch3 = (
        F.hll_sketch_agg(id_col, _SKETCH_BITS) for id_col in id_cols
    )
    return (
        clutch_plays.join(games.select("game_id", "season"), "game_id")
        .groupBy("season", "season_type")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_union(F.hll_union(sketch1, sketch2), sketch3).alias("participants"),
            F.hll_sketch_agg("game_id", _SKETCH_BITS).alias("games"),
        )
    )


def participation(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into approximate distinct counts per phase, per season and overall."""
    rollup_keys = ["season", "season_type"]
    grain = lookup({0b00: "phase", 0b01: "season", 0b11: "all"}, F.grouping_id())
    return (
        sketches.rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("participants")).alias(
                "approx_participants"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("games")).alias("approx_games"),
        )
        .select(
            "grain", *rollup_keys, "row_count", "approx_participants", "approx_games"
        )
    )


def score_quantiles(
    game_totals: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate game score percentiles per season, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("score_units", probabilities, _QUANTILE_ACCURACY)
    return (
        game_totals.groupBy("season")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "season", "row_count", F.explode("quantiles").alias("pct", "score_units")
        )
        .select(
            "season",
            "pct",
            "row_count",
            units_as_wins("score_units").alias("approx_score"),
        )
    )
