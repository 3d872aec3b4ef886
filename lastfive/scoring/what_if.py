"""Rescore plays with alternative rules, weights or thresholds. Each job shuffles the plays once."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastfive.functions.common import sum_where
from lastfive.functions.weights import units_as_wins
from lastfive.operators.ranking import with_rank
from lastfive.rules import STANDARD, Rules
from lastfive.scoring import ledger
from lastfive.scoring.leaderboards import PLAYER
from lastfive.scoring.situations import clutch_plays


def corrected_rules_scores(
    plays: DataFrame,
    *,
    fix_missed_two_weight: bool = False,
    fix_visitor_side: bool = False
) -> DataFrame:
    """Compare each named player's standard score to their score with the selected fixes enabled."""
    corrected_rules = Rules(
        fix_missed_two_weight=fix_missed_two_weight, fix_visitor_side=fix_visitor_side
    )
    clutch_df = clutch_plays(plays)

    def compute_credits(rules: Rules, is_fixed: bool) -> DataFrame:
        credits = _filter_named_players(ledger.clutch_credits(clutch_df, rules))
        return credits.select(*PLAYER, "score_units", F.lit(is_fixed).alias("is_fixed"))

    default_units = sum_where(~F.col("is_fixed"), "score_units")
    corrected_units = sum_where(F.col("is_fixed"), "score_units")
    return (
        compute_credits(STANDARD, False)
        .unionByName(compute_credits(corrected_rules, True))
        .groupBy(*PLAYER)
        .agg(
            units_as_wins(default_units).alias("default_score"),
            units_as_wins(corrected_units).alias("corrected_score"),
            units_as_wins(corrected_units - default_units).alias("difference"),
        )
    )


def weight_scheme_scores(plays: DataFrame, schemes: DataFrame) -> DataFrame:
    """Score and rank named players per scheme, given (scheme_name, event_type, weight_milli) rows.

    Scores are linear in the weights, so labels are pre-aggregated per player before the join fans
    out across schemes. Labels with a missing or null weight in a scheme contribute 0.
    """
    labels = _filter_named_players(
        ledger.attribute(ledger.weighted_labels(clutch_plays(plays)))
    )
    multiplier_totals = labels.groupBy(*PLAYER, "event_type").agg(
        F.sum("multiplier_tenths").alias("tenths")
    )
    totals = (
        multiplier_totals.join(schemes.where(F.col("weight_milli") != 0), "event_type")
        .groupBy("scheme_name", *PLAYER)
        .agg(F.sum(F.col("tenths") * F.col("weight_milli")).alias("score_units"))
    )
    return with_rank(totals, "score_units", "scheme_rank", ["scheme_name"]).select(
        "scheme_name",
        *PLAYER,
        units_as_wins("score_units").alias("total_clutchscore"),
        "scheme_rank",
    )


def threshold_sweep(
    plays: DataFrame,
    max_margins: Sequence[int] = (3, 6, 10),
    max_seconds: Sequence[int] = (60, 120, 300),
) -> DataFrame:
    """Score and rank named players for every combination of margin and clock thresholds.

    Plays are scored once at the widest thresholds and pre-aggregated by the tightest thresholds
    they meet. Only those aggregates are exploded across the wider thresholds.
    """
    widest_rules = replace(
        STANDARD, max_margin=max(max_margins), max_seconds=max(max_seconds)
    )
    threshold_columns = ["max_margin", "max_seconds"]
    tier_totals = (
        _filter_named_players(ledger.player_credits(plays, widest_rules))
        .groupBy(
            *PLAYER,
            _tightest_threshold(F.abs("scoremargin"), max_margins).alias("margin_tier"),
            _tightest_threshold(F.col("seconds_remaining"), max_seconds).alias(
                "seconds_tier"
            ),
        )
        .agg(
            F.count("*").alias("credit_count"),
            F.sum("score_units").alias("score_units"),
        )
    )
    totals = (
        tier_totals.withColumn(
            "max_margin", _explode_thresholds("margin_tier", max_margins)
        )
        .withColumn("max_seconds", _explode_thresholds("seconds_tier", max_seconds))
        .groupBy(*threshold_columns, *PLAYER)
        .agg(
            F.sum("credit_count").alias("credit_count"),
            F.sum("score_units").alias("score_units"),
        )
    )
    return with_rank(totals, "score_units", "setting_rank", threshold_columns).select(
        *threshold_columns,
        *PLAYER,
        "credit_count",
        units_as_wins("score_units").alias("total_clutchscore"),
        "setting_rank",
    )


def _filter_named_players(credits: DataFrame) -> DataFrame:
    return credits.dropna(subset=list(PLAYER))


def _tightest_threshold(value: Column, thresholds: Sequence[int]) -> Column:
    return F.coalesce(
        *(F.when(value <= threshold, threshold) for threshold in sorted(thresholds))
    )


def _explode_thresholds(tier_column: str, thresholds: Sequence[int]) -> Column:
    return F.explode(
        F.filter(
            F.lit(sorted(set(thresholds))),
            lambda threshold: threshold >= F.col(tier_column),
        )
    )
