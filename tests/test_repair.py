"""Test repair jobs by corrupting valid games and measuring how much data is recovered."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lastfive.games import lineups
from lastfive.operators.sequences import MAX_GROUP_ROWS_SETTING
from lastfive.plans import quality
from lastfive.plans.inputs import Inputs
from lastfive.quality.lineup_repair import repair_lineups
from lastfive.quality.sequence_repair import repair_sequences
from lastfive.scoring.situations import with_clock_and_margin
from lastfive.sources.schemas import PLAY_KEY
from tests.comparing import collect_sorted_rows
from tests.odd_archive import write_tables


def hash_sample_predicate(num_buckets, *columns):
    return F.pmod(F.xxhash64(*columns, F.lit(num_buckets)), num_buckets) == 0


def write_corrupted_game(data_dir):
    """Write a sequence of home-team dunks. The descriptions and corruption are synthetic."""
    start = datetime(2024, 1, 1)
    plays = [
        {
            "game_id": 1,
            "eventnum": eventnum,
            "period": period,
            "pctimestring": clock,
            "scoremargin": margin,
            "eventmsgtype": 1,
            "eventmsgactiontype": 7,
            "homedescription": "Dunk",
            "player1_id": eventnum,
            "logged_at": start + timedelta(seconds=wall_seconds),
            "received_at": start,
        }
        for eventnum, period, clock, margin, wall_seconds in [
            (1, 4, "2:00", "-6", 0),
            (2, 4, "--:--", "-4", 30),
            (3, None, "1:20", "2", 40),
            (4, 4, "0:30.7", "2?", 90),
            (5, 4, "0:20", "n/a", 100),
            (6, 4, "1:00", "tie", 60),
        ]
    ]
    return write_tables(data_dir, {"plays": plays + plays[:1]})


def test_repairs_each_corruption_type(spark, tmp_path):
    repairs = quality.play_sequence_repair(spark, write_corrupted_game(tmp_path)).drop(
        "game_id"
    )
    assert collect_sorted_rows(repairs) == [
        (1, 1, 4, 120, -6, False, False, False),
        (2, 2, 4, 90, -4, False, True, False),
        (3, 3, 4, 80, -2, False, True, True),
        (4, 5, 4, 30, 2, False, True, True),
        (5, 6, 4, 20, 4, False, False, True),
        (6, 4, 4, 60, 0, True, False, True),
    ]


def test_repaired_plays_are_scored_exactly_once(spark, tmp_path):
    scores = quality.repaired_clutch_scores(spark, write_corrupted_game(tmp_path))
    assert collect_sorted_rows(scores["player_id", "total_ewpa"]) == [
        (player, 0.022) for player in range(1, 7)
    ]


def test_recovers_missing_clocks_and_flipped_margins(spark, league_dir):
    inputs = Inputs(spark, league_dir)
    is_masked = hash_sample_predicate(23, *PLAY_KEY)
    is_flipped = hash_sample_predicate(29, *PLAY_KEY) & (F.col("margin") != 0)
    parsed = with_clock_and_margin(inputs.plays)
    corrupted = parsed.withColumns(
        {
            "pctimestring": F.when(~is_masked, F.col("pctimestring")),
            "scoremargin": F.when(
                is_flipped, (-F.col("margin")).cast("string")
            ).otherwise(F.col("scoremargin")),
        }
    )
    expected = parsed.select(
        *PLAY_KEY, "margin", F.col("seconds_remaining").alias("clock")
    )
    clock_error = F.abs(F.col("seconds_remaining") - F.col("clock"))
    mean_clock_error, margin_accuracy = (
        repair_sequences(corrupted, inputs.games)
        .join(expected, list(PLAY_KEY))
        .agg(
            F.avg(F.when(is_masked & (F.col("clock") >= 0), clock_error)),
            F.avg(
                F.when(
                    is_flipped, (F.col("margin_after") == F.col("margin")).cast("int")
                )
            ),
        )
        .first()
    )
    assert mean_clock_error < 3
    assert margin_accuracy > 0.95


def test_recovers_lineups_with_missing_starters_and_substitutions(spark, league_dir):
    inputs = Inputs(spark, league_dir)
    rosters = inputs.table("game_rosters").where(
        ~hash_sample_predicate(10, "game_id", "player_id")
    )
    # Null out the substituted player IDs instead of dropping the play, to preserve stint numbers.
    is_masked = (F.col("eventmsgtype") == 8) & hash_sample_predicate(20, *PLAY_KEY)
    plays = inputs.plays.withColumns(
        {
            column: F.when(is_masked, None).otherwise(F.col(column))
            for column in ("player1_id", "player2_id")
        }
    )

    def collect_lineups(stints):
        return set(
            collect_sorted_rows(
                stints["game_id", "stint_no", "home_lineup", "visitor_lineup"]
            )
        )

    expected = collect_lineups(
        lineups.format_stints(inputs.stints().where("is_complete"))
    )
    unrepaired = collect_lineups(
        lineups.format_stints(lineups.stints(plays, inputs.games, rosters))
    )
    repaired = collect_lineups(repair_lineups(plays, inputs.games, rosters))
    assert {stint[:2] for stint in repaired} == {stint[:2] for stint in unrepaired}
    assert len(expected & unrepaired) < 0.3 * len(expected)
    assert len(expected & repaired) > 0.85 * len(expected)


def test_repairs_are_unchanged_when_games_are_split(spark, odd_dir, set_conf):
    jobs = [quality.play_sequence_repair, quality.lineup_repair]
    unsplit_results = [collect_sorted_rows(job(spark, odd_dir)) for job in jobs]
    set_conf(MAX_GROUP_ROWS_SETTING, 1)
    assert [collect_sorted_rows(job(spark, odd_dir)) for job in jobs] == unsplit_results
