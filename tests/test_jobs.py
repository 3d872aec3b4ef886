"""Test that every job with an exact result matches its reference SQL query."""

import pytest

from lastfive.plans.catalog import jobs
from lastfive.plans.statements import has_statement, statement
from tests.comparing import assert_matches_sql

JOBS = jobs()


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), statement(name), odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "clutch_report_run",
        "delivered_files_scores",
        "closing_lineups",
        "clutch_season_persistence",
        "scoring_runs",
        "clutch_usage_rates",
        "player_team_spells",
        "participant_recovery",
        "teammate_components",
    ],
)
def test_matches_sql_on_realistic_games(spark, league_dir, name):
    assert_matches_sql(JOBS[name](spark, league_dir), statement(name), league_dir)


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize(
    "name",
    [
        "clutch_scores",
        "play_timeline",
        "play_quality_audit",
        "go_ahead_shots",
        "possessions",
        "after_timeout_outcomes",
        "lineup_stints",
        "closing_lineups",
        "player_game_scores",
        "player_rolling_form",
        "clutch_shot_streaks",
        "player_team_spells",
    ],
)
def test_matches_sql_with_groups_split_across_tasks(spark, odd_dir, name):
    assert_matches_sql(JOBS[name](spark, odd_dir), statement(name), odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "clutch_report_run",
        "play_archive_write",
        "incremental_clutch_scores",
        "stream_delivery_folder",
        "stream_live_scoreboard",
        "team_clutch_rollup",
        "approx_clutch_participation",
        "assist_pagerank",
        "adjusted_plus_minus",
        "similar_players",
        "player_archetypes",
        "play_type_classifier",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
