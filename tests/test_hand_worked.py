"""Test game analyses and season models against hand-calculated values for synthetic games."""

from datetime import date, datetime, timedelta

import pytest

from lastfive.plans.catalog import jobs
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_archive import write_tables

HOME, VISITOR = 100, 200
# Final plays of a valid game: clock, margin, event type, team, player IDs, acting team's description.
PLAYS = [
    ("6:00", "2", 1, HOME, (1, 2, 0), "Layup (1 AST)"),
    ("4:50", None, 2, VISITOR, (11, 0, 3), "MISS Layup"),
    ("4:45", None, 4, HOME, (4, 0, 0), "REBOUND"),
    ("4:30", None, 5, HOME, (5, 12, 0), "Bad Pass Turnover"),
    ("4:20", "-1", 1, VISITOR, (12, 0, 0), "3PT Jump Shot"),
    ("4:20", None, 8, HOME, (5, 6, 0), "SUB"),
    ("0:10", None, 6, VISITOR, (13, 6, 0), "S.FOUL"),
    ("0:10", "TIE", 3, HOME, (6, 0, 0), "Free Throw 1 of 2"),
    ("0:10", "1", 3, HOME, (6, 0, 0), "Free Throw 2 of 2"),
    ("0:00", "1", 13, None, (0, 0, 0), None),
]
VISITOR_LINEUP = "11,12,13,14,15"
# The home team wins, so its win probability is 2/3 in observed states and 1/2 in unobserved ones.
WIN_PROBABILITY_SWING = 2 / 3 - 1 / 2

EXPECTED = {
    "play_timeline": [
        (1, 1, 360, 0, 0, 2, 2, "home", False),
        (1, 2, 290, 70, 2, 2, 0, "visitor", True),
        (1, 3, 285, 5, 2, 2, 0, "home", True),
        (1, 4, 270, 15, 2, 2, 0, "home", True),
        (1, 5, 260, 10, 2, -1, 3, "visitor", True),
        (1, 6, 260, 0, -1, -1, 0, "home", True),
        (1, 7, 10, 250, -1, -1, 0, "visitor", True),
        (1, 8, 10, 0, -1, 0, 1, "home", True),
        (1, 9, 10, 0, 0, 1, 1, "home", True),
        (1, 10, 0, 10, 1, 1, 0, None, True),
    ],
    "possessions": [
        (1, 1, 4, HOME, 1, 1, 2, 1, 0, False),
        (1, 2, 4, VISITOR, 2, 2, 0, 1, 0, True),
        (1, 3, 4, HOME, 3, 4, 0, 0, 1, True),
        (1, 4, 4, VISITOR, 5, 5, 3, 1, 0, True),
        (1, 5, 4, HOME, 8, 9, 2, 0, 0, True),
    ],
    "lineup_stints": [
        (1, 0, "1,2,3,4,5", VISITOR_LINEUP, True, 100, -1, 100, -3),
        (1, 1, "1,2,3,4,6", VISITOR_LINEUP, True, 260, 2, 260, 2),
    ],
    "clutch_usage_rates": [
        (1, 0, 1, 1, 1, 0.0, 1.0),
        *[(player, 0, 1, 0, 1, 0.0, 0.0) for player in (2, 3, 4)],
        (5, 1, 1, 0, 1, 1.0, 0.0),
        *[(player, 1, 2, 0, 0, 0.5, None) for player in (11, 12)],
        *[(player, 0, 2, 0, 0, 0.0, None) for player in (13, 14, 15)],
    ],
    "player_box_scores": [
        (1, 1, False, 2, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 2, False, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0),
        (1, 3, True, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 0),
        (1, 4, True, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0),
        (1, 5, True, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0),
        (1, 6, True, 2, 0, 0, 0, 2, 0, 0, 0, 0, 0, 0),
        (1, 11, True, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 12, True, 3, 1, 1, 1, 0, 0, 0, 1, 0, 0, 0),
        (1, 13, True, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    ],
    "play_quality_audit": [(1, 10, 1, 0, 0, 0, 0, 0, 0, True, True)],
    # Only the three-pointer starts from a state that is unobserved in its 30-second bucket.
    "player_win_probability_added": [
        (4, 1, 0.0, 0.0, 0.0),
        (5, 1, 0.0, 0.0, 0.0),
        (6, 2, 0.0, 0.0, 0.0),
        (11, 1, 0.0, 0.0, 0.0),
        (12, 1, 0.0, -WIN_PROBABILITY_SWING, -WIN_PROBABILITY_SWING),
    ],
    "lineup_repair": [
        (1, 0, "1,2,3,4,5", VISITOR_LINEUP, True, 0),
        (1, 1, "1,2,3,4,6", VISITOR_LINEUP, True, 0),
    ],
}
EXPECTED["play_sequence_repair"] = [
    (1, eventnum, eventnum, 4, seconds, margin, False, False, False)
    for _, eventnum, seconds, _, _, margin, *_ in EXPECTED["play_timeline"]
]

# Clutch dunk counts for players 1, 2 and 3. Each season has one game.
DUNKS_BY_SEASON = {2022: (1, 2, 3), 2023: (2, 4, 6), 2024: (3, 1, 2)}
DUNK_SCORE = 0.022


def make_play_row(game_id, eventnum, clock, margin, code, team, players, description):
    return {
        "game_id": game_id,
        "eventnum": eventnum,
        "period": 4,
        "week_of_season": 10,
        "pctimestring": clock,
        "scoremargin": margin,
        "eventmsgtype": code,
        "eventmsgactiontype": 1,
        "homedescription" if team == HOME else "visitordescription": description,
        "player1_team_id": team,
        "logged_at": datetime(2024, 1, 1) + timedelta(minutes=eventnum),
        **{f"player{slot}_id": player for slot, player in enumerate(players, 1)},
    }


def make_game_row(game_id, season):
    matchup = {"home_team_id": HOME, "visitor_team_id": VISITOR, "home_won": True}
    return {
        "game_id": game_id,
        "season": season,
        "game_date": date(season, 12, 1),
        **matchup,
    }


@pytest.fixture(scope="module")
def game_dir(tmp_path_factory):
    plays = [
        make_play_row(1, eventnum, *play) for eventnum, play in enumerate(PLAYS, 1)
    ]
    players_by_team = {HOME: range(1, 7), VISITOR: range(11, 17)}
    rosters = [
        {
            "game_id": 1,
            "player_id": player,
            "team_id": team,
            "is_starter": player % 10 < 6,
        }
        for team, players in players_by_team.items()
        for player in players
    ]
    tables = {
        "plays": plays + plays[4:5],
        "games": [make_game_row(1, 2023)],
        "game_rosters": rosters,
    }
    return write_tables(tmp_path_factory.mktemp("game"), tables | {"players": rosters})


@pytest.fixture(scope="module")
def seasons_dir(tmp_path_factory):
    plays = [
        make_play_row(
            season, 10 * player + i, "1:00", "2", 1, HOME, (player, 0, 0), "Dunk"
        )
        for season, counts in DUNKS_BY_SEASON.items()
        for player, count in enumerate(counts, 1)
        for i in range(count)
    ]
    games = [make_game_row(season, season) for season in DUNKS_BY_SEASON]
    players = [{"player_id": player} for player in (1, 2, 3)]
    tables = {"plays": plays, "games": games, "players": players}
    return write_tables(tmp_path_factory.mktemp("seasons"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_valid_game_produces_expected_rows(spark, game_dir, name):
    assert_same_rows(collect_sorted_rows(jobs()[name](spark, game_dir)), EXPECTED[name])


def test_forecast_matches_least_squares_fit(spark, seasons_dir):
    # Over the six season pairs, x and y both average 3 dunks. The slope is Sxy / Sxx = -4 / 16.
    expected = [
        (player, 2025, dunks * DUNK_SCORE, (3 - 4 / 16 * (dunks - 3)) * DUNK_SCORE)
        for player, dunks in enumerate(DUNKS_BY_SEASON[2024], 1)
    ]
    assert_same_rows(
        collect_sorted_rows(jobs()["next_season_forecast"](spark, seasons_dir)),
        expected,
    )


def test_season_to_season_correlation(spark, seasons_dir):
    result = jobs()["clutch_season_persistence"](spark, seasons_dir)
    assert_same_rows(
        collect_sorted_rows(result), [(2022, 1, 3, 1.0), (2023, 1, 3, -0.5)]
    )
