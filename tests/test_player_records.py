"""Test team spells and participant recovery against hand-calculated values for synthetic rows."""

from datetime import date

from lastfive.plans.players import player_team_spells
from lastfive.plans.quality import participant_recovery
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.odd_archive import write_tables


def make_clutch_dunk_row(game_id, eventnum, player_id, player_name):
    situation = {
        "period": 4,
        "week_of_season": 1,
        "pctimestring": "1:00",
        "scoremargin": "2",
    }
    shot = {"eventmsgtype": 1, "eventmsgactiontype": 1, "homedescription": "Dunk"}
    player = {"player1_id": player_id, "player1_name": player_name}
    return {"game_id": game_id, "eventnum": eventnum, **situation, **shot, **player}


def test_returning_to_a_team_starts_a_new_spell(spark, tmp_path):
    dates = {
        game_id: date(2024, 1, day) for game_id, day in {4: 1, 1: 2, 2: 2, 3: 9}.items()
    }
    game_teams = [(4, 100), (1, 100), (1, 100), (2, 200), (3, 100), (99, 300)]
    tables = {
        "games": [
            {"game_id": game_id, "game_date": game_date}
            for game_id, game_date in dates.items()
        ],
        "game_rosters": [
            {"game_id": game, "player_id": 7, "team_id": team}
            for game, team in game_teams
        ],
        "plays": [
            make_clutch_dunk_row(4, 1, 7, "Ames"),
            *[make_clutch_dunk_row(1, 1, 7, None)] * 2,
        ],
    }
    expected = [
        (7, 1, 100, dates[4], dates[1], 200, 2, 0.066),
        (7, 2, 200, dates[2], dates[2], 100, 1, 0.0),
        (7, 3, 100, dates[3], dates[3], None, 1, 0.0),
    ]
    assert_same_rows(
        collect_sorted_rows(player_team_spells(spark, write_tables(tmp_path, tables))),
        expected,
    )


def test_participant_recovery_ignores_plays_from_other_games(spark, tmp_path):
    complete = [(1, "Ames"), (1, "AMES"), (2, "Bell"), (3, "Bell")]
    incomplete = [
        (None, "Ames"),
        (None, "Bell"),
        (None, "Cole"),
        (1, None),
        (4, None),
        (5, None),
    ]
    plays = [
        make_clutch_dunk_row(1, eventnum, *player)
        for eventnum, player in enumerate(complete + incomplete)
    ]
    tables = {
        "plays": [*plays, plays[0], plays[4], make_clutch_dunk_row(2, 1, 4, "Cole")],
        "players": [
            {"player_id": 1, "full_name": "Al Ames"},
            {"player_id": 4, "full_name": "Cy"},
        ],
    }
    expected = [
        (1, 4, 1, "id", 1, "Ames", True, 0.022),
        (1, 5, 1, "id", None, "Bell", False, 0.022),
        (1, 6, 1, "id", None, "Cole", False, 0.022),
        (1, 7, 1, "name", 1, "AMES", True, 0.022),
        (1, 8, 1, "name", 4, "Cy", True, 0.022),
    ]
    assert_same_rows(
        collect_sorted_rows(
            participant_recovery(spark, write_tables(tmp_path, tables))
        ),
        expected,
    )
