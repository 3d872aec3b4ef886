"""Generate a small edge-case dataset that satisfies only the tables' hard constraints.

All names, descriptions and deliberately corrupted lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lastfive.rules import STANDARD_WEIGHTS
from lastfive.sources.schemas import PLAY_COLUMNS, TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEAMS = [901, 902, 903, 904]
_NAMES = [
    "Orvik Teldrane",
    "orvik teldrane",
    " Orvik Teldrane ",
    "",
    'Ames, "Ace" Jr.',
    "Back\\slash\\",
    "Two\nLines",
    "Car\rriage\r\nReturn",
    "Zéra",
    "Zéra",
    "ｚed",
    "\U0001f3c0",
    "null",
    "#1",
    None,
]
_DESCRIPTIONS_BY_EVENT_TYPE = {
    1: [
        "Ames 24' 3PT Jump Shot (Bell 1 AST)",
        "Ames 2' Layup",
        "Dunk",
        "Ames 19' Jumper",
    ],
    2: [
        "MISS Ames 25' 3pt Shot",
        "MISS Ames 123' 7' Layup",
        "Miß Dunk",
        "MISS Fadeaway Jumper",
    ],
    3: [
        "Free Throw 1 of 2",
        "miss Free Throw",
        "Missel Free Throw",
        " MISS Free Throw",
    ],
    4: ["REBOUND", "Easton Rebound"],
    5: ["Bad Pass Turnover", "Turnover: Shot Clock"],
    6: ["Blocking Foul"],
}
_LONG_DESCRIPTION = " 9' " + "x" * 9000
_EDGE_CASE_DESCRIPTIONS = [
    "",
    " ",
    "STEAL",
    "BLOCK",
    "3PT",
    "FREE",
    "THROW",
    'a, "b"\nc\\',
    _LONG_DESCRIPTION,
]
_CLOCKS = [
    "04:35:00",
    " 0:05 ",
    "0:07.3",
    "4:75",
    "24:00",
    "--",
    "",
    "0:5",
    "0:03\n",
    "٤:٣٥",
    None,
]
_BAD_FIELDS = [
    "",
    '""',
    "+7",
    " 7",
    "7.0",
    "٧",
    "2147483648",
    "9" * 20,
    'a"b',
    '"a"b',
    '"',
    '""""',
]
_MARGINS = [
    "+2",
    " 3 ",
    "tie",
    "TIE ",
    "",
    "2.0",
    "1\n",
    "-2147483648",
    "2147483648",
    "007",
    "1?",
]
_DELAYS = [0.5, -0.5, 60, 60.000001, 86_400, 40_000_000]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, columns in TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)
    games = [_generate_game(rng, game_id) for game_id in [-5, 0, *range(1, 17), 2**62]]
    plays = [
        play for game in games[:-2] + games[-1:] for play in _generate_plays(rng, game)
    ]
    rosters = [row for game in games[1:] for row in _generate_roster(rng, game)]
    return {
        "plays": _add_duplicates(rng, plays),
        "play_revisions": _add_duplicates(rng, _generate_revisions(rng, plays)),
        "play_file_lines": _generate_file_lines(rng, plays),
        "games": games[:3] + games[4:],
        "game_rosters": _add_duplicates(rng, rosters),
        "players": [
            {
                "player_id": player_id,
                "full_name": rng.choice(_NAMES),
                "court_position": rng.choice(["G", " f", "C-F", "\tG", "", "PG", None]),
            }
            for player_id in [0, 902, *range(2, 28)]
        ],
        "teams": [
            {
                "team_id": team_id,
                "league_id": league_id,
                "team_name": rng.choice(_NAMES),
            }
            for team_id, league_id in [(0, 1), (901, 1), (902, None), (903, 2)]
        ],
        "weight_schemes": [
            {
                "scheme_name": scheme,
                "event_type": rng.choice([label] * 8 + [label.lower(), f" {label}"]),
                "weight_milli": rng.choice([0, None, 7, -7, 30, 2**31 - 1]),
            }
            for scheme in ["", "bold"]
            for label in [*STANDARD_WEIGHTS, "Other"]
        ],
    }


def _generate_game(rng: random.Random, game_id: int) -> dict:
    home, visitor = rng.sample(_TEAMS, 2)
    season = rng.choice([2020, 2022, 2022, 2023, 2023, 2024, 2024])
    return {
        "game_id": game_id,
        "season": season,
        # These are the 2024 daylight saving time transition dates in North America.
        "game_date": rng.choice([date(season, 3, 10), date(season, 11, 3)]),
        "home_team_id": home,
        "visitor_team_id": home if game_id == 7 else visitor,
        "home_won": rng.choice([True, True, False, False, None]),
    }


def _get_team_player_ids(team_id: int) -> range:
    first_id = _TEAMS.index(team_id) * 7 + 1
    return range(first_id, first_id + 7)


def _generate_roster(rng: random.Random, game: dict) -> list[dict]:
    return [
        {
            "game_id": game["game_id"],
            "player_id": player_id,
            "team_id": team_id,
            "is_starter": None if rng.random() < 0.02 else position < 5,
        }
        for team_id in sorted({game["home_team_id"], game["visitor_team_id"]})
        for position, player_id in enumerate(_get_team_player_ids(team_id))
        if rng.random() < 0.98
    ]


def _generate_plays(rng: random.Random, game: dict) -> list[dict]:
    def maybe_corrupt(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    eventnum = rng.choice([-20, 1, 1, 2**40])
    event_time = datetime.combine(game["game_date"], datetime.min.time()) + timedelta(
        minutes=50
    )
    week = rng.choice([0, 1, 24, 25, 30, 31, 33, 34, None])
    plays = []
    for period in (3, 4, 5):
        clock_seconds = [
            rng.choice([rng.randrange(12), rng.randrange(340)]) for _ in range(28)
        ]
        for seconds in sorted(
            [*clock_seconds, rng.choice([0, 0, 300, 301])], reverse=True
        ):
            eventnum += rng.choice([1, 1, 2, 1000])
            event_time += timedelta(seconds=rng.uniform(0, 200))
            event_type = rng.choice([1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 8, 9, 13])
            is_home = rng.random() < 0.5
            team_id = game["home_team_id" if is_home else "visitor_team_id"]
            descriptions = [
                maybe_corrupt(
                    rng.choice(_DESCRIPTIONS_BY_EVENT_TYPE.get(event_type, [None])),
                    _EDGE_CASE_DESCRIPTIONS,
                )
            ]
            descriptions.insert(
                is_home, rng.choice([None] * 20 + _EDGE_CASE_DESCRIPTIONS)
            )
            margin = (
                str(rng.randint(-8, 8) or "TIE") if event_type in (1, 3, 13) else None
            )
            play = {
                "game_id": game["game_id"],
                "eventnum": eventnum,
                "period": maybe_corrupt(period, [None, 1, 4, -1, 2**31 - 1]),
                "week_of_season": maybe_corrupt(week, [None, 12, 32]),
                "pctimestring": maybe_corrupt(
                    f"{seconds // 60}:{seconds % 60:02}", _CLOCKS
                ),
                "scoremargin": maybe_corrupt(margin, _MARGINS),
                "eventmsgtype": maybe_corrupt(event_type, [None, 0, 99]),
                "eventmsgactiontype": maybe_corrupt(1, [None]),
                "homedescription": descriptions[0],
                "visitordescription": descriptions[1],
                "player1_team_id": maybe_corrupt(team_id, [None, 0, 904]),
                "logged_at": maybe_corrupt(event_time, [None]),
                "received_at": event_time
                + timedelta(seconds=maybe_corrupt(2, _DELAYS)),
            }
            for slot in (1, 2, 3):
                player_id = rng.choice(_get_team_player_ids(team_id))
                play[f"player{slot}_id"] = maybe_corrupt(
                    player_id, [None, 0, team_id, -3]
                )
                play[f"player{slot}_name"] = rng.choice(
                    [f"Player {player_id}"] * 30 + _NAMES
                )
            if rng.random() < 0.05:
                play.update(player1_name=None, player2_name=None, player3_name=None)
            plays.append(play)
    return plays


def _generate_revisions(rng: random.Random, plays: list[dict]) -> list[dict]:
    targets = rng.sample(plays, 150)
    lags = [-86_400.000001, -86_400, -0.5, 30, 30, 86_400, 86_400.000001, 9_000_000]
    revisions = []
    for revision_id in rng.sample(range(1000), 300):
        target = rng.choice(targets)
        is_delete = rng.random() < 0.25
        payload = {} if is_delete else rng.choice([target, rng.choice(plays)])
        revisions.append(
            {
                **payload,
                "revision_id": revision_id,
                "revised_at": target["received_at"]
                + timedelta(seconds=rng.choice(lags)),
                "is_delete": is_delete,
                "game_id": target["game_id"],
                "eventnum": target["eventnum"] + rng.choice([0] * 9 + [500]),
            }
        )
    return revisions


def _generate_file_lines(rng: random.Random, plays: list[dict]) -> list[dict]:
    header = ",".join(PLAY_COLUMNS)
    headers_by_file = {
        "a.csv": header.upper(),
        "_late/at 12:30.csv": header,
        "b c+d%20[é].csv": ",".join(f'"{name}"' for name in PLAY_COLUMNS),
        "wide.csv": header + ",extra",
        "narrow.csv": header.rpartition(",")[0],
        "broken.csv": header + ',"open',
        ".csv": "",
        "headless.csv": None,
        "upper.CSV": header,
        "a.csv.bak": header,
    }
    lines = [{"file_name": "only_header.csv", "line_no": 1, "line_text": header}]
    for name, file_header in headers_by_file.items():
        texts = [file_header] + [
            _generate_csv_line(rng, rng.choice(plays[:400]), header) for _ in range(90)
        ]
        lines += [
            {"file_name": name, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(texts, 1)
            if text is not None
        ]
    rng.shuffle(lines)
    return lines


def _generate_csv_line(rng: random.Random, play: dict, header: str) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        should_quote = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    shifted_play = {**play, "eventnum": play["eventnum"] + rng.choice([0, 0, 0, 500])}
    fields = [format_field(shifted_play[name]) for name in PLAY_COLUMNS]
    if rng.random() < 0.3:
        fields[rng.choice([0, 1, 2, 8, 10, 15])] = rng.choice(
            [*_BAD_FIELDS, "-", "1-2", "+-1"]
        )
    line = ",".join(fields)
    return rng.choice(
        [line] * 14 + ["", " ", header, line + ",", line + ",x", line[:25]]
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 4)
    )
    rng.shuffle(rows)
    return rows
