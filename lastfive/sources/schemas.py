"""Input table schemas, as mappings of column name to type in storage order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

PLAY_KEY = ("game_id", "eventnum")

# The 16 columns that describe a play, in CSV column order.
PLAY_COLUMNS = {
    "game_id": "bigint",
    "eventnum": "bigint",
    "period": "int",
    "week_of_season": "int",
    "pctimestring": "string",
    "scoremargin": "string",
    "eventmsgtype": "int",
    "eventmsgactiontype": "int",
    "homedescription": "string",
    "visitordescription": "string",
    "player1_id": "bigint",
    "player1_name": "string",
    "player2_id": "bigint",
    "player2_name": "string",
    "player3_id": "bigint",
    "player3_name": "string",
}

TABLES: dict[str, Columns] = {
    "plays": {
        **PLAY_COLUMNS,
        "player1_team_id": "bigint",
        "neutraldescription": "string",
        "logged_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "play_revisions": {
        "revision_id": "bigint",
        "revised_at": "timestamp_ntz",
        "is_delete": "boolean",
        **PLAY_COLUMNS,
    },
    "play_file_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "games": {
        "game_id": "bigint",
        "season": "int",
        "game_date": "date",
        "home_team_id": "bigint",
        "visitor_team_id": "bigint",
        "home_won": "boolean",
    },
    "game_rosters": {
        "game_id": "bigint",
        "player_id": "bigint",
        "team_id": "bigint",
        "is_starter": "boolean",
    },
    "players": {
        "player_id": "bigint",
        "full_name": "string",
        "court_position": "string",
        "height_cm": "int",
        "birth_date": "date",
    },
    "teams": {"team_id": "bigint", "league_id": "bigint", "team_name": "string"},
    "weight_schemes": {
        "scheme_name": "string",
        "event_type": "string",
        "weight_milli": "int",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
