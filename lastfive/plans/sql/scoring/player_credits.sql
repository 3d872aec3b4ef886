SELECT
    game_id, eventnum, event_type, season_type, player_id, player_name,
    milli / 1000 AS ewpa, units / 10000 AS adjusted_ewpa
FROM $credit_rows
