SELECT
    game_id, eventnum, period, season_type, seconds_remaining, filled_margin AS scoremargin,
    eventmsgtype, homedescription, visitordescription, player1_id
FROM $clutch_rows
