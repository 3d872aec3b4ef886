-- The 16 columns that describe a play.
SELECT
    game_id, eventnum, period, week_of_season, pctimestring, scoremargin, eventmsgtype,
    eventmsgactiontype, homedescription, visitordescription, player1_id, player1_name, player2_id,
    player2_name, player3_id, player3_name
FROM $plays
