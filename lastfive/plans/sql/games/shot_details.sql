SELECT
    game_id,
    eventnum,
    player1_id AS player_id,
    eventmsgtype = 1 AS made,
    if(is_three, 3, 2) AS shot_value,
    try_cast(regexp_extract(home_text || '|' || visitor_text, ' ([0-9][0-9]?)''', 1) AS INT)
        AS distance_ft,
    made AND coalesce(player2_id, 0) <> 0 AS assisted,
    NOT made AND coalesce(player3_id, 0) <> 0 AS blocked,
    is_clutch
FROM $timeline_rows
WHERE eventmsgtype IN (1, 2)
