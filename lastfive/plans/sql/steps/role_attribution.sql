SELECT
    game_id,
    eventnum,
    event_type,
    if(credited_slot = 1, milli, 0) / 1000 AS player1_ewpa,
    if(credited_slot = 2, milli, 0) / 1000 AS player2_ewpa,
    if(credited_slot = 3, milli, 0) / 1000 AS player3_ewpa
FROM $label_rows
