SELECT
    game_id,
    eventnum,
    slot,
    season_type,
    [player1_id, player2_id, player3_id][slot] AS player_id,
    [player1_name, player2_name, player3_name][slot] AS player_name,
    if(slot = credited_slot, milli, 0) / 1000 AS ewpa,
    event_type,
    coalesce(homedescription, '') AS homedescription,
    coalesce(visitordescription, '') AS visitordescription,
    seconds_remaining,
    filled_margin AS scoremargin
FROM (SELECT *, unnest([1, 2, 3]) AS slot FROM $label_rows)
