SELECT (row_number() OVER (ORDER BY game_id, eventnum, event_type, slot))::INT AS place, *
FROM $player_drilldown
QUALIFY place <= 100
