SELECT game_id, eventnum, event_type, player_id, player_name
FROM $label_rows
WHERE base_label = 'Assist'
