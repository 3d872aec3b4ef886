SELECT game_id, eventnum, event_type FROM $label_rows
