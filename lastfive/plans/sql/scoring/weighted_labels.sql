SELECT game_id, eventnum, event_type, milli / 1000 AS ewpa, credited_slot FROM $label_rows
