SELECT game_id, eventnum, event_types, len(string_split(event_types, '; '))::INT AS label_count
FROM $clutch_rows
