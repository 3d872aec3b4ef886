SELECT game_id, eventnum, shot_label, free_throw_label FROM $clutch_rows
