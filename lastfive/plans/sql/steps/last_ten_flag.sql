SELECT game_id, eventnum, seconds_remaining, last_ten FROM $flagged_plays
