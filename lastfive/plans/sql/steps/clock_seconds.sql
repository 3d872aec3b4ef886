SELECT game_id, eventnum, pctimestring, seconds_remaining FROM $parsed_plays
