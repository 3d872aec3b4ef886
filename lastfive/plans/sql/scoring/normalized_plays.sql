SELECT game_id, eventnum, season_type, seconds_remaining, margin FROM $parsed_plays
