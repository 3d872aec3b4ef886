SELECT game_id, eventnum, week_of_season, season_type FROM $parsed_plays
