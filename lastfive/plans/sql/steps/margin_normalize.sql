SELECT game_id, eventnum, scoremargin, margin FROM $parsed_plays
