SELECT game_id, eventnum, period, seconds_remaining
FROM $parsed_plays
WHERE period >= 4 AND seconds_remaining BETWEEN 0 AND 300
