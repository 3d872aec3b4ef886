SELECT
    season,
    season_type,
    count(DISTINCT game_id) AS game_count,
    count(DISTINCT (game_id, eventnum)) AS play_count,
    max(received_at) AS last_received
FROM $parsed_plays LEFT JOIN games USING (game_id)
GROUP BY ALL
