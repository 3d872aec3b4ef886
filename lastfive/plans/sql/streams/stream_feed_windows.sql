SELECT
    time_bucket(INTERVAL 15 MINUTES, logged_at) AS window_start,
    league_id,
    count(*) AS row_count,
    count(*) FILTER (received_at > logged_at + INTERVAL 60 SECONDS) AS late_rows,
    count(*) FILTER (seconds_remaining = -1) AS bad_clocks,
    floor(max(epoch_us(received_at) - epoch_us(logged_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM $parsed_plays LEFT JOIN games USING (game_id) LEFT JOIN teams ON team_id = home_team_id
WHERE logged_at IS NOT NULL
GROUP BY ALL
