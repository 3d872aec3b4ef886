SELECT
    game_id,
    max(eventnum) AS last_eventnum,
    arg_max(period, eventnum) FILTER (is_timed) AS period,
    arg_max(seconds_remaining, eventnum) FILTER (is_timed) AS seconds_remaining,
    arg_max(margin, eventnum) FILTER (margin IS NOT NULL) AS margin,
    max(received_at) AS last_received
FROM (SELECT *, period IS NOT NULL AND seconds_remaining >= 0 AS is_timed FROM $parsed_plays)
GROUP BY game_id
