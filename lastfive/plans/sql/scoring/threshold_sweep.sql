SELECT
    max_margin,
    max_seconds,
    player_id,
    player_name,
    count(*) AS credit_count,
    sum(milli * tenths) / 10000 AS total_clutchscore,
    rank() OVER (PARTITION BY max_margin, max_seconds ORDER BY total_clutchscore DESC)
        AS setting_rank
FROM $late_label_rows
JOIN (VALUES (3), (6), (10)) AS margins (max_margin)
    ON filled_margin BETWEEN -max_margin AND max_margin
JOIN (VALUES (60), (120), (300)) AS clocks (max_seconds)
    ON seconds_remaining BETWEEN 0 AND max_seconds
WHERE milli <> 0 AND player_id IS NOT NULL AND player_name IS NOT NULL
GROUP BY max_margin, max_seconds, player_id, player_name
