SELECT
    scheme_name,
    player_id,
    player_name,
    sum(weight_milli::BIGINT * tenths) / 10000 AS total_clutchscore,
    rank() OVER (PARTITION BY scheme_name ORDER BY total_clutchscore DESC) AS scheme_rank
FROM $label_rows JOIN weight_schemes USING (event_type)
WHERE weight_milli <> 0 AND player_id IS NOT NULL AND player_name IS NOT NULL
GROUP BY scheme_name, player_id, player_name
