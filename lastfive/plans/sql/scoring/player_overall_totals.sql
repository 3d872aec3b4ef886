SELECT
    player_id,
    player_name,
    count(DISTINCT season_type)::INT AS phases,
    sum(units) / 10000 AS total_clutchscore,
    rank() OVER (ORDER BY sum(units) DESC) AS overall_rank
FROM $credit_rows
WHERE player_name IS NOT NULL
GROUP BY player_id, player_name
