SELECT
    season,
    season_type,
    (row_number() OVER (PARTITION BY season, season_type ORDER BY sum(units) DESC, player_id))::INT
        AS place,
    player_id,
    full_name,
    count(DISTINCT game_id) AS game_count,
    sum(units) / 10000 AS adjusted_ewpa
FROM $listed_credit_rows
GROUP BY season, season_type, player_id, full_name
QUALIFY place <= 10
