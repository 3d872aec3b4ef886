SELECT
    game_id.load_year AS load_year, player_id, player_name, season_type,
    sum(milli) / 1000 AS total_ewpa, sum(units) / 10000 AS adjusted_ewpa
FROM $credit_rows(plays_by_load)
GROUP BY ALL
