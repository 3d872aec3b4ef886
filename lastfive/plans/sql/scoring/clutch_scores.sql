SELECT
    player_id, player_name, season_type,
    sum(milli) / 1000 AS total_ewpa, sum(units) / 10000 AS adjusted_ewpa
FROM $credit_rows
GROUP BY ALL
