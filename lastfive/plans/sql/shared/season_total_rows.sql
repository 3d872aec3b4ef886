-- Each registered player's total in ten-thousandths, and mean per game, for every season.
SELECT
    season, player_id, count(*) AS game_count, sum(units)::BIGINT AS units,
    sum(units) / count(*) / 10000 AS season_mean
FROM $game_total_rows
GROUP BY ALL
