SELECT
    player_id,
    count(*) AS game_count,
    avg(units) / 10000 AS mean_score,
    (sum(units) + 10 * any_value(overall)) / (count(*) + 10) / 10000 AS rating,
    count(*) / (count(*) + 10) AS reliability
FROM (SELECT *, avg(units) OVER () AS overall FROM $game_total_rows)
GROUP BY ALL
