SELECT
    season,
    week::INT AS week_of_season,
    (row_number() OVER (PARTITION BY season, week ORDER BY sum(units) DESC, player_id))::INT
        AS place,
    player_id,
    sum(units) / 10000 AS running_score
FROM $listed_credit_rows AS credits
JOIN range(1, 34) AS weeks (week) ON credits.week_of_season BETWEEN 1 AND week
GROUP BY season, week, player_id
QUALIFY place <= 10
