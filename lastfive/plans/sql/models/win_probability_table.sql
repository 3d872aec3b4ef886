WITH states AS (
    SELECT (n // 42)::INT AS time_bucket, (n // 2 % 21 - 10)::INT AS margin, n % 2 = 1 AS home_ball
    FROM range(462) AS numbers (n)
), visits AS (
    SELECT DISTINCT time_bucket, state_margin AS margin, home_ball, game_id, home_won
    FROM $state_rows
    WHERE period >= 4 AND seconds_remaining BETWEEN 0 AND 300 AND home_won IS NOT NULL
)
SELECT
    time_bucket,
    margin,
    home_ball,
    count(game_id) AS game_count,
    count(*) FILTER (home_won) AS home_wins,
    (home_wins + 1) / (game_count + 2) AS win_probability
FROM states LEFT JOIN visits USING (time_bucket, margin, home_ball)
GROUP BY time_bucket, margin, home_ball
