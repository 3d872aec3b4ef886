SELECT
    player_id,
    game_id,
    game_no,
    recent / 10000 AS recent_mean,
    total / 10000 AS career_total,
    (max(total) OVER (PARTITION BY player_id ORDER BY game_no) - total) / 10000 AS below_peak
FROM (
    SELECT
        *,
        row_number() OVER career AS game_no,
        avg(units) OVER (career ROWS 9 PRECEDING) AS recent,
        sum(units) OVER career AS total
    FROM $game_total_rows
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id)
)
