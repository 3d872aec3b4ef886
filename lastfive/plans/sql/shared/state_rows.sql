-- The timeline with the state of the game after and before every play.
SELECT
    *,
    lag(state_margin, 1, 0) OVER game AS state_margin_before,
    lag(home_ball, 1, false) OVER game AS home_ball_before
FROM (
    SELECT
        *,
        seconds_remaining // 30 AS time_bucket,
        greatest(least(margin_after, 10), -10) AS state_margin,
        coalesce(last_value(
            CASE WHEN eventmsgtype BETWEEN 1 AND 5 THEN (side = 'home') = (eventmsgtype = 4) END
            IGNORE NULLS
        ) OVER (PARTITION BY game_id ORDER BY eventnum), false) AS home_ball
    FROM $timeline_rows
)
WINDOW game AS (PARTITION BY game_id ORDER BY eventnum)
