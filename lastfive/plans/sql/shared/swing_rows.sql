-- How much each clutch ball play moved its own side's chance of winning.
WITH chances AS (SELECT * FROM $win_probability_table)
SELECT game_id, eventnum, player1_id, side_sign * (a.win_probability - b.win_probability) AS swing
FROM $state_rows AS play
JOIN chances AS a
    ON a.time_bucket = play.time_bucket AND a.margin = state_margin AND a.home_ball = play.home_ball
JOIN chances AS b
    ON b.time_bucket = play.time_bucket
    AND b.margin = state_margin_before
    AND b.home_ball = home_ball_before
WHERE is_clutch AND eventmsgtype BETWEEN 1 AND 5 AND side IS NOT NULL
