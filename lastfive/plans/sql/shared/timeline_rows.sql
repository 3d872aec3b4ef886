-- Every distinct play with the state of its game, and the game's own columns.
WITH once AS (
    SELECT
        *,
        CASE
            WHEN eventmsgtype = 1 THEN if(is_three, 3, 2)
            WHEN eventmsgtype = 3 AND home_text NOT LIKE 'MISS %' AND visitor_text NOT LIKE 'MISS %'
                THEN 1
            ELSE 0
        END AS points,
        CASE player1_team_id WHEN home_team_id THEN 'home' WHEN visitor_team_id THEN 'visitor' END
            AS side,
        coalesce(last_value(margin IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY eventnum), 0)
            AS margin_after,
        min(nullif(seconds_remaining, -1)) OVER (PARTITION BY game_id, period ORDER BY eventnum)
            AS least_clock
    FROM (SELECT DISTINCT * FROM $flagged_plays) LEFT JOIN games USING (game_id)
), clutch AS (
    SELECT DISTINCT game_id, eventnum, true AS found FROM $clutch_rows
)
SELECT
    once.*,
    lag(margin_after, 1, 0) OVER (PARTITION BY game_id ORDER BY eventnum) AS margin_before,
    if(period IS NULL, 0, coalesce(
        lag(least_clock) OVER (PARTITION BY game_id, period ORDER BY eventnum) - least_clock, 0
    )) AS step_seconds,
    (CASE side WHEN 'home' THEN 1 WHEN 'visitor' THEN -1 ELSE 0 END)::BIGINT AS side_sign,
    found IS NOT NULL AS is_clutch
FROM once LEFT JOIN clutch USING (game_id, eventnum)
