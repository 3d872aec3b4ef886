WITH ordered AS (
    SELECT
        player_id, made, lag(made) OVER career AS made_before, row_number() OVER career AS shot_no
    FROM $shot_details JOIN games USING (game_id)
    WHERE is_clutch AND player_id <> 0
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id, eventnum)
), counted AS (
    SELECT
        *,
        shot_no + 1 - max(if(made IS DISTINCT FROM made_before, shot_no, NULL))
            OVER (PARTITION BY player_id ORDER BY shot_no) AS streak
    FROM ordered
)
SELECT
    player_id,
    count(*) AS shots,
    max(if(made, streak, 0)) AS longest_make_streak,
    max(if(made, 0, streak)) AS longest_miss_streak,
    avg(made::INT) FILTER (made_before) AS rate_after_make,
    avg(made::INT) FILTER (NOT made_before) AS rate_after_miss
FROM counted
GROUP BY ALL
