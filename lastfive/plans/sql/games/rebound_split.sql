SELECT
    game_id,
    eventnum,
    player1_id AS player_id,
    if(after_miss, event_before, NULL) AS miss_eventnum,
    CASE
        WHEN after_miss AND team_before = player1_team_id THEN 'offensive'
        WHEN after_miss AND team_before <> player1_team_id THEN 'defensive'
        ELSE 'unknown'
    END AS rebound_kind,
    is_clutch
FROM (
    SELECT
        *,
        lag(eventnum) OVER game AS event_before,
        lag(player1_team_id) OVER game AS team_before,
        lag(period) OVER game = period AND lag(eventmsgtype IN (2, 3) AND points = 0) OVER game
            AS after_miss
    FROM $timeline_rows
    WHERE eventmsgtype BETWEEN 1 AND 5
    WINDOW game AS (PARTITION BY game_id ORDER BY eventnum)
)
WHERE eventmsgtype = 4
