SELECT
    game_id,
    (row_number() OVER (PARTITION BY game_id ORDER BY min(eventnum)))::INT AS possession_no,
    period,
    player1_team_id AS team_id,
    min(eventnum) AS first_eventnum,
    max(eventnum) AS last_eventnum,
    sum(points)::BIGINT AS points,
    count(*) FILTER (eventmsgtype <= 2) AS shots,
    count(*) FILTER (eventmsgtype = 5) AS turnovers,
    bool_or(is_clutch) AS is_clutch
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY game_id ORDER BY eventnum)
            - row_number() OVER (PARTITION BY game_id, period, player1_team_id ORDER BY eventnum)
            AS plays_by_others
    FROM $timeline_rows
    WHERE eventmsgtype BETWEEN 1 AND 5 AND period IS NOT NULL AND player1_team_id IS NOT NULL
)
GROUP BY game_id, period, player1_team_id, plays_by_others
