WITH timeline AS (
    SELECT * FROM $timeline_rows
), followed AS (
    SELECT
        called.player1_team_id AS team_id,
        if(outcome.player1_team_id = called.player1_team_id, outcome.eventmsgtype, 0) AS code
    FROM timeline AS called
    ASOF LEFT JOIN (SELECT * FROM timeline WHERE eventmsgtype IN (1, 2, 3, 5)) AS outcome
        ON called.game_id = outcome.game_id
        AND called.period = outcome.period
        AND called.eventnum < outcome.eventnum
    WHERE called.eventmsgtype = 9 AND called.is_clutch AND called.player1_team_id IS NOT NULL
)
SELECT
    team_id,
    count(*) AS timeouts,
    count(*) FILTER (code = 1) AS made_shots,
    count(*) FILTER (code = 2) AS missed_shots,
    count(*) FILTER (code = 3) AS free_throw_trips,
    count(*) FILTER (code = 5) AS turnovers,
    count(*) FILTER (code = 0) AS others
FROM followed
GROUP BY ALL
