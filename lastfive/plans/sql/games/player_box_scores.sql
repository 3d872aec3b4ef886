WITH timeline AS (
    SELECT * FROM $timeline_rows
), deeds AS (
    SELECT game_id, player1_id AS player_id, is_clutch, points,
        ['make', 'miss', 'free throw', 'rebound', 'turnover', 'foul'][eventmsgtype] AS deed
    FROM timeline WHERE eventmsgtype BETWEEN 1 AND 6
    UNION ALL
    SELECT game_id, player2_id, is_clutch, 0, 'assist' FROM timeline WHERE eventmsgtype = 1
    UNION ALL
    SELECT game_id, player2_id, is_clutch, 0, 'steal' FROM timeline WHERE eventmsgtype = 5
    UNION ALL
    SELECT game_id, player3_id, is_clutch, 0, 'block' FROM timeline WHERE eventmsgtype = 2
)
SELECT
    game_id,
    player_id,
    is_clutch,
    sum(deeds.points)::BIGINT AS points,
    count(*) FILTER (deed IN ('make', 'miss')) AS shots,
    count(*) FILTER (deed = 'make') AS shots_made,
    count(*) FILTER (deeds.points = 3) AS threes_made,
    count(*) FILTER (deed = 'free throw') AS free_throws,
    count(*) FILTER (deed = 'rebound') AS rebounds,
    count(*) FILTER (deed = 'assist') AS assists,
    count(*) FILTER (deed = 'steal') AS steals,
    count(*) FILTER (deed = 'block') AS blocks,
    count(*) FILTER (deed = 'turnover') AS turnovers,
    count(*) FILTER (deed = 'foul') AS fouls
FROM deeds SEMI JOIN players USING (player_id)
GROUP BY ALL
