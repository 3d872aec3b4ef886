WITH numbered AS (
    SELECT
        *,
        (count(*) FILTER (eventmsgtype = 8) OVER (PARTITION BY game_id ORDER BY eventnum))::INT
            AS stint_no
    FROM $timeline_rows
    WHERE season IS NOT NULL
), stints AS (
    SELECT
        game_id,
        stint_no,
        home_team_id,
        visitor_team_id,
        sum(step_seconds)::BIGINT AS seconds,
        sum(side_sign * points)::BIGINT AS net_points,
        sum(if(is_clutch, step_seconds, 0))::BIGINT AS clutch_seconds,
        sum(if(is_clutch, side_sign * points, 0))::BIGINT AS clutch_net_points
    FROM numbered
    GROUP BY ALL
), on_court AS (
    SELECT stints.game_id, stints.stint_no, squad.player_id, squad.team_id
    FROM stints
    JOIN (SELECT DISTINCT * FROM game_rosters) AS squad ON squad.game_id = stints.game_id
    LEFT JOIN (
        SELECT game_id, stint_no, player2_id, unnest([player1_id, player2_id]) AS player_id
        FROM numbered WHERE eventmsgtype = 8
    ) AS swap
        ON swap.game_id = stints.game_id
        AND swap.player_id = squad.player_id
        AND swap.stint_no <= stints.stint_no
    GROUP BY stints.game_id, stints.stint_no, squad.player_id, squad.team_id, is_starter
    HAVING coalesce(
        arg_max(swap.player2_id IS NOT DISTINCT FROM squad.player_id, swap.stint_no), is_starter
    )
), lineups AS (
    SELECT
        game_id, stint_no, team_id, count(*) AS size,
        string_agg(player_id::VARCHAR, ',' ORDER BY player_id) AS lineup
    FROM on_court
    GROUP BY ALL
)
SELECT
    s.game_id,
    s.stint_no,
    coalesce(h.lineup, '') AS home_lineup,
    coalesce(v.lineup, '') AS visitor_lineup,
    coalesce(h.size = 5 AND v.size = 5, false) AS is_complete,
    s.seconds,
    net_points,
    clutch_seconds,
    clutch_net_points
FROM stints AS s
LEFT JOIN lineups AS h
    ON h.game_id = s.game_id AND h.stint_no = s.stint_no AND h.team_id = home_team_id
LEFT JOIN lineups AS v
    ON v.game_id = s.game_id AND v.stint_no = s.stint_no AND v.team_id = visitor_team_id
