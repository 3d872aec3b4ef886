SELECT
    team_id,
    (row_number() OVER (PARTITION BY team_id ORDER BY clutch_seconds DESC, lineup))::INT AS place,
    * EXCLUDE (team_id)
FROM (
    SELECT
        team_id,
        lineup,
        count(DISTINCT game_id) FILTER (clutch_seconds > 0) AS game_count,
        sum(clutch_seconds)::BIGINT AS clutch_seconds,
        sum(side_sign * clutch_net_points)::BIGINT AS clutch_net_points
    FROM $team_stint_rows
    WHERE is_complete
    GROUP BY ALL
)
WHERE clutch_seconds > 0
QUALIFY place <= 3
