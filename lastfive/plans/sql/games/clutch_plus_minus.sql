WITH on_court AS (
    SELECT
        player_id,
        sum(seconds)::BIGINT AS seconds,
        sum(side_sign * net_points)::BIGINT AS plus_minus,
        sum(clutch_seconds)::BIGINT AS clutch_seconds,
        sum(side_sign * clutch_net_points)::BIGINT AS clutch_plus_minus
    FROM (
        SELECT *, unnest(string_split(nullif(lineup, ''), ','))::BIGINT AS player_id
        FROM $team_stint_rows
    )
    GROUP BY ALL
)
SELECT
    on_court.*,
    coalesce(units, 0) / 10000 AS total_clutchscore,
    total_clutchscore * 2880 / nullif(clutch_seconds, 0) AS score_per_48
FROM on_court
LEFT JOIN (SELECT player_id, sum(units) AS units FROM $credit_rows GROUP BY ALL) USING (player_id)
