WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (eventmsgtype = 8) OVER (PARTITION BY game_id ORDER BY eventnum) AS stint_no
    FROM $timeline_rows
), on_court AS (
    SELECT
        is_clutch,
        player1_id,
        unnest(string_split(nullif(if(side = 'home', home_lineup, visitor_lineup), ''), ','))::BIGINT
            AS player_id
    FROM numbered JOIN $lineup_stints AS stints USING (game_id, stint_no)
    WHERE eventmsgtype IN (1, 2, 5) AND side IS NOT NULL
)
SELECT
    player_id,
    count(*) FILTER (is_clutch AND player_id = player1_id) AS clutch_attempts,
    count(*) FILTER (is_clutch) AS clutch_team_attempts,
    count(*) FILTER (NOT is_clutch AND player_id = player1_id) AS other_attempts,
    count(*) FILTER (NOT is_clutch) AS other_team_attempts,
    clutch_attempts / nullif(clutch_team_attempts, 0) AS clutch_usage,
    other_attempts / nullif(other_team_attempts, 0) AS other_usage
FROM on_court
GROUP BY player_id
