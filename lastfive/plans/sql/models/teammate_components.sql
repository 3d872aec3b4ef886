WITH RECURSIVE squads AS (
    SELECT DISTINCT player_id, min(player_id) OVER (PARTITION BY game_id, team_id) AS anchor
    FROM game_rosters
), links AS (
    SELECT player_id, anchor AS mate FROM squads UNION SELECT anchor, player_id FROM squads
), reached (player_id, origin) AS (
    SELECT DISTINCT anchor, anchor FROM squads
    UNION
    SELECT mate, origin FROM reached JOIN links USING (player_id) WHERE origin < mate
)
SELECT player_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY player_id
