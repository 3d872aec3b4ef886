WITH appearances AS (
    SELECT
        *,
        team_id IS DISTINCT FROM lag(team_id) OVER (PARTITION BY player_id ORDER BY game_date, game_id)
            AS has_moved
    FROM (SELECT DISTINCT game_id, player_id, team_id FROM game_rosters)
    JOIN games USING (game_id)
    LEFT JOIN (SELECT game_id, player_id, sum(units) AS units FROM $credit_rows GROUP BY ALL)
        USING (game_id, player_id)
), numbered AS (
    SELECT
        *,
        (count(*) FILTER (has_moved) OVER (PARTITION BY player_id ORDER BY game_date, game_id))::INT
            AS spell_no
    FROM appearances
)
SELECT
    player_id,
    spell_no,
    team_id,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    lead(team_id) OVER (PARTITION BY player_id ORDER BY spell_no) AS next_team_id,
    count(*) AS game_count,
    coalesce(sum(units), 0)::BIGINT / 10000 AS total_clutchscore
FROM numbered
GROUP BY player_id, spell_no, team_id
