SELECT
    totals.player_id,
    CASE
        WHEN totals.player_id = 0 THEN 'nobody'
        WHEN players.player_id IS NOT NULL THEN 'player'
        WHEN team_id IS NOT NULL THEN 'team'
        ELSE 'unregistered'
    END AS id_kind,
    CASE id_kind WHEN 'player' THEN full_name WHEN 'team' THEN team_name END AS official_name,
    spellings,
    total_clutchscore
FROM (
    SELECT
        player_id, count(DISTINCT player_name) AS spellings, sum(units) / 10000 AS total_clutchscore
    FROM $credit_rows
    GROUP BY ALL
) AS totals
LEFT JOIN players ON players.player_id = totals.player_id
LEFT JOIN teams ON team_id = totals.player_id
