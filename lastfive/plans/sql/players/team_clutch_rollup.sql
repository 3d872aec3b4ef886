SELECT
    ['phase', 'team', 'league', 'all'][1 + bit_count(grouping(league_id, team_id, season_type))]
        AS grain,
    league_id,
    team_id,
    season_type,
    count(*) AS credit_count,
    count(DISTINCT player_id) AS player_count,
    sum(units) / 10000 AS adjusted_ewpa
FROM $credit_rows
JOIN (SELECT DISTINCT * FROM game_rosters) USING (game_id, player_id)
LEFT JOIN teams USING (team_id)
GROUP BY ROLLUP (league_id, team_id, season_type)
HAVING count(*) > 0
