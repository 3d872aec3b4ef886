-- Each stint once per team, with the sign that turns points to that team's view.
SELECT
    *,
    unnest([home_team_id, visitor_team_id]) AS team_id,
    unnest([home_lineup, visitor_lineup]) AS lineup,
    unnest([1, -1]) AS side_sign
FROM $lineup_stints JOIN games USING (game_id)
