SELECT
    season,
    team_id,
    count(*) AS game_count,
    count(*) FILTER (won) AS wins,
    count(*) FILTER (was_close) AS clutch_games,
    count(*) FILTER (was_close AND won) AS clutch_wins,
    clutch_wins / nullif(clutch_games, 0) AS clutch_win_rate
FROM (
    SELECT
        season,
        unnest([home_team_id, visitor_team_id]) AS team_id,
        unnest([home_won, NOT home_won]) AS won,
        game_id IN (SELECT game_id FROM $clutch_rows) AS was_close
    FROM games SEMI JOIN plays USING (game_id)
    WHERE home_won IS NOT NULL
)
GROUP BY season, team_id
