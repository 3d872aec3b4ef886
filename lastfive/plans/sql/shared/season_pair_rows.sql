-- A player's means in two seasons running.
WITH seasons AS (SELECT * FROM $season_total_rows)
SELECT
    a.season,
    a.season_mean AS earlier,
    b.season_mean AS later,
    least(a.game_count, b.game_count) AS fewest_games
FROM seasons AS a JOIN seasons AS b ON a.player_id = b.player_id AND b.season = a.season + 1
