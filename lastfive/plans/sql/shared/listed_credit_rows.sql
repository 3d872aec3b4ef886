-- The credits of registered players in listed games.
SELECT * FROM $credit_rows JOIN games USING (game_id) JOIN players USING (player_id)
