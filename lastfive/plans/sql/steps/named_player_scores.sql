SELECT player_id, player_name, total_clutchscore FROM $player_overall_totals
