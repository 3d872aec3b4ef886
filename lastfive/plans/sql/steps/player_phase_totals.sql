SELECT player_id, player_name, season_type, total_ewpa FROM $clutch_scores
