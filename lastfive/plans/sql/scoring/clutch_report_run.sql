SELECT
    'player' AS report, place, player_id, player_name, season_type, game_id, eventnum, event_type,
    ewpa AS score
FROM $player_drilldown_head
UNION ALL
SELECT 'phase', place, player_id, player_name, season_type, NULL, NULL, NULL, adjusted_ewpa
FROM $clutch_phase_leaderboard
UNION ALL
SELECT 'overall', place, player_id, player_name, NULL, NULL, NULL, NULL, total_clutchscore
FROM $clutch_leaderboard
