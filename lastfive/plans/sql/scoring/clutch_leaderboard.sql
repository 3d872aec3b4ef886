SELECT
    (row_number() OVER (ORDER BY total_clutchscore DESC, player_id, player_name))::INT AS place,
    player_id, player_name, total_clutchscore
FROM $player_overall_totals
QUALIFY place <= 100
