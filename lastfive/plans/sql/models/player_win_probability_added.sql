SELECT
    player1_id AS player_id,
    count(*) AS play_count,
    sum(greatest(swing, 0)) AS wpa_gained,
    sum(least(swing, 0)) AS wpa_lost,
    if(abs(wpa_gained + wpa_lost) <= 1e-12, 0, wpa_gained + wpa_lost) AS wpa
FROM $swing_rows
WHERE player1_id <> 0
GROUP BY player1_id
