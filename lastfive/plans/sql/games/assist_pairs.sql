SELECT
    player2_id AS passer_id,
    player1_id AS scorer_id,
    count(*) AS assists,
    sum(points)::BIGINT AS points,
    count(*) FILTER (is_clutch) AS clutch_assists,
    sum(if(is_clutch, points, 0))::BIGINT AS clutch_points,
    count(*) / sum(count(*)) OVER (PARTITION BY player1_id) AS share_of_scorer
FROM $timeline_rows
WHERE eventmsgtype = 1 AND player1_id <> player2_id AND player1_id <> 0 AND player2_id <> 0
GROUP BY player2_id, player1_id
