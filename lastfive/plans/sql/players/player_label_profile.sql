SELECT
    player_id,
    sum(if(base_label LIKE '%3-Point%', units, 0)) / 10000 AS threes,
    sum(if(base_label LIKE '%2-Point%', units, 0)) / 10000 AS twos,
    sum(if(base_label LIKE '%Free Throw', units, 0)) / 10000 AS free_throws,
    sum(if(base_label = 'Assist', units, 0)) / 10000 AS assists,
    sum(if(base_label = 'Rebound', units, 0)) / 10000 AS rebounds,
    sum(if(base_label = 'STEAL', units, 0)) / 10000 AS steals,
    sum(if(base_label = 'BLOCK', units, 0)) / 10000 AS blocks,
    sum(if(base_label = 'Turnover', units, 0)) / 10000 AS turnovers,
    sum(units) / 10000 AS total_clutchscore
FROM $credit_rows
GROUP BY ALL
