SELECT
    player_id,
    player_name,
    count(*) FILTER (NOT agrees) AS chance_credits,
    sum(units) / 10000 AS total_clutchscore,
    sum(if(agrees, 0, units)) / 10000 AS chance_score,
    sum(if(agrees, units, 0)) / 10000 AS confirmed_score
FROM $credit_rows JOIN $label_code_agreement USING (base_label, eventmsgtype)
WHERE player_name IS NOT NULL
GROUP BY ALL
