WITH both_ways AS (
    SELECT
        *,
        CASE
            WHEN event_type = 'Missed 2-Point Shot (Clutch Margin)' THEN -60
            WHEN base_label LIKE 'Made % Shot' AND last_ten AND home_text = ''
                THEN if(filled_margin BETWEEN 0 AND n, if(n = 3, 100, 60), if(n = 3, 69, 33))
            ELSE milli
        END AS corrected
    FROM $label_rows
)
SELECT
    player_id,
    player_name,
    sum(milli * tenths) / 10000 AS default_score,
    sum(corrected * tenths) / 10000 AS corrected_score,
    sum((corrected - milli) * tenths) / 10000 AS difference
FROM both_ways
WHERE player_id IS NOT NULL AND player_name IS NOT NULL AND (milli <> 0 OR corrected <> 0)
GROUP BY ALL
