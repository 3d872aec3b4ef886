SELECT
    base_label,
    eventmsgtype,
    count(*) AS label_count,
    sum(milli) / 1000 AS total_ewpa,
    CASE
        WHEN base_label = 'Assist' OR base_label LIKE 'Made % Shot' THEN eventmsgtype = 1
        WHEN base_label = 'BLOCK' OR base_label LIKE 'Missed % Shot' THEN eventmsgtype = 2
        WHEN base_label LIKE '% Free Throw' THEN eventmsgtype = 3
        WHEN base_label = 'Rebound' THEN eventmsgtype = 4
        WHEN base_label IN ('STEAL', 'Turnover') THEN eventmsgtype = 5
        ELSE eventmsgtype NOT BETWEEN 1 AND 5
    END AS agrees
FROM $label_rows
GROUP BY base_label, eventmsgtype
