SELECT
    game_id,
    min(eventnum) AS first_eventnum,
    max(eventnum) AS last_eventnum,
    count(DISTINCT eventnum) AS play_count,
    arg_min(seconds_remaining, eventnum) AS start_seconds,
    arg_min(filled_margin, eventnum) AS start_margin
FROM (
    SELECT
        *,
        count(*) FILTER (is_clutch IS NOT TRUE) OVER (PARTITION BY game_id ORDER BY eventnum)
            AS breaks
    FROM $labelled_late_rows
    WHERE seconds_remaining >= 0
)
WHERE is_clutch
GROUP BY game_id, breaks
